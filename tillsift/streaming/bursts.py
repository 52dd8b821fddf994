"""Detect bursts of declines on a single order, which indicate card testing or a retry storm."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, lag
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.times import period_number, seconds_between
from tillsift.functions.verdicts import any_true, is_declined, is_fraud
from tillsift.operators.payments import order_attempts
from tillsift.schemas import FLAG, INSTANT, INTEGER, TEXT, build_schema
from tillsift.sources.stored import KeyedTable, LoadId, StoredTable
from tillsift.streaming.jobs import StreamJob

_DECLINE_SCHEMA = build_schema(id_pedido=TEXT, processed_at=INSTANT, fraud=FLAG)


class DeclineBursts(StreamJob):
    """Detect sessions of at least `min_attempts` declines on an order, each within `gap_seconds` of the previous one.

    A late decline can merge two sessions, so decline timestamps are stored in a table, and each batch
    recomputes the bursts for the affected orders.
    """

    SCHEMA = build_schema(
        id_pedido=TEXT,
        started_at=INSTANT,
        ended_at=INSTANT,
        attempts=INTEGER,
        any_fraud=FLAG,
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        every: str | None = None,
        gap_seconds: int = 300,
        min_attempts: int = 3,
    ) -> None:
        super().__init__(spark, root, every)
        self._gap_seconds = gap_seconds
        self._least = min_attempts
        self._declines = StoredTable(
            spark, f"{root}/declines", _DECLINE_SCHEMA, keys=["id_pedido"]
        )
        self._bursts = KeyedTable(spark, f"{root}/bursts", self.SCHEMA, ["id_pedido"])

    def start(self, payments: DataFrame) -> list[StreamingQuery]:
        declines = order_attempts(payments.filter(is_declined())).withColumn(
            "fraud", is_fraud()
        )
        return [
            self._each_batch(
                declines.select(_DECLINE_SCHEMA.names), self._update, "bursts"
            )
        ]

    def read(self) -> DataFrame:
        return self._bursts.read()

    def _update(self, batch: DataFrame, load_id: LoadId) -> None:
        if self._declines.holds(load_id):
            return
        with self._declines.adding(batch, load_id) as new_declines:
            sessions = self._runs(
                new_declines.union(self._declines.read_keys(new_declines))
            )
            self._bursts.add(sessions.filter(col("attempts") >= self._least))

    def _runs(self, declines: DataFrame) -> DataFrame:
        """Sessionize each order's declines.

        Declines in the same `gap_seconds` time bucket always share a session, so each bucket is pre-aggregated.
        The window then processes at most one row per order and bucket, even for a hot key.
        """
        time_bucket = period_number(col("processed_at"), self._gap_seconds).alias(
            "period"
        )
        buckets = declines.groupBy("id_pedido", time_bucket).agg(
            F.min("processed_at").alias("started_at"),
            F.max("processed_at").alias("ended_at"),
            count_distinct("processed_at").alias("attempts"),
            any_true(col("fraud")).alias("any_fraud"),
        )
        order_window = Window.partitionBy("id_pedido").orderBy("period")
        gap = seconds_between(lag("ended_at").over(order_window), col("started_at"))
        return (
            buckets.withColumn("after_break", gap > self._gap_seconds)
            .withColumn("run", count_if("after_break").over(order_window))
            .groupBy("id_pedido", "run")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("attempts").alias("attempts"),
                bool_or("any_fraud").alias("any_fraud"),
            )
        )
