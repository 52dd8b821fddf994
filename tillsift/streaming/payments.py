"""Streaming jobs that deduplicate payments and track each order's payment state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, spark_partition_id, when
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.verdicts import any_true, is_approved, is_declined, is_fraud
from tillsift.operators.payments import flatten_payments, processing_time
from tillsift.schemas import FLAT_PAYMENT_SCHEMA, INSTANT, INTEGER, TEXT, build_schema
from tillsift.sources.stored import KeyedTable, StoredTable
from tillsift.streaming.jobs import StreamJob

_NUM_BUCKETS = 1024


class PaymentIngest(StreamJob):
    """Write deduplicated payments to a flat table, dropping duplicates regardless of how late they arrive."""

    def __init__(
        self, spark: SparkSession, root: str, every: str | None = None
    ) -> None:
        super().__init__(spark, root, every)
        self._payments = StoredTable(spark, f"{root}/payments", FLAT_PAYMENT_SCHEMA)

    def start(self, payments: DataFrame) -> list[StreamingQuery]:
        """Deduplicate within salt buckets, then globally, to avoid skew from a heavily duplicated payment."""
        salted = flatten_payments(payments).withColumn(
            "lane", spark_partition_id() % _NUM_BUCKETS
        )
        return [
            self._store(
                salted.dropDuplicates().dropDuplicates(FLAT_PAYMENT_SCHEMA.names),
                self._payments,
                "payments",
            )
        ]

    def read(self) -> DataFrame:
        return self._payments.read()


class OrderPaymentState(StreamJob):
    """Track each order's state (`fraud`, `paid`, `declined` or `unknown`), payment counts and payment time range."""

    SCHEMA = build_schema(
        id_pedido=TEXT,
        order_state=TEXT,
        payment_count=INTEGER,
        declines=INTEGER,
        first_at=INSTANT,
        last_at=INSTANT,
    )

    def __init__(
        self, spark: SparkSession, root: str, every: str | None = None
    ) -> None:
        super().__init__(spark, root, every)
        self._states = KeyedTable(spark, f"{root}/states", self.SCHEMA, ["id_pedido"])

    def start(self, payments: DataFrame) -> list[StreamingQuery]:
        state = (
            when(any_true(is_fraud()), "fraud")
            .when(any_true(is_approved()), "paid")
            .when(any_true(is_declined()), "declined")
            .otherwise("unknown")
        )
        orders = (
            payments.filter(isnotnull("id_pedido"))
            .withColumn("processed_at", processing_time())
            .groupBy("id_pedido")
            .agg(
                state.alias("order_state"),
                count("*").alias("payment_count"),
                count_if(is_declined()).alias("declines"),
                F.min("processed_at").alias("first_at"),
                F.max("processed_at").alias("last_at"),
            )
        )
        return [self._store(orders, self._states, "states")]

    def read(self) -> DataFrame:
        return self._states.read()
