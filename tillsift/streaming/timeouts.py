"""Raise an alert for each order that is not paid in time, and retract it if late data invalidates it."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.times import SECONDS_PER_HOUR, add_seconds
from tillsift.functions.verdicts import is_approved
from tillsift.operators.orders import creation_time
from tillsift.operators.payments import order_attempts
from tillsift.schemas import FLAG, INSTANT, INTEGER, TEXT, build_schema
from tillsift.sources.scratch import temporary_table
from tillsift.sources.stored import KeyedTable, LoadId
from tillsift.streaming.jobs import StreamJob

_NEVER = -(2**62)


class PaymentTimeouts(StreamJob):
    """Alert on orders with no approval within `hours`, retracting or correcting alerts when late data arrives.

    The clock uses event time (the latest creation time seen), never system time. Each batch stores pending orders
    with their deadlines, plus updates to older orders. From earlier batches, it reads only the orders becoming due.
    """

    SCHEMA = build_schema(id_pedido=TEXT, created_at=INSTANT, deadline=INSTANT)

    def __init__(
        self, spark: SparkSession, root: str, every: str | None = None, hours: int = 72
    ) -> None:
        super().__init__(spark, root, every)
        self._seconds = hours * SECONDS_PER_HOUR
        state_schema = build_schema(self.SCHEMA, unpaid=FLAG)
        self._alerts = KeyedTable(spark, f"{root}/alerts", state_schema, ["id_pedido"])
        self._orders = KeyedTable(
            spark,
            f"{root}/orders",
            build_schema(state_schema, falls_due=INTEGER),
            ["id_pedido"],
        )

    def start(
        self, order_lines: DataFrame, payments: DataFrame
    ) -> list[StreamingQuery]:
        """Start the alert query. Lines with a null order ID produce no order but still advance the clock."""
        creations = order_lines.select(
            "id_pedido", creation_time(order_lines).alias("created_at")
        )
        approvals = order_attempts(payments.filter(is_approved())).select(
            "id_pedido", "processed_at"
        )
        deadline = add_seconds(F.min("created_at"), self._seconds)
        paid_in_time = (F.min("processed_at") <= deadline).eqNullSafe(True)
        orders = (
            creations.unionByName(approvals, allowMissingColumns=True)
            .groupBy("id_pedido")
            .agg(
                F.min("created_at").alias("created_at"),
                deadline.alias("deadline"),
                (~paid_in_time).alias("unpaid"),
                unix_seconds(F.max("created_at")).alias("latest_second"),
            )
        )
        return [self._each_batch(orders, self._take_batch, "alerts")]

    def read(self) -> DataFrame:
        """Read the active alerts."""
        return self._alerts.read().filter("unpaid").select(self.SCHEMA.names)

    def _take_batch(self, batch: DataFrame, load_id: LoadId) -> None:
        """Process a batch. New orders already paid in time only advance the clock and stay in the aggregation state."""
        prev_clock = self._alerts.notes().get("clock", _NEVER)
        observation = Observation()
        orders = batch.observe(
            observation, greatest(F.max("latest_second"), lit(prev_clock)).alias("now")
        )
        relevant_orders = (
            orders.drop("latest_second")
            .dropna()
            .filter(col("unpaid") | _may_be_stored(prev_clock))
        )
        # Materialize the rows: they are used twice, but the aggregation state must be updated only once.
        with temporary_table(self._spark, relevant_orders) as updates:
            self._update(updates, prev_clock, observation.get["now"], load_id)

    def _update(
        self, updates: DataFrame, prev_clock: int, clock: int, load_id: LoadId
    ) -> None:
        """Upsert orders and alerts.

        The clock is committed atomically with the alerts, so an interrupted batch is retried from the same event time.
        """
        deadline = unix_seconds("deadline")
        unpaid = col("unpaid")
        pending = unpaid & (deadline > clock)

        orders_to_store = updates.filter(pending | _may_be_stored(prev_clock))
        self._orders.add(
            orders_to_store.withColumn("falls_due", when(pending, deadline)), load_id
        )
        newly_due = self._orders.versions().filter(
            col("falls_due").between(prev_clock + 1, clock)
        )
        candidates = updates.union(
            self._orders.read_keys(newly_due).drop("falls_due")
        ).distinct()

        # Only an order that was already due before this batch can have an alert to retract.
        self._alerts.add(
            candidates.filter(deadline <= when(unpaid, clock).otherwise(prev_clock)),
            load_id,
            clock=clock,
        )


def _may_be_stored(prev_clock: int) -> Column:
    """Return whether an earlier batch may have stored the order.

    Any batch that stored it would have advanced the clock to at least its creation time.
    """
    return unix_seconds("created_at") <= prev_clock
