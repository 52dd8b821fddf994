"""Streaming jobs that update the report incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.verdicts import is_legitimate_decline
from tillsift.operators.orders import ORDER_TOTAL_INPUT_COLUMNS
from tillsift.plans.incremental import IncrementalReport, require_year
from tillsift.plans.report import join_payments, report_join_inputs
from tillsift.schemas import INSTANT, NUMBER, REPORT_SCHEMA, TEXT, build_schema
from tillsift.sources.scratch import temporary_table
from tillsift.sources.stored import LoadId, StoredTable
from tillsift.streaming.jobs import StreamJob

_ORDER_TOTAL_SCHEMA = build_schema(
    id_pedido=TEXT, uf=TEXT, data_pedido=INSTANT, valor_total_pedido=NUMBER
)


class NewPaymentsReport(StreamJob):
    """Join incoming legitimate declines to static order totals and append the results to the report.

    The year's totals are stored under `root` on the first run, and each batch looks up only the orders it references.
    """

    def __init__(
        self, spark: SparkSession, root: str, year: int, every: str | None = None
    ) -> None:
        super().__init__(spark, root, every)
        self._year = year
        self._totals = StoredTable(
            spark, f"{root}/totals", _ORDER_TOTAL_SCHEMA, keys=["id_pedido"]
        )
        self._report = StoredTable(spark, f"{root}/report", REPORT_SCHEMA)

    def start(
        self, order_lines: DataFrame, payments: DataFrame
    ) -> list[StreamingQuery]:
        """Start the query on the `payments` stream. `order_lines` is static and is not reread on restart."""
        require_year(self._totals, self._year)
        totals, declines = report_join_inputs(order_lines, payments, self._year)
        self._totals.add(totals, LoadId("lines"), year=self._year)
        return [self._each_batch(declines, self._add_rows, "report")]

    def read(self) -> DataFrame:
        return self._report.read()

    def _add_rows(self, batch: DataFrame, load_id: LoadId) -> None:
        with temporary_table(self._spark, batch) as declines:
            self._report.add(
                join_payments(self._totals.read_keys(declines), declines), load_id
            )


class BothFeedsReport(StreamJob):
    """Update the report from order line and payment streams, regardless of arrival order.

    A stream-stream join is append-only and cannot correct a total. Each batch is instead merged
    into an `IncrementalReport`, which also buffers payments whose order has not arrived yet.
    """

    def __init__(
        self, spark: SparkSession, root: str, year: int, every: str | None = None
    ) -> None:
        super().__init__(spark, root, every)
        self._report = IncrementalReport(spark, root, year)

    def start(
        self, order_lines: DataFrame, payments: DataFrame
    ) -> list[StreamingQuery]:
        """Union both streams into one query so that the report has a single writer."""
        tagged_lines = order_lines.select(
            *ORDER_TOTAL_INPUT_COLUMNS, lit(True).alias("is_line")
        )
        tagged_declines = payments.filter(is_legitimate_decline()).withColumn(
            "is_line", lit(False)
        )
        combined = tagged_lines.unionByName(tagged_declines, allowMissingColumns=True)
        return [self._each_batch(combined, self._merge, "report")]

    def read(self) -> DataFrame:
        return self._report.read()

    def _merge(self, batch: DataFrame, load_id: LoadId) -> None:
        batch.persist()
        try:
            self._report.merge(
                batch.filter(col("is_line")), batch.filter(~col("is_line")), load_id
            )
        finally:
            batch.unpersist()
