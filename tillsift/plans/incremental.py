"""Tables that are updated incrementally with each load instead of being rebuilt."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from tillsift.functions.verdicts import is_fraud, is_legitimate_decline
from tillsift.operators.orders import TOTAL_KEY, created_in, order_totals
from tillsift.operators.payments import normalize_payments, processing_time
from tillsift.plans.report import join_payments
from tillsift.schemas import (
    DAY,
    FLAG,
    INSTANT,
    NUMBER,
    REPORT_SCHEMA,
    TEXT,
    build_schema,
)
from tillsift.sources.stored import KeyedTable, LoadId, StoredTable


def pending_deliveries(table: StoredTable, end_date: date) -> tuple[Column, LoadId]:
    """Return a filter for rows delivered after the table's watermark through `end_date`, and their load id."""
    is_new = col("data_arquivo") <= end_date
    if watermark := table.last_number("deliveries"):
        is_new &= col("data_arquivo") > date.fromordinal(watermark)
    return is_new, LoadId("deliveries", end_date.toordinal())


def require_year(table: StoredTable, year: int) -> None:
    """Raise ValueError if the table's metadata shows it was created for a different year."""
    if (stored_year := table.notes().get("year", year)) != year:
        raise ValueError(f"This store is kept for {stored_year}, not for {year}")


class IncrementalReport:
    """A stored report that always matches a full recomputation over all merged data.

    A state table (`evidence`) holds each load's partial totals and legitimate declines. This lets a
    late-arriving line correct a total, and a payment match an order that arrives in a later load.
    """

    def __init__(self, spark: SparkSession, root: str, year: int) -> None:
        self._year = year
        self._evidence = StoredTable(
            spark,
            f"{root}/evidence",
            build_schema(REPORT_SCHEMA, side=TEXT),
            ["side"],
            ["id_pedido"],
        )
        self._report = KeyedTable(spark, f"{root}/report", REPORT_SCHEMA, ["id_pedido"])

    def merge(self, lines: DataFrame, payments: DataFrame, load_id: LoadId) -> None:
        """Merge newly delivered rows, rewriting report rows only for the affected orders.

        An already applied load is skipped, and an interrupted one is completed. Raises ValueError if the
        store holds another year's report.
        """
        require_year(self._report, self._year)
        if self._evidence.holds(load_id):
            return
        with self._evidence.adding(
            self._evidence_in(lines, payments), load_id
        ) as incoming:
            combined = incoming.union(self._evidence.read_keys(incoming))
            totals = (
                combined.filter(col("side") == "total")
                .groupBy(*TOTAL_KEY)
                .agg(F.sum("valor_total_pedido").alias("valor_total_pedido"))
            )
            declines = combined.filter(col("side") == "decline").select(
                "id_pedido", "forma_pagamento"
            )
            self._report.add(join_payments(totals, declines), year=self._year)

    def catch_up(self, lines: DataFrame, payments: DataFrame, end_date: date) -> None:
        """Merge the rows of the full source tables delivered since the last call, through `end_date`.

        The store tracks a watermark, so skipped or repeated calls neither lose nor duplicate data.
        """
        is_new, load_id = pending_deliveries(self._evidence, end_date)
        self.merge(lines.filter(is_new), payments.filter(is_new), load_id)

    def read(self) -> DataFrame:
        """Return the current report, in no particular order."""
        return self._report.read()

    def _evidence_in(self, lines: DataFrame, payments: DataFrame) -> DataFrame:
        totals = (
            order_totals(lines)
            .filter(created_in(self._year))
            .withColumn("side", lit("total"))
        )
        declines = normalize_payments(
            payments, lit("decline").alias("side"), where=is_legitimate_decline()
        )
        return totals.unionByName(declines, allowMissingColumns=True)


class LatestPayments:
    """A table of the latest payment for each order.

    The latest payment is selected with `max`, so the result is unaffected by load order or replays, and a
    late-arriving older attempt never overwrites a newer one.
    """

    # Columns after the id are compared in this order. Nulls sort lowest.
    SCHEMA = build_schema(
        id_pedido=TEXT,
        processed_at=INSTANT,
        data_arquivo=DAY,
        status=FLAG,
        forma_pagamento=TEXT,
        valor_pagamento=NUMBER,
        fraude=FLAG,
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = KeyedTable(spark, root, self.SCHEMA, ["id_pedido"])

    def upsert(self, payments: DataFrame) -> None:
        """Insert or update the latest payment for each order in the batch."""
        incoming = (
            payments.filter(isnotnull("id_pedido"))
            .withColumns({"processed_at": processing_time(), "fraude": is_fraud()})
            .select(self.SCHEMA.names)
        )
        existing = self._table.read_keys(incoming)
        latest_payment = F.max(struct(*self.SCHEMA.names[1:])).alias("winner")
        latest_by_order = (
            incoming.union(existing).groupBy("id_pedido").agg(latest_payment)
        )
        self._table.add(latest_by_order.select("id_pedido", "winner.*"))

    def read(self) -> DataFrame:
        """Return one row per order."""
        return self._table.read()
