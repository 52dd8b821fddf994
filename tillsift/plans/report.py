"""Report of orders with a declined payment that passed the fraud check.

Each row joins one order total to one qualifying payment. An order declined three times therefore appears
three times with its full total, even if it was later approved. All functions in this module are lazy.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, spark_partition_id

from tillsift.functions.verdicts import (
    fraud_score,
    is_approved,
    is_fraud,
    is_legitimate_decline,
)
from tillsift.operators.conform import conform_to_schema
from tillsift.operators.joins import skew_join
from tillsift.operators.orders import TOTAL_KEY, created_in, order_totals
from tillsift.operators.payments import normalize_payments
from tillsift.schemas import REPORT_SCHEMA

REPORT_ORDER = ("uf", "forma_pagamento", "data_pedido")


def declined_legitimate_report(
    lines: DataFrame, payments: DataFrame, year: int
) -> DataFrame:
    """Build the report for orders created in `year`, sorted by state, payment method and creation time."""
    return sort_report(report_rows(lines, payments, year))


def report_rows(lines: DataFrame, payments: DataFrame, year: int | None) -> DataFrame:
    """Return the unsorted report rows for `year`, or for all years if `year` is None."""
    return conform_to_schema(
        join_payments(*report_join_inputs(lines, payments, year)), REPORT_SCHEMA
    )


def report_join_inputs(
    lines: DataFrame, payments: DataFrame, year: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the report join: the year's order totals and the declined legitimate payments."""
    in_period = isnotnull("data_pedido") if year is None else created_in(year)
    totals = (
        order_totals(lines).filter(in_period).select(*TOTAL_KEY, "valor_total_pedido")
    )
    return totals, normalize_payments(payments, where=is_legitimate_decline()).select(
        "id_pedido", "forma_pagamento"
    )


def approved_fraud_report(
    lines: DataFrame, payments: DataFrame, year: int
) -> DataFrame:
    """Return the year's orders with an approved payment that was flagged as fraud."""
    extra_cols = ["valor_pagamento", fraud_score().alias("score")]
    approved_fraud = normalize_payments(
        payments, *extra_cols, where=is_approved() & is_fraud()
    )
    joined = join_payments(order_totals(lines).filter(created_in(year)), approved_fraud)
    return joined.select(*REPORT_SCHEMA.names, "valor_pagamento", "score")


def orders_with_payments(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each order total to all payments with its order id, including the status and fraud flag."""
    totals = order_totals(lines).select(*TOTAL_KEY, "valor_total_pedido")
    return join_payments(totals, normalize_payments(payments))


def join_payments(totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Join totals to payments on non-null order id, handling skewed keys."""
    return skew_join(totals, payments, "id_pedido")


def sort_report(df: DataFrame, *leading_cols: str) -> DataFrame:
    """Sort by `leading_cols` and then in report order: ascending, binary collation, nulls first.

    The source partition id is the final tie-breaker. It lets the range partitioner split heavily duplicated
    rows, which would otherwise all go to one task and one file. The partitioner reads its input twice, so
    the small result is shuffled first, which is cheaper than recomputing the join.
    """
    with_partition_id = df.withColumn("_task", spark_partition_id()).repartition(
        "id_pedido", "_task"
    )
    return with_partition_id.orderBy(
        *leading_cols, *REPORT_ORDER, "id_pedido", "_task"
    ).drop("_task")
