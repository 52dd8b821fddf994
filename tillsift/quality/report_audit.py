"""Report audit queries: exclusion reasons, restatements, data arrival lag and sampling."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnull,
    sha2,
    when,
)

from tillsift.functions.amounts import amounts_match
from tillsift.functions.times import utc_date, utc_year
from tillsift.functions.verdicts import is_approved, is_fraud, is_legitimate_decline
from tillsift.operators.joins import skew_join
from tillsift.operators.orders import (
    created_in,
    creation_time,
    order_headers,
    order_totals,
)
from tillsift.operators.ranking import top_n_per_group
from tillsift.plans.report import join_payments, report_rows


def report_exclusion_reasons(
    order_lines: DataFrame, payments: DataFrame, year: int
) -> DataFrame:
    """Count all payments by method and outcome: `reported`, or the first exclusion reason that applies."""
    payment_reason = (
        when(isnull("status"), "status_unknown")
        .when(is_approved(), "approved")
        .when(is_fraud().isNull(), "fraud_unknown")
        .when(is_fraud(), "fraud")
    )
    attempts = payments.groupBy(
        "id_pedido", "forma_pagamento", payment_reason.alias("own_reason")
    ).count()
    orders = order_headers(
        order_lines, in_year=bool_or(utc_year(creation_time(order_lines)) == year)
    )
    order_reason = (
        when(isnull("in_year"), "no_time")
        .when(col("in_year"), "reported")
        .otherwise("other_year")
    )
    reason = (
        when(isnull("id_pedido"), "no_id")
        .when(isnull("line_count"), "no_order")
        .otherwise(coalesce("own_reason", order_reason))
    )
    return (
        attempts.join(orders, "id_pedido", "left")
        .groupBy(reason.alias("reason"), "forma_pagamento")
        .agg(
            F.sum("count").alias("payment_count"),
            count_distinct("id_pedido").alias("order_count"),
        )
    )


def report_restatement_diff(
    order_lines: DataFrame,
    payments: DataFrame,
    year: int,
    close_date: date | None = None,
) -> DataFrame:
    """Return the report entries whose row count or total changed due to data delivered after `close_date`.

    `close_date` defaults to the last day of the year. Both versions are computed in one pass over each feed.
    """
    delivered_by_close = col("data_arquivo") <= (close_date or date(year, 12, 31))
    totals = order_totals(
        order_lines,
        "data_arquivo",
        known_before=bool_or(delivered_by_close),
        early_total=F.sum(when(delivered_by_close, col("valor_item"))),
    ).filter(created_in(year))
    declines = (
        payments.filter(is_legitimate_decline())
        .groupBy("id_pedido", "forma_pagamento")
        .agg(
            count_if(delivered_by_close).alias("early_declines"),
            count("*").alias("rows_after"),
        )
    )
    rows_before = when(col("known_before"), col("early_declines")).otherwise(0)
    comparison = join_payments(totals, declines).select(
        "id_pedido",
        "uf",
        "forma_pagamento",
        "data_pedido",
        rows_before.alias("rows_before"),
        "rows_after",
        when(rows_before > 0, col("early_total")).alias("total_before"),
        col("valor_total_pedido").alias("total_after"),
    )
    totals_match = amounts_match(col("total_before"), col("total_after"))
    return comparison.filter((col("rows_before") != col("rows_after")) | ~totals_match)


def report_settling_curve(
    order_lines: DataFrame, payments: DataFrame, year: int
) -> DataFrame:
    """Return the distribution of days from order creation until report rows are final, to help set a close date.

    A row is final once its payment and the last order line in its total have been delivered. `settled_share` is
    the cumulative share of the year's rows that are final within `lag_days`.
    """
    totals = order_totals(
        order_lines, "data_arquivo", completed_on=F.max("data_arquivo")
    ).filter(created_in(year))
    declines = (
        payments.filter(is_legitimate_decline())
        .groupBy("id_pedido", "data_arquivo")
        .count()
    )
    lag_days = datediff(
        greatest("completed_on", "data_arquivo"), utc_date(col("data_pedido"))
    )
    # The aggregation leaves one row per day of lag, so these unpartitioned windows stay small.
    row_count = F.sum("report_rows")
    return (
        join_payments(totals, declines)
        .groupBy(lag_days.alias("lag_days"))
        .agg(F.sum("count").alias("report_rows"))
        .withColumn(
            "settled_share",
            row_count.over(Window.orderBy("lag_days"))
            / row_count.over(Window.partitionBy()),
        )
    )


def report_audit_sample(
    order_lines: DataFrame, payments: DataFrame, year: int, sample_size: int = 20
) -> DataFrame:
    """Return the `sample_size` reported orders per state whose ids have the lowest SHA-256 hashes.

    Sampling is deterministic and needs no seed, so auditors can reproduce it with any tool.
    """
    report = report_rows(order_lines, payments, year)
    orders = report.groupBy("uf", "id_pedido").agg(count("*").alias("report_rows"))
    # Reference `report_rows` here too so both branches have matching plans and Spark computes the report once.
    state_counts = orders.groupBy("uf").agg(
        count_if(col("report_rows") > 0).alias("state_orders")
    )
    sampled_orders = top_n_per_group(
        orders, ["uf"], [sha2("id_pedido", 256)], sample_size
    )
    sample = skew_join(sampled_orders, state_counts, "uf", nulls_match=True)
    return sample.select("uf", "place", "id_pedido", "report_rows", "state_orders")
