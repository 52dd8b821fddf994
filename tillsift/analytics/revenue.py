"""Revenue impact of legitimate declines by order, product, state and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillsift.functions.amounts import finite_sum, line_amount, round_to_cents
from tillsift.functions.times import month_number, utc_month, utc_year
from tillsift.functions.verdicts import is_legitimate_decline
from tillsift.operators.orders import (
    created_in,
    creation_time,
    order_headers,
    timestamped_lines,
    with_region,
)
from tillsift.operators.payments import (
    filter_by_payment,
    order_outcomes,
    processing_time,
)
from tillsift.operators.ranking import top_n_per_group
from tillsift.plans.report import join_payments, report_join_inputs

_ROLLUP_COLUMNS = ("regiao", "uf", "forma_pagamento")
_GRAINS = ("all", "region", "state", "method")


def lost_orders(lines: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Return the year's lost sales: orders that had a legitimate decline and were never paid."""
    outcomes = order_outcomes(
        payments,
        declines=count_if(is_legitimate_decline()),
        last_decline_at=F.max(when(is_legitimate_decline(), processing_time())),
    )
    return (
        order_headers(lines)
        .filter(created_in(year, "created_at"))
        .join(outcomes.filter("lost"), "id_pedido")
        .select(
            "id_pedido",
            "id_cliente",
            "created_at",
            "order_value",
            "declines",
            "last_decline_at",
        )
    )


def declined_value_rollup(
    lines: DataFrame, payments: DataFrame, states: DataFrame, year: int
) -> DataFrame:
    """Roll up the report by payment method, state, region and overall.

    Each order total counts once per group regardless of how often it was declined, so a state's method
    subtotals can add up to more than the state total.
    """
    totals, declines = report_join_inputs(lines, payments, year)
    report = with_region(
        join_payments(totals, declines.groupBy(declines.columns).count()), states
    )
    grouping_sets = [
        struct(
            lit(grain).alias("grain"),
            *[
                when(lit(level < depth), col(name)).alias(name)
                for level, name in enumerate(_ROLLUP_COLUMNS)
            ],
        )
        for depth, grain in enumerate(_GRAINS)
    ]
    order_total_columns = [
        "id_pedido",
        col("uf").alias("total_uf"),
        "data_pedido",
        "valor_total_pedido",
    ]
    return (
        report.select(*order_total_columns, "count", inline(array(*grouping_sets)))
        .groupBy("grain", *_ROLLUP_COLUMNS, "id_pedido", "total_uf", "data_pedido")
        .agg(
            F.sum("count").alias("declines"), F.max("valor_total_pedido").alias("total")
        )
        .groupBy("grain", *_ROLLUP_COLUMNS)
        .agg(
            F.sum("declines").alias("report_rows"),
            count_distinct("id_pedido").alias("order_count"),
            finite_sum(col("total")).alias("declined_value"),
        )
    )


def top_declined_products(
    lines: DataFrame, payments: DataFrame, year: int, top_n: int = 10
) -> DataFrame:
    """Return each state's top products by value in the year's orders with a legitimate decline."""
    year_lines = lines.filter(
        isnotnull("produto") & (utc_year(creation_time(lines)) == year)
    )
    product_totals = (
        filter_by_payment(year_lines, payments, is_legitimate_decline())
        .groupBy("uf", "produto")
        .agg(
            round_to_cents(finite_sum(line_amount())).alias("declined_value"),
            count_distinct("id_pedido").alias("order_count"),
        )
    )
    top_products = top_n_per_group(
        product_totals, ["uf"], [desc("declined_value"), "produto"], top_n
    )
    return top_products.select(
        "uf", "place", "produto", "declined_value", "order_count"
    )


def monthly_paid_revenue(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate ordered, paid and lost value by state and creation month, with year-to-date paid value."""

    def sum_value_if(flag_column: str) -> Column:
        return F.sum(when(col(flag_column), col("value")).otherwise(0.0))

    monthly_totals = (
        _aggregate_monthly_orders(lines)
        .join(order_outcomes(payments), "id_pedido", "left")
        .groupBy("uf", "order_month")
        .agg(
            F.sum("value").alias("ordered_value"),
            sum_value_if("paid").alias("paid_value"),
            sum_value_if("lost").alias("lost_value"),
        )
    )
    ytd_window = Window.partitionBy("uf", F.year("order_month")).orderBy("order_month")
    return monthly_totals.withColumn(
        "paid_year_to_date", F.sum("paid_value").over(ytd_window)
    )


def declined_year_over_year(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each state's monthly share of orders with a legitimate decline year over year."""
    monthly_rates = (
        _aggregate_monthly_orders(lines.filter(isnotnull("id_pedido")))
        .join(
            order_outcomes(payments.filter(is_legitimate_decline())),
            "id_pedido",
            "left",
        )
        .groupBy("uf", "order_month")
        .agg(
            count("*").alias("order_count"), count("declined").alias("declined_orders")
        )
        .withColumn("declined_share", col("declined_orders") / col("order_count"))
    )
    prior_year_window = (
        Window.partitionBy("uf")
        .orderBy(month_number(col("order_month")))
        .rangeBetween(-12, -12)
    )
    return monthly_rates.withColumn(
        "previous_share", F.max("declined_share").over(prior_year_window)
    )


def _aggregate_monthly_orders(lines: DataFrame) -> DataFrame:
    """Sum line amounts by order, state and month, so even large orders contribute few rows to joins."""
    month = utc_month(col("created_at")).alias("order_month")
    return (
        timestamped_lines(lines)
        .groupBy("id_pedido", "uf", month)
        .agg(finite_sum(line_amount()).alias("value"))
    )
