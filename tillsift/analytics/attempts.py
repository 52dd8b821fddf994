"""Analyses of each order's payment attempts: status history, retries and processing delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from tillsift.functions.times import seconds_between
from tillsift.functions.verdicts import is_approved, is_declined
from tillsift.operators.joins import skew_join
from tillsift.operators.ordered import cumulative_scan
from tillsift.operators.orders import order_headers
from tillsift.operators.payments import find_hot_orders, order_attempts
from tillsift.operators.ranking import percentile_rank, values_at_ranks

_ORDER_KEY = ["id_pedido"]


def payment_status_history(payments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's payment status; the current row has a null `valid_to`.

    An approval takes precedence over a decline at the same timestamp. `attempts` counts a period's distinct
    timestamps. A period ends at the next timestamp with the opposite status, so rows are grouped by that end.
    """
    hot_keys = find_hot_orders(payments)
    scan_args = (_ORDER_KEY, ["valid_from"], hot_keys.slices("valid_from"))
    status_events = (
        hot_keys.gather(order_attempts(payments.filter(isnotnull("status"))))
        .groupBy("id_pedido", col("processed_at").alias("valid_from"))
        .agg(bool_or(is_approved()).alias("status"))
    )
    lead_exprs = {
        "next_approval": when(is_approved(), col("valid_from")),
        "next_decline": when(is_declined(), col("valid_from")),
    }
    valid_to = when(is_approved(), col("next_decline")).otherwise(col("next_approval"))
    periods = (
        cumulative_scan(status_events, *scan_args, nearest=lead_exprs, ahead=True)
        .groupBy("id_pedido", "status", valid_to.alias("valid_to"))
        .agg(F.min("valid_from").alias("valid_from"), count("*").alias("attempts"))
    )
    numbered_periods = cumulative_scan(
        periods, *scan_args, totals={"earlier_periods": lit(1)}
    )
    version = (col("earlier_periods") + 1).cast("int").alias("version_no")
    return numbered_periods.select(
        "id_pedido", version, "status", "valid_from", "valid_to", "attempts"
    )


def retry_method_transitions(payments: DataFrame) -> DataFrame:
    """Count payment method transitions immediately after a decline and compute their approval rates."""
    hot_keys = find_hot_orders(payments)
    sort_cols = ["processed_at", "status", "forma_pagamento"]
    attempts_with_status = order_attempts(payments.filter(isnotnull("status"))).select(
        "id_pedido", *sort_cols
    )
    attempts = hot_keys.gather(attempts_with_status).distinct()
    lag_exprs = {"previous": struct(*sort_cols)}
    return (
        cumulative_scan(
            attempts,
            _ORDER_KEY,
            sort_cols,
            hot_keys.slices("processed_at"),
            nearest=lag_exprs,
        )
        .filter(~col("previous.status"))
        .groupBy(
            col("previous.forma_pagamento").alias("from_method"),
            col("forma_pagamento").alias("to_method"),
        )
        .agg(count("*").alias("retries"), count_if(is_approved()).alias("approved"))
        .withColumn("approval_rate", col("approved") / col("retries"))
    )


def processing_delay_percentiles(
    lines: DataFrame, payments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the seconds from order creation to each payment, by method and status."""
    group_keys = ["forma_pagamento", "status"]
    orders = order_headers(lines).select("id_pedido", "created_at").dropna()
    attempts = order_attempts(payments).select("id_pedido", *group_keys, "processed_at")
    delay = seconds_between(col("created_at"), col("processed_at"))
    delays = skew_join(attempts, orders, "id_pedido").withColumn("delay", delay)

    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    ranks["max_delay"] = percentile_rank(100)
    delay_stats = values_at_ranks(
        delays, group_keys, "delay", ranks, {"early_count": col("delay") < 0}
    )
    return delay_stats.select(
        *group_keys, col("value_count").alias("payment_count"), "early_count", *ranks
    )
