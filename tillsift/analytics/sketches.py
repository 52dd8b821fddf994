"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from tillsift.functions.amounts import is_finite, line_amount
from tillsift.functions.times import utc_year
from tillsift.functions.verdicts import is_legitimate_decline
from tillsift.operators.orders import timestamped_lines
from tillsift.operators.payments import filter_by_payment

_SKETCH_SCHEMA = "uf string, order_year int, line_count bigint, sketch binary"
_GRAINS_BY_GROUPING_ID = ["state_year", "state", "year", "all"]

# The error of a frequent-items sketch with m counters is less than 3.5 / m of the total row count.
_FREQUENCY_ERROR_FACTOR = 3.5


def store_customer_sketches(
    lines: DataFrame, payments: DataFrame, path: str, precision: int = 14
) -> None:
    """Write a HyperLogLog sketch of customers with a legitimate decline for each state and year.

    A sketch has `2 ** precision` registers; the default gives a standard error of about 0.8 percent.
    """
    declined_lines = filter_by_payment(
        lines.filter(isnotnull("id_cliente")), payments, is_legitimate_decline()
    )
    sketches = (
        timestamped_lines(declined_lines)
        .groupBy("uf", utc_year(col("created_at")).alias("order_year"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("id_cliente", precision).alias("sketch"),
        )
    )
    sketches.write.parquet(path)


def affected_customer_estimates(spark: SparkSession, path: str) -> DataFrame:
    """Merge stored sketches to estimate distinct customers by state and year, state, year and overall."""
    return (
        spark.read.schema(_SKETCH_SCHEMA)
        .parquet(path)
        .cube("uf", "order_year")
        .agg(
            get(lit(_GRAINS_BY_GROUPING_ID), grouping_id().cast("int")).alias("grain"),
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
        .select("grain", "uf", "order_year", "line_count", "customers")
    )


def approx_order_value_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of finite order totals per state, with relative rank error up to `rank_error`."""
    totals = (
        lines.filter(isnotnull("id_pedido"))
        .groupBy("id_pedido", "uf", "data_criacao")
        .agg(F.sum(line_amount()).alias("total"))
        .filter(is_finite(col("total")))
    )
    quantiles = percentile_approx(
        "total", [percentile / 100 for percentile in percentiles], ceil(1 / rank_error)
    )
    state_quantiles = totals.groupBy("uf").agg(
        count("*").alias("total_count"), quantiles.alias("order_value")
    )
    percentile_pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "order_value")
    exploded = state_quantiles.select("uf", "total_count", inline(percentile_pairs))
    return exploded.select("uf", "pct", "total_count", "order_value")


def approx_frequent_declined_products(
    lines: DataFrame,
    payments: DataFrame,
    min_support: float = 0.005,
    max_error: float = 0.0004,
) -> DataFrame:
    """Find products on at least `min_support` of the lines of orders with a legitimate decline.

    Count error is at most `max_error` times the number of those lines. There are no false negatives, and
    no product with support below `min_support - 2 * max_error` is returned.
    """
    declined_lines = filter_by_payment(
        lines.filter(isnotnull("produto")), payments, is_legitimate_decline()
    )
    threshold = min_support - max_error
    num_counters = ceil(_FREQUENCY_ERROR_FACTOR / max_error)
    max_candidates = ceil(1 / (threshold - max_error))
    top_products = call_function(
        "approx_top_k", col("produto"), lit(max_candidates), lit(num_counters)
    )
    return (
        declined_lines.agg(top_products.alias("leaders"), count("*").alias("all_lines"))
        .select(inline("leaders").alias("produto", "estimated_lines"), "all_lines")
        .filter(col("estimated_lines") >= col("all_lines") * threshold)
    )
