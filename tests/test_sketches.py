"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, explode, lit, when

from tests.building import NOON, payment, make_payments_df
from tests.comparing import collect_rows, run_sql
from tillsift.analytics import queries, sketches
from tillsift.plain_sql import load_sql


@pytest.fixture(params=["large_shop", "mistimed_shop"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(query_name: str, tables_dir: str) -> list[tuple]:
    return collect_rows(run_sql(load_sql("analytics", query_name), tables_dir))


def test_customer_estimates_are_within_tolerance_at_every_grain(spark, tables):
    exact_counts = {
        row[:4]: row[4] for row in run_reference_sql("exact_affected_customers", tables)
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(queries.approx_affected_customers(spark, tables))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - count) <= max(2, 0.05 * count)
        for group, count in exact_counts.items()
    )


def test_order_value_quantiles_are_observed_totals_within_rank_tolerance(spark, tables):
    totals = dict(run_reference_sql("sorted_order_values", tables))
    quantiles = collect_rows(queries.approx_order_value_quantiles(spark, tables))
    assert len(quantiles) == 3 * len(totals)
    for state, percentile, count, value in quantiles:
        lower_rank = bisect_left(totals[state], value - 1e-6)
        upper_rank = bisect_right(totals[state], value + 1e-6)
        assert count == len(totals[state]) and lower_rank < upper_rank
        assert (
            100 * lower_rank / count <= percentile + 0.2
            and 100 * upper_rank / count >= percentile - 0.2
        )


def assert_frequent_products(
    actual: list[tuple], exact_counts: dict[str, int], total_lines: int
) -> None:
    products = {product for product, _, _ in actual}
    assert products >= {
        product
        for product, count in exact_counts.items()
        if count >= 0.005 * total_lines
    }
    for product, estimate, reported_total in actual:
        assert (
            reported_total == total_lines
            and exact_counts[product] >= 0.004 * total_lines
        )
        assert abs(estimate - exact_counts[product]) <= 0.001 * total_lines


def test_finds_all_frequent_products(spark, tables):
    exact_counts = dict(run_reference_sql("declined_product_lines", tables))
    assert_frequent_products(
        collect_rows(queries.approx_frequent_declined_products(spark, tables)),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_size(spark):
    bucket = col("id") % 10_000
    product = (
        when(bucket < 3000, "hot")
        .when(bucket < 3050, "just in")
        .when(bucket < 3089, "just out")
        .otherwise(col("id").cast("string"))
    )
    lines_df = spark.range(500_000).select(
        lit("a").alias("id_pedido"), product.alias("produto")
    )
    actual = collect_rows(
        sketches.approx_frequent_declined_products(
            lines_df, make_payments_df(spark, payment("a"))
        )
    )
    assert_frequent_products(
        actual, {"hot": 150_000, "just in": 2500, "just out": 1950}, 500_000
    )


def test_sketches_stay_small_and_deduplicate_customers_across_states(spark, tmp_path):
    lines_df = spark.range(300_000).select(
        lit("a").alias("id_pedido"),
        col("id").alias("id_cliente"),
        lit(NOON).alias("data_criacao"),
        explode(lit(["SP", "RJ"])).alias("uf"),
    )
    sketches.store_customer_sketches(
        lines_df, make_payments_df(spark, payment("a")), f"{tmp_path}/sketches"
    )
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 100_000
    estimates = [
        row[-1]
        for row in collect_rows(
            sketches.affected_customer_estimates(spark, f"{tmp_path}/sketches")
        )
    ]
    assert estimates == pytest.approx([300_000] * 6, rel=0.03)
