"""Tests for the generic operators, checked against brute-force reference results."""

from collections import Counter, defaultdict
from datetime import datetime
from math import ceil, nan
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    timestamp_seconds,
    when,
)

from tests.building import get_final_plan, line, make_order_lines_df, settings
from tests.comparing import assert_same_rows, collect_rows
from tillsift.functions.times import order_time, payment_time
from tillsift.operators.components import connected_components
from tillsift.operators.conform import ColumnError, conform_to_schema
from tillsift.operators.hot_keys import HOT_KEY_ROWS, HotKeys, find_hot_keys
from tillsift.operators.joins import skew_join
from tillsift.operators.ordered import magnitude_bucket, cumulative_scan
from tillsift.operators.ranking import percentile_rank, values_at_ranks
from tillsift.schemas import (
    INSTANT,
    INTEGER,
    NUMBER,
    TYPED_ORDER_LINE_SCHEMA,
    build_schema,
)


def test_timestamp_parsing_is_strict_and_uses_utc(unfriendly_spark):
    dst_gap = "2025-03-09T02:30:00"
    invalid = [dst_gap + suffix for suffix in ("Z", ".", ".1234567", "\n", " ")] + [
        dst_gap.replace("T", " "),
        "2025-02-29T00:00:00",
    ]
    invalid += [
        "2025-01-01T24:00:00",
        "2025-01-01T23:59:60",
        "2025-1-01T00:00:00",
        "2025-01-01",
        "",
        None,
    ]
    input_df = unfriendly_spark.createDataFrame(
        [(text,) for text in [dst_gap, dst_gap + ".25", *invalid]], "text string"
    )
    timestamp = datetime(2025, 3, 9, 2, 30)
    expected = [
        (timestamp, timestamp),
        (None, timestamp.replace(microsecond=250_000)),
    ] + [(None, None)] * len(invalid)
    assert (
        collect_rows(
            input_df.select(order_time(col("text")), payment_time(col("text")))
        )
        == expected
    )


def test_conform_to_schema_casts_strings_and_is_idempotent(unfriendly_spark):
    lines_df = make_order_lines_df(
        unfriendly_spark,
        line(" A", 0.1 + 0.2, 2**63 - 1),
        line(None, nan, None, at=None),
    )
    strings_df = lines_df.select(
        [
            col(name).cast("string").alias(name.upper())
            for name in reversed(lines_df.columns)
        ]
    )
    conformed_df = conform_to_schema(strings_df, TYPED_ORDER_LINE_SCHEMA)
    assert conformed_df.schema.simpleString() == TYPED_ORDER_LINE_SCHEMA.simpleString()
    assert collect_rows(conformed_df)[0] == (
        " A",
        "LAMP",
        0.1 + 0.2,
        2**63 - 1,
        datetime(2025, 3, 1, 12),
        "SP",
        1,
    )
    assert_same_rows(
        collect_rows(conformed_df)[1:], [(None, "LAMP", nan, None, None, "SP", 1)]
    )
    assert_same_rows(
        collect_rows(conform_to_schema(conformed_df, TYPED_ORDER_LINE_SCHEMA)),
        collect_rows(conformed_df),
    )


@pytest.mark.parametrize(
    ("value", "kind"),
    [
        ("2.0", INTEGER),
        (2.5, INTEGER),
        (1e30, INTEGER),
        ("1,5", NUMBER),
        ("", NUMBER),
        ("2025-01-01", INSTANT),
    ],
)
def test_invalid_cast_raises_without_ansi_mode(unfriendly_spark, value, kind):
    with pytest.raises(Exception, match="Cannot convert|Not a yyyy"):
        conform_to_schema(
            unfriendly_spark.createDataFrame([(value,)], ["x"]), build_schema(x=kind)
        ).collect()


def test_conform_to_schema_rejects_missing_and_ambiguous_columns(spark):
    with pytest.raises(ColumnError, match="Missing in the input: x"):
        conform_to_schema(spark.range(1), build_schema(x=INTEGER))
    with pytest.raises(ColumnError, match="More than once"):
        conform_to_schema(spark.sql("SELECT 1 x, 2 X"), build_schema(x=INTEGER))


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("widths", [(), (7,), (60, 6), (1,)])
def test_bucketed_cumulative_scan_matches_python_loop(spark, widths, ahead):
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            position,
            rng.choice([None, None, position]),
        )
        for position in range(300)
    ]
    bucket_cols = [
        when(~col("key").eqNullSafe("cold"), floor(col("at") / width))
        for width in widths
    ]
    input_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, at long, value long"
    )
    result_df = cumulative_scan(
        input_df,
        ["key"],
        ["at"],
        bucket_cols,
        totals={"sum": col("value")},
        nearest={"near": col("value")},
        ahead=ahead,
    )

    seen, expected = defaultdict(list), []
    for key, position, value in reversed(rows) if ahead else rows:
        expected.append(
            (key, position, value, sum(seen[key]), seen[key][-1] if seen[key] else None)
        )
        seen[key] += [] if value is None else [value]
    assert_same_rows(collect_rows(result_df), expected)


def test_detects_hot_keys_by_sampling(spark):
    id_col, time_col = col("id"), col("time")
    uniform_df = spark.range(150_000).withColumns(
        {"key": id_col, "time": timestamp_seconds(id_col * 100)}
    )
    assert find_hot_keys(uniform_df, "key", time_col) == HotKeys("key")
    with settings(spark, {HOT_KEY_ROWS: "1"}):
        assert (
            uniform_df.filter(
                find_hot_keys(uniform_df, "key", time_col).overall
            ).count()
            == 150_000
        )

    skewed_df = uniform_df.withColumn(
        "key", when(id_col % 3 == 0, -1).otherwise(id_col)
    )
    long_term_hot_keys = find_hot_keys(skewed_df, "key", time_col)
    assert (
        skewed_df.filter(long_term_hot_keys.overall).count() == 50_000
        and long_term_hot_keys.within_a_day is None
    )
    burst_hot_keys = find_hot_keys(skewed_df, "key", timestamp_seconds(lit(0)))
    assert skewed_df.filter(burst_hot_keys.within_a_day).count() == 50_000


def test_hot_timestamp_is_range_partitioned_despite_shared_id_prefix(spark):
    input_df = spark.range(50_000).select(
        lit(1).alias("key"), format_string("order-%06d", "id").alias("name")
    )
    hot_keys = find_hot_keys(input_df, "key", timestamp_seconds(lit(0)))
    buckets = [
        bucket
        for _, bucket in sorted(
            collect_rows(
                input_df.select("name", hot_keys.ordered_part(input_df, "name"))
            )
        )
    ]
    assert buckets == sorted(buckets) and max(Counter(buckets).values()) < 0.15 * len(
        buckets
    )


def test_magnitude_bucket_is_monotonic(spark):
    magnitudes = [5e-324, 1e-12, 0.001, 0.5, 0.502, 1.0, 1e9, 1e250, 1.7e308]
    input_df = spark.createDataFrame(
        [(x,) for x in sorted([0.0, *magnitudes, *[-x for x in magnitudes]])],
        "x double",
    )
    buckets = dict(collect_rows(input_df.select("x", magnitude_bucket(col("x")))))
    assert (
        list(buckets.values()) == sorted(buckets.values())
        and buckets[0.5] < buckets[0.502]
    )


def test_values_at_ranks_match_sorted_list(spark):
    rng = Random(4)
    groups = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 8) for _ in range(1000)],
        "narrow": [1000 + rng.random() / 100 for _ in range(700)],
        None: [float(rng.randint(0, 2)) for _ in range(100)],
        "single": [5.0],
        "only nulls": [],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = (1, 7, 50, 99, 100)
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    result_df = values_at_ranks(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x", ranks
    )
    expected = [
        (
            key,
            len(values),
            *[
                (
                    sorted(values)[ceil(len(values) * percentile / 100) - 1]
                    if values
                    else None
                )
                for percentile in percentiles
            ],
        )
        for key, values in groups.items()
    ]
    assert set(collect_rows(result_df)) == set(expected)


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain_edges = [(n, n + 1) for n in range(600)]
    star_edges = [(-1, -n) for n in range(2, 500)]
    degenerate_edges = [
        (2**62, 2**62 + 1),
        (2**62 + 1, 2**62),
        (7000, 7000),
        (None, 8000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(
            spark.createDataFrame(
                chain_edges + star_edges + degenerate_edges, "a long, b long"
            )
        )
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(-499, 0)),
        set(range(601)),
        {2**62, 2**62 + 1},
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        when(col("id") % 3 == 0, col("id")).otherwise(0).alias("key"),
        F.hash("id").alias("x"),
    )
    counts_df = spark.range(0, 100, 1, 2).groupBy((col("id") % 50).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        baseline_df = skewed_df.join(counts_df, "key", how).groupBy("key").sum()
        result_df = skew_join(skewed_df, counts_df, "key", how).groupBy("key").sum()
        assert "skew=true" not in get_final_plan(
            baseline_df
        ) and "skew=true" in get_final_plan(result_df)
        assert Counter(collect_rows(result_df)) == Counter(collect_rows(baseline_df))
