"""Tests for the report's business rules, using inputs small enough to verify by hand."""

from datetime import datetime
from math import nan

import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from tests.building import (
    line,
    make_order_lines_df,
    payment,
    make_payments_df,
    settings,
)
from tests.comparing import assert_same_rows, collect_rows
from tillsift import declined_legitimate_report
from tillsift.operators.conform import ColumnError
from tillsift.plans.report import sort_report
from tillsift.schemas import REPORT_SCHEMA
from tillsift.sources.tables import read_feeds

NOON = datetime(2025, 3, 1, 12)


@pytest.fixture
def report(spark):
    def run_report(lines, payments, year=2025):
        return collect_rows(
            declined_legitimate_report(
                make_order_lines_df(spark, *lines),
                make_payments_df(spark, *payments),
                year,
            )
        )

    return run_report


def test_includes_only_legitimate_declines_for_report_year(report):
    lines = [
        line("kept", 45.5, 2),
        line("approved"),
        line("fraud"),
        line("old", at="2024-06-01T08:00:00"),
    ]
    payments = [
        payment("kept", score=0.99),
        payment("approved", True),
        payment("fraud", fraud=True),
        payment("old"),
    ]
    assert report(lines, payments) == [("kept", "SP", "PIX", 91.0, NOON)]
    assert [row[0] for row in report(lines, payments, 2024)] == ["old"]


def test_year_filter_includes_first_and_last_second(report):
    timestamps = [
        "2024-12-31T23:59:59",
        "2025-01-01T00:00:00",
        "2025-12-31T23:59:59",
        "2026-01-01T00:00:00",
    ]
    actual = report(
        [line(ts, at=ts) for ts in timestamps],
        [payment(ts, at="2030-01-01T00:00:00") for ts in timestamps],
    )
    assert [row[0] for row in actual] == timestamps[1:3]


def test_returns_one_row_per_decline_regardless_of_approvals(report):
    payments = [
        payment("a"),
        payment("a"),
        payment("a", method="BOLETO"),
        payment("a", True),
    ]
    assert [row[2:4] for row in report([line("a", 7.0)], payments)] == [
        ("BOLETO", 7.0),
        ("PIX", 7.0),
        ("PIX", 7.0),
    ]


def test_groups_order_totals_by_state_and_timestamp(report):
    lines = [
        line("a", 1.0),
        line("a", 1.0),
        line("a", 4.0, uf="RJ"),
        line("a", 8.0, at="2025-03-01T12:00:01"),
    ]
    assert [row[3] for row in report(lines, [payment("a")])] == [4.0, 2.0, 8.0]


def test_excludes_null_filter_values_and_unmatched_join_keys(report):
    lines = [
        line(None),
        line("untimed", at=None),
        line("status"),
        line("flag"),
        line("check"),
        line("Case"),
    ]
    payments = [
        payment(None),
        payment("untimed"),
        payment("status", None),
        payment("flag", fraud=None),
        payment("case"),
    ]
    assert (
        report(lines, [*payments, payment("check") | {"avaliacao_fraude": None}]) == []
    )


def test_totals_skip_nulls_but_include_nan_and_negative_amounts(report):
    lines = [
        line("part", None),
        line("part", 3.0),
        line("none", 5.0, None),
        line("nan", nan),
        line("nan"),
        line("back", 2.0, -1),
    ]
    actual = report(
        lines, [payment(order_id) for order_id in ("part", "none", "nan", "back")]
    )
    assert_same_rows(
        [(row[0], row[3]) for row in actual],
        [("part", 3.0), ("none", None), ("nan", nan), ("back", -2.0)],
    )


def test_sorts_rows_in_binary_order_with_nulls_first(report):
    sort_keys = [
        (None, "PIX"),
        ("A", None),
        ("A", ""),
        ("Z", "PIX"),
        ("b", "PIX"),
        ("Á", "PIX"),
    ]
    lines = [line(str(-n), uf=state) for n, (state, _) in enumerate(sort_keys)]
    payments = [
        payment(str(-n), method=method) for n, (_, method) in enumerate(sort_keys)
    ]
    assert [row[1:3] for row in report(lines[::-1], payments)] == sort_keys


def test_malformed_timestamp_raises_even_on_filtered_out_line(report):
    with pytest.raises(Exception, match="Not a yyyy-MM-ddTHH:mm:ss time: 2019-01-01"):
        report([line("a"), line(None, at="2019-01-01")], [payment("a")])


def test_reports_missing_columns_before_execution(spark):
    lines_df = make_order_lines_df(spark)
    payments_df = make_payments_df(spark)
    with pytest.raises(ColumnError, match="Missing in the order lines: uf, quantidade"):
        declined_legitimate_report(lines_df.drop("uf", "quantidade"), payments_df, 2025)
    with pytest.raises(ColumnError, match="Missing in the payments: avaliacao_fraude"):
        declined_legitimate_report(lines_df, payments_df.drop("avaliacao_fraude"), 2025)


def test_normalizes_types_and_column_case_and_requires_only_used_columns(spark):
    lines_df = spark.sql(
        "SELECT 7 ID_PEDIDO, 'SP' UF, TIMESTAMP_NTZ'2025-03-01 12:00' DATA_CRIACAO, "
        "'2.5' VALOR_UNITARIO, 2 QUANTIDADE"
    )
    payments_df = make_payments_df(spark, payment("7")).drop(
        "valor_pagamento", "data_processamento"
    )
    result_df = declined_legitimate_report(lines_df, payments_df, 2025)
    assert result_df.schema.simpleString() == REPORT_SCHEMA.simpleString()
    assert collect_rows(result_df) == [("7", "SP", "PIX", 5.0, NOON)]


def test_result_is_independent_of_input_partitioning_and_row_order(spark, shop):
    lines_df, payments_df = read_feeds(spark, shop)
    expected = collect_rows(declined_legitimate_report(lines_df, payments_df, 2025))
    actual = collect_rows(
        declined_legitimate_report(
            lines_df.repartition(7), payments_df.repartition(3), 2025
        )
    )
    assert_same_rows(actual, expected)
    assert [row[0] for row in actual] == [row[0] for row in expected]


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).select(
        [least("id", lit(0)).alias(name) for name in REPORT_SCHEMA.names]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = [
            row[0]
            for row in sort_report(duplicates_df).select(spark_partition_id()).collect()
        ]
    assert len(partition_ids) == 8000 and len(set(partition_ids)) >= 4
