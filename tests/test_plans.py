"""Tests for the physical plan properties that determine whether queries scale to much larger inputs."""

import re

import pytest

from tests.building import get_final_plan, get_physical_plan, settings
from tillsift.catalogue import get_table_queries

QUERIES = get_table_queries()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# These queries broadcast per-state data, which is safe because the number of states is fixed.
BOUNDED_BROADCASTS = {
    "declined_value_rollup",
    "input_rule_violations",
    "payment_anomaly_scores",
}


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_joins_python_udfs_or_unbounded_broadcasts(
    spark, awkward_shop, name
):
    with settings(spark, NO_BROADCAST):
        plan = get_physical_plan(QUERIES[name](spark, awkward_shop))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)
    assert name in BOUNDED_BROADCASTS or "BroadcastExchange" not in plan


def test_report_prunes_columns_and_pushes_down_payment_filters(spark, shop):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(QUERIES["declined_legitimate_report"](spark, shop))
    lines_scan, payments_scan = re.findall(r"FileScan parquet .*", plan)
    assert not re.search("produto|id_cliente|data_arquivo", lines_scan)
    assert not re.search("score|valor_pagamento|data_processamento", payments_scan)
    assert (
        "EqualTo(status,false)" in payments_scan
        or "Not(EqualTo(status,true))" in payments_scan
    )
    assert "avaliacao_fraude.fraude" in payments_scan.split("PushedFilters")[1]


@pytest.mark.parametrize("name", ["payment_status_history", "double_charges"])
def test_ordering_payment_attempts_uses_one_shuffle_without_hot_keys(spark, shop, name):
    assert get_final_plan(QUERIES[name](spark, shop)).count("Exchange ") == 1


@pytest.mark.parametrize(
    "name", ["column_profile", "report_restatement_diff", "report_audit_sample"]
)
def test_each_feed_is_scanned_once(spark, shop, name):
    with settings(spark, NO_BROADCAST):
        assert get_final_plan(QUERIES[name](spark, shop)).count("FileScan parquet") == 2
