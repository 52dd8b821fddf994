"""Check that every query expressible in SQL matches its reference SQL on typical and edge-case input."""

from importlib.resources import files

import pytest

from tests.comparing import assert_matches_sql
from tillsift.catalogue import get_table_queries
from tillsift.plain_sql import load_sql

QUERIES = get_table_queries()
SQL_NAME_OVERRIDES = {
    "sink_parquet": "declined_legitimate_report",
    "sort_report": "all_years_report",
}

# These queries use the report's strict parsing and fail on an invalid creation time. The others treat it as null.
STRICT = {
    "approved_fraud_report",
    "cleaned_report",
    "conform_report_schema",
    "declined_legitimate_report",
    "declined_value_rollup",
    "extract_order_year",
    "filter_order_year",
    "filter_report_rules",
    "normalize_order_lines",
    "order_totals",
    "orders_with_payments",
    "parse_order_timestamp",
    "report_audit_sample",
    "report_backfill_years",
    "report_restatement_diff",
    "report_settling_curve",
    "sink_parquet",
    "sort_report",
}


def _load_sql_statements() -> dict[str, str]:
    sql_locations = {
        name: (query.__module__.split(".")[1], SQL_NAME_OVERRIDES.get(name, name))
        for name, query in QUERIES.items()
    }
    return {
        name: load_sql(package, stem)
        for name, (package, stem) in sql_locations.items()
        if files("tillsift").joinpath(package, "sql", f"{stem}.sql").is_file()
    }


SQL_STATEMENTS = _load_sql_statements()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_shop_tables(spark, shop, name):
    assert_matches_sql(QUERIES[name](spark, shop), SQL_STATEMENTS[name], shop)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_with_non_default_session_config(
    unfriendly_spark, awkward_shop, name
):
    assert_matches_sql(
        QUERIES[name](unfriendly_spark, awkward_shop),
        SQL_STATEMENTS[name],
        awkward_shop,
    )


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS.keys() - STRICT))
def test_lenient_queries_treat_invalid_creation_times_as_null(
    spark, mistimed_shop, name
):
    assert_matches_sql(
        QUERIES[name](spark, mistimed_shop), SQL_STATEMENTS[name], mistimed_shop
    )


@pytest.mark.parametrize("name", sorted(STRICT))
def test_strict_queries_raise_on_invalid_creation_times(spark, mistimed_shop, name):
    with pytest.raises(Exception, match="Not a yyyy-MM-ddTHH:mm:ss time"):
        QUERIES[name](spark, mistimed_shop).collect()


@pytest.mark.parametrize("name", QUERIES)
def test_row_counts_on_empty_tables(spark, empty_shop, name):
    fixed_row_counts = {
        "column_profile": 14,
        "daily_declines_forecast": 92,
        "fraud_threshold_sweep": 101,
    }
    assert len(QUERIES[name](spark, empty_shop).collect()) == fixed_row_counts.get(
        name, 0
    )
