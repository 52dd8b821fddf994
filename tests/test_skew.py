"""Skew tests: with a third of all rows on one key, results must stay correct and the key must span partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.building import NOON, get_final_plan, settings
from tests.comparing import assert_matches_sql, collect_rows
from tillsift.catalogue import get_table_queries
from tillsift.operators.hot_keys import HOT_KEY_ROWS, KNOWN_HOT_KEYS
from tillsift.plain_sql import load_sql
from tillsift.sources.tables import read_feeds, read_table

QUERIES = get_table_queries()
# Cluster thresholds, scaled down to the size of the test tables.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS: "1000",
}
HOT_ORDER = "hot"
STEADY_CUSTOMER = -1
SUDDEN_CUSTOMER = -2


@pytest.fixture(scope="module")
def skewed_shop(spark, shop, tmp_path_factory) -> str:
    """Write a skewed dataset and return its directory.

    Three hot keys each get a third of the rows: one order, one customer, and a second
    customer whose rows all share a timestamp.
    """
    output_dir = tmp_path_factory.mktemp("skewed")
    lines_df, payments_df = read_feeds(spark, shop)
    bucket = pmod(xxhash64("id_pedido"), lit(3))
    order_id = when(bucket == 0, HOT_ORDER).otherwise(
        concat(lit("order-"), "id_pedido")
    )
    skewed_cols = {
        "id_pedido": order_id,
        "id_cliente": when(bucket == 1, STEADY_CUSTOMER)
        .when(bucket == 2, SUDDEN_CUSTOMER)
        .cast("bigint"),
        "data_criacao": when(bucket == 1, col("data_criacao")).otherwise(NOON),
    }
    lines_df.withColumns(skewed_cols).repartition(8).write.parquet(
        f"{output_dir}/pedidos.parquet"
    )
    repeated_charges_df = payments_df.withColumns(
        {"id_pedido": order_id, "valor_pagamento": lit(10.0)}
    )
    repeated_charges_df.repartition(8).write.parquet(f"{output_dir}/pagamentos.parquet")
    for table_name in ("pedidos_csv", "pagamentos_json", "estados", "chargebacks"):
        read_table(spark, shop, table_name).write.parquet(
            f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


def get_reference_sql(query_name: str) -> str:
    return load_sql(QUERIES[query_name].__module__.split(".")[1], query_name)


@pytest.mark.parametrize(
    ("name", "column", "key"),
    [
        ("payment_status_history", "id_pedido", HOT_ORDER),
        ("double_charges", "id_pedido", HOT_ORDER),
        ("order_risk_features", "id_cliente", STEADY_CUSTOMER),
        ("order_risk_features", "id_cliente", SUDDEN_CUSTOMER),
    ],
)
def test_hot_key_rows_are_distributed_across_partitions(
    spark, skewed_shop, name, column, key
):
    with settings(spark, LARGE_DATA_CONF):
        result_df = QUERIES[name](spark, skewed_shop)
        assert_matches_sql(result_df, get_reference_sql(name), skewed_shop)
        key_partitions = collect_rows(result_df.select(column, spark_partition_id()))
    rows_per_partition = Counter(
        partition_id for value, partition_id in key_partitions if value == key
    )
    assert max(rows_per_partition.values()) < 0.3 * rows_per_partition.total()


def test_configured_hot_key_is_distributed_without_detection(spark, skewed_shop):
    hot_key_conf = {
        HOT_KEY_ROWS: str(10**9),
        f"{KNOWN_HOT_KEYS}.id_pedido": f"other,{HOT_ORDER}",
    }
    with settings(spark, LARGE_DATA_CONF | hot_key_conf):
        key_partitions = collect_rows(
            QUERIES["double_charges"](spark, skewed_shop).select(
                "id_pedido", spark_partition_id()
            )
        )
    assert (
        len(
            {
                partition_id
                for order_id, partition_id in key_partitions
                if order_id == HOT_ORDER
            }
        )
        > 4
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_decline_streaks",
        "decline_recovery_by_method",
        "declined_legitimate_report",
        "frequent_product_sets",
        "reorders_after_decline",
        "retry_method_transitions",
        "return_after_decline",
    ],
)
def test_results_match_reference_sql_on_skewed_data(spark, skewed_shop, name):
    with settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(
            QUERIES[name](spark, skewed_shop), get_reference_sql(name), skewed_shop
        )


@pytest.mark.parametrize(
    "name", ["processing_delay_percentiles", "top_declined_products"]
)
def test_hot_order_triggers_aqe_skew_join(spark, skewed_shop, name):
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "32"}):
        assert "skew=true" in get_final_plan(QUERIES[name](spark, skewed_shop))
