"""Checks for duplicate, inconsistent or mispriced order lines that distort totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    isnull,
    size,
    struct,
    when,
    xxhash64,
)

from tillsift.functions.amounts import is_positive
from tillsift.operators.joins import skew_join
from tillsift.operators.ranking import percentile_rank, values_at_ranks
from tillsift.schemas import ORDER_LINE_SCHEMA


def repeated_order_lines(lines: DataFrame) -> DataFrame:
    """Return duplicated order lines and the excess value that the duplicates add.

    `delivery_days` greater than 1 indicates a redelivery rather than a duplicate within one file.
    """
    return (
        lines.groupBy(ORDER_LINE_SCHEMA.names)
        .agg(
            count("*").alias("copies"),
            # The set holds at most one entry per day, and a distinct count would shuffle all lines a second time.
            size(collect_set("data_arquivo")).cast("bigint").alias("delivery_days"),
            F.min("data_arquivo").alias("first_delivery"),
            F.max("data_arquivo").alias("last_delivery"),
        )
        .filter(col("copies") > 1)
        .withColumn(
            "excess_value",
            (col("copies") - 1) * col("valor_unitario") * col("quantidade"),
        )
    )


def split_orders(lines: DataFrame) -> DataFrame:
    """Return orders whose lines differ in state, creation time or customer, treating null as a distinct value.

    `total_count` is the number of separate totals that the report produces for the order.
    """
    header_cols = ["uf", "data_criacao", "id_cliente"]
    lines_with_id = lines.filter(isnotnull("id_pedido"))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    header_hash = xxhash64(*header_cols, *map(isnull, header_cols))
    order_flags = lines_with_id.groupBy("id_pedido").agg(
        (F.min(header_hash) < F.max(header_hash)).alias("varies")
    )
    # Each distinct count multiplies the rows to shuffle, so compute them only for the few inconsistent orders.
    return (
        skew_join(lines_with_id, order_flags.filter("varies"), "id_pedido", "semi")
        .groupBy("id_pedido")
        .agg(
            count("*").alias("line_count"),
            count_distinct(struct("uf")).alias("state_count"),
            count_distinct(struct("data_criacao")).alias("time_count"),
            count_distinct(struct("id_cliente")).alias("customer_count"),
            count_distinct(struct("uf", "data_criacao")).alias("total_count"),
        )
    )


def price_outliers(lines: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return lines priced more than `factor` times above or below their product's exact (lower) median price."""
    price = col("valor_unitario")
    valid_lines = lines.filter(isnotnull("produto") & is_positive(price)).select(
        "id_pedido", "produto", price
    )
    medians = values_at_ranks(
        valid_lines,
        ["produto"],
        "valor_unitario",
        {"median_price": percentile_rank(50)},
    )
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    with_median = skew_join(valid_lines, medians.select("produto", median), "produto")
    return with_median.withColumn("direction", direction).filter(isnotnull("direction"))
