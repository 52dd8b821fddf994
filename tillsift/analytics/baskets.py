"""Market basket analysis: products that are frequently ordered together."""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from tillsift.operators.joins import skew_join
from tillsift.operators.payments import with_outcome
from tillsift.sources.scratch import materialize

_COUNT_COLUMNS = ("order_count", "declined_orders")


def frequent_product_sets(
    lines: DataFrame,
    payments: DataFrame,
    min_orders: int = 5,
    least_support: float = 0.001,
) -> DataFrame:
    """Find all frequent itemsets of two or more products and count their orders with a false decline.

    Itemsets grow by one product per iteration, and each iteration is materialized to shared storage. An
    itemset is extended only by later products that were frequent with its prefix, so the cost scales with
    the frequent itemsets rather than all subsets of a basket. Large baskets are not truncated.
    """
    items = lines.select("id_pedido", "produto").dropna()
    total_orders = items.select("id_pedido").distinct().count()
    threshold = max(min_orders, ceil(total_orders * Fraction(str(least_support))))

    candidate_items = (
        items.groupBy("produto")
        .agg(count("*").alias("lines"))
        .filter(col("lines") >= threshold)
    )
    item_lookup = materialize(
        candidate_items.withColumn("item", monotonically_increasing_id())
    )
    basket = sort_array(collect_set("item")).alias("basket")
    orders = with_outcome(
        skew_join(items, item_lookup, "produto").groupBy("id_pedido").agg(basket),
        payments,
    )
    baskets = orders.select(
        array().cast("array<bigint>").alias("items"),
        "basket",
        lit(1).alias("order_count"),
        col("declined").cast("int").alias("declined_orders"),
    )

    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = (
            _expand_prefixes(baskets)
            .withColumn("item", explode("basket"))
            .drop("basket")
        )
        support_counts = candidates.groupBy("items", "item").agg(*_sum_counts())
        levels.append(
            materialize(support_counts.filter(col("order_count") >= threshold))
        )
        frequent = skew_join(
            candidates, levels[-1].select("items", "item"), ["items", "item"], "semi"
        )
        baskets = frequent.groupBy("stem", "items", *_COUNT_COLUMNS).agg(basket)

    itemsets = reduce(DataFrame.union, levels).select(
        array_append("items", col("item")).alias("items"), *_COUNT_COLUMNS
    )
    members = skew_join(
        itemsets.withColumn("item", explode("items")), item_lookup, "item"
    )
    return (
        members.groupBy(itemsets.columns)
        .agg(sort_array(collect_list("produto")).alias("products"))
        .select(
            "products",
            size("products").alias("set_size"),
            "order_count",
            (col("order_count") / total_orders).alias("support"),
            "declined_orders",
        )
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _expand_prefixes(baskets: DataFrame) -> DataFrame:
    """Extend the `items` prefix with each product in a basket, keeping the suffix as the new basket.

    The shuffle merges identical prefix/suffix pairs and distributes a large basket's pairs across tasks.
    """
    exploded = baskets.select("*", posexplode("basket").alias("place", "item"))
    prefix = array_append("items", col("item")).alias("items")
    suffix = F.slice("basket", col("place") + 2, size("basket")).alias("basket")
    prefixes = (
        exploded.filter(col("place") + 1 < size("basket"))
        .groupBy(prefix, suffix)
        .agg(*_sum_counts())
    )
    return materialize(prefixes.withColumn("stem", monotonically_increasing_id()))
