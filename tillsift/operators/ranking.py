"""Exact ranks within groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, isnull, when

from tillsift.functions.binding import alias_columns
from tillsift.operators.joins import skew_join
from tillsift.operators.ordered import magnitude_bucket

Rank = Callable[[Column], Column]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `place`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit in every task
    before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def percentile_rank(percent: int) -> Rank:
    """Return a rank function for the given percentile, using the nearest-rank method."""
    return lambda count: ceil(count * percent / 100)


def upper_middle_rank(count: Column) -> Column:
    """Return the rank of the median, or of the upper median if `count` is even."""
    return floor(count / 2) + 1


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact order statistics of finite values: one row per group, with a column for each of `ranks`.

    A rank is a function of `value_count`, the group's number of non-null values, which is also returned.
    Each entry in `count_conditions` adds a count of the rows whose value matches it. Null keys form groups.

    Unlike the built-in exact `percentile`, this never sorts or holds an entire group in memory. A histogram
    locates the bucket containing each rank, and only the distinct values in those buckets are sorted.
    """
    count_conditions = {"value_count": isnotnull(value_col), **(count_conditions or {})}
    value_counts = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("_bucket", magnitude_bucket(col(value_col)))
    )
    histogram = value_counts.groupBy(*keys, "_bucket").agg(
        *[
            F.sum(when(cond, col("count")).otherwise(0)).alias(name)
            for name, cond in count_conditions.items()
        ]
    )

    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("value_count").over(group_window.orderBy("_bucket"))
    bucket_ranges = histogram.withColumns(
        {"_below": cumulative_count - col("value_count"), "_through": cumulative_count}
        | {name: F.sum(name).over(group_window) for name in count_conditions}
    )
    target_ranks = {
        name: rank_fn(col("value_count")) for name, rank_fn in ranks.items()
    }
    contains_rank = [
        rank.between(col("_below") + 1, col("_through"))
        for rank in target_ranks.values()
    ]
    # Keep the null bucket so that an all-null group still produces a row.
    target_buckets = bucket_ranges.filter(reduce(or_, contains_rank, isnull("_bucket")))

    max_rank = col("_below") + F.sum("count").over(
        Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    )
    aggs = {
        name: F.min(when(col("_reached") >= rank, col(value_col)))
        for name, rank in target_ranks.items()
    }
    return (
        skew_join(value_counts, target_buckets, [*keys, "_bucket"], nulls_match=True)
        .withColumn("_reached", max_rank)
        .groupBy(*keys, *count_conditions)
        .agg(*alias_columns(aggs))
    )
