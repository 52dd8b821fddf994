"""Equi-joins that avoid sending all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `skewed_df`, which may be arbitrarily skewed, to the per-key rows of `lookup_df`.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A lookup that was just aggregated by the join key breaks the
    first condition, and a downstream aggregate by that key breaks the second, so a regular join would send
    the hot key to one task. Adding the key's hash to the join condition forces dedicated shuffles, at the
    cost of one extra shuffle of the lookup. Spark's size check still decides whether to broadcast it.

    `how` is `inner`, `left`, `semi` or `anti`. Prefer a regular join when both sides have few rows per
    key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = [f"_fact_{key}" for key in keys]
    key_pairs = [
        (col(key), col(lookup_key)) for key, lookup_key in zip(keys, lookup_keys)
    ]
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    renamed = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return skewed_df.join(
        renamed, [*conditions, F.hash(*keys) == F.hash(*lookup_keys)], how
    ).drop(*lookup_keys)


def anti_join_aggregate(
    aggregated_df: DataFrame, other_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows of an aggregate grouped by `key` that have no match in `other_df`.

    Spark may push an anti join below the aggregate, where one task would get all rows of a hot key. An
    outer join is not pushed down.
    """
    other_keys = other_df.select(key).distinct().withColumn("_present", lit(True))
    return (
        aggregated_df.join(other_keys, key, "left")
        .filter(isnull("_present"))
        .drop("_present")
    )
