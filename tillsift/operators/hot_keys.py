"""Detect hot keys: skewed keys with too many rows for one task, such as the marketplace account."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    unix_seconds,
    when,
)

from tillsift.functions.times import utc_date

HOT_KEY_ROWS = "spark.tillsift.hotKeyRows"
KNOWN_HOT_KEYS = "spark.tillsift.hotKeys"

_DEFAULT_HOT_KEY_ROWS = 20_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_MAX_LISTED_KEYS = 1_000
_SALT_BUCKETS_PER_SECOND = 64


@dataclass(frozen=True)
class HotKeys:
    """Predicates that match a column's hot keys; each is None if there are no such keys.

    They affect only partitioning, never results.
    """

    key: str
    overall: Column | None = None
    within_a_day: Column | None = None

    def slices(self, timestamp_column: str, *tie_breakers: Column) -> list[Column]:
        """Return the sub-partition columns for a `cumulative_scan` ordered by `timestamp_column`.

        Hot keys are split by day, and also by second if a single day has too many rows. `tie_breakers`, such
        as `tie_break_salt` or `ordered_part`, subdivide each second.
        """
        second_bucket = struct(unix_seconds(timestamp_column), *tie_breakers)
        levels = [
            (self.overall, utc_date(col(timestamp_column))),
            (self.within_a_day, second_bucket),
        ]
        return [when(is_hot, bucket) for is_hot, bucket in levels if is_hot is not None]

    def ordered_part(self, df: DataFrame, column: str) -> Column:
        """Return an order-preserving tie-breaker: the range bucket of `column`, with boundaries sampled from `df`."""
        if self.within_a_day is None:
            return lit(0)
        values = df.filter(self.within_a_day).select(column).dropna()
        boundaries = [
            row[0]
            for row in values.orderBy(F.hash(column)).take(_SALT_BUCKETS_PER_SECOND - 1)
        ]
        return size(F.filter(lit(boundaries), lambda boundary: boundary <= col(column)))

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key if there are no hot keys, so that an aggregation and a window share one shuffle."""
        return df.repartition(self.key) if self.overall is None else df


def tie_break_salt(column: str) -> Column:
    """Return a hash-based salt that breaks ties between rows whose order within a second does not matter."""
    return pmod(F.hash(column), lit(_SALT_BUCKETS_PER_SECOND))


def find_hot_keys(df: DataFrame, key: str, timestamp: Column) -> HotKeys:
    """Detect hot keys by counting a sample of rows per key and day of `timestamp`. Triggers a small Spark job.

    The session config `spark.tillsift.hotKeyRows` sets the row threshold. If there are too many hot keys to
    list, every key is treated as hot. To skip the job, set `spark.tillsift.hotKeys.<column>` to a
    comma-separated list of known hot keys, or to an empty string if there are none.
    """
    if (
        configured_keys := df.sparkSession.conf.get(f"{KNOWN_HOT_KEYS}.{key}", None)
    ) is not None:
        is_listed = (
            col(key).cast("string").isin(configured_keys.split(","))
            if configured_keys
            else None
        )
        return HotKeys(key, is_listed, is_listed)

    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample_threshold = threshold * fraction
    hot_key_counts = (
        df.filter(isnotnull(key))
        .sample(fraction, seed=0)
        .groupBy(key, utc_date(timestamp))
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("total"), F.max("count").alias("busiest_day"))
        .filter(col("total") >= sample_threshold)
        .orderBy(desc("busiest_day"))
        .take(_MAX_LISTED_KEYS + 1)
    )

    def build_predicate(count_column: str) -> Column | None:
        keys = [
            row[0] for row in hot_key_counts if row[count_column] >= sample_threshold
        ]
        if not keys:
            return None
        return col(key).isin(keys) if len(keys) <= _MAX_LISTED_KEYS else lit(True)

    return HotKeys(key, build_predicate("total"), build_predicate("busiest_day"))
