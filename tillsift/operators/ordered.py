"""Skew-resistant running totals and previous/next values per key.

A window partitioned by customer sorts the marketplace account in a single task. This module splits a hot
key's rows into *slices*, contiguous ranges of the sort order. Each slice is aggregated, a prefix scan over
the aggregates computes the carry from preceding slices, and that carry is prepended to the slice as a row.
The result matches a regular window, which is still used for keys that are not hot.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    signum,
)

from tillsift.functions.binding import alias_columns

_BUCKETS_PER_E_FOLD = 1_024


def magnitude_bucket(value: Column) -> Column:
    """Map a finite number to a monotonically non-decreasing log-scale bucket about 0.1 percent wide."""
    log_magnitude = log1p(least(F.abs(value), lit(1e200)) * 1e12)
    return floor(signum(value) * log_magnitude * _BUCKETS_PER_E_FOLD)


def cumulative_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: Sequence[Column],
    *,
    totals: Mapping[str, Column] | None = None,
    nearest: Mapping[str, Column] | None = None,
    ahead: bool = False,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, or the following rows if `ahead` is set.

    Each expression in `totals` is summed over those rows, defaulting to 0. Each expression in `nearest`
    must increase with `order_by`, such as a timestamp or a struct that starts with one; it yields the
    maximum preceding or minimum following value, ignoring nulls. The current row is always excluded.

    `slices` go from coarse to fine, must be non-decreasing in `order_by`, and are null for keys that need
    no splitting at that level. `HotKeys.slices` builds them for time-ordered data.
    """
    totals, nearest = totals or {}, nearest or {}
    direction, nearest_agg = (desc, F.min) if ahead else (asc, F.max)
    aggregations = {name: F.sum(name) for name in totals} | {
        name: nearest_agg(name) for name in nearest
    }

    def scan_level(
        level_df: DataFrame, slice_cols: list[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        ordering = [direction(name) for name in sort_cols]
        if slice_cols:
            slice_aggs = (
                level_df.filter(isnotnull(slice_cols[0]))
                .groupBy(*keys, *slice_cols)
                .agg(*alias_columns(aggregations))
            )
            carry_rows = scan_level(slice_aggs, slice_cols[:-1], slice_cols[-1:])
            level_df = level_df.unionByName(
                carry_rows.withColumn("_carry", lit(True)), allowMissingColumns=True
            )
            ordering.insert(0, desc("_carry"))
        window = Window.partitionBy(*keys, *slice_cols).orderBy(*ordering)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        scanned = level_df.withColumns(
            {name: agg.over(frame) for name, agg in aggregations.items()}
        )
        return (
            scanned.filter(isnull("_carry")).drop("_carry") if slice_cols else scanned
        )

    named_slices = {
        f"_slice_{depth}": expression for depth, expression in enumerate(slices)
    }
    scan_input = df.withColumns({**named_slices, **totals, **nearest})
    scanned = scan_level(scan_input, list(named_slices), order_by).drop(*named_slices)
    return scanned.withColumns({name: coalesce(name, lit(0)) for name in totals})
