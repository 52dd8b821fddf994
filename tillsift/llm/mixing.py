"""Resample sources to target weights using pivotal sampling (dependent rounding).

All documents in a source have the same expected number of copies: the source's target divided by its size.
Rounding them independently would give a word count error that grows with the square root of the document count.
Pivotal sampling instead pairs documents and transfers probability between them, weighted by word count, until
one reaches 0 or 1. Each step preserves both the per-document expectations and the total word count. Undecided
documents are paired again at the next level of a tree, leaving at most one per source to round at the root.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillsift.llm.arrays import concat_ranges, find_run_offsets, mix64, rebatch_by_group
from tillsift.llm.corpus import WORD_PATTERN, doc_id, sanitized_text
from tillsift.operators.joins import skew_join
from tillsift.sources.scratch import materialize

FAN_IN = 256

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the sampling plan: `(doc_id, source, size, source_size, target, copies)` per row, with sizes in words.

    `weights` is either a mapping by source, where missing sources default to 0, or a sequence cycled over the
    sources in code point order. Null is a separate source and sorts last. `budget` times the total word count
    is allocated by weight. Each target is capped at `max_copies` times its source's size, and the excess is
    redistributed to the other sources.

    Each source's sampled word count is within half a document of its target. For documents without words, the
    expected number of copies is rounded down. Ids may be null or duplicated: rows with the same id, source and
    size get the same number of copies. The plan depends on `seed`, but not on row order or partitioning.
    Null texts count as zero words, and long texts are not truncated. Other columns are ignored, and empty input
    returns an empty result.
    """
    units_df = materialize(
        documents.groupBy(*_sampling_unit_columns()).agg(count("*").alias("rows"))
    )
    units_df = units_df.withColumn("words", col("size") * col("rows"))
    num_leaves = ceil(count("*") / fan_in).alias("leaves")
    sizes_df = units_df.groupBy("source").agg(
        F.sum("words").alias("source_size"), num_leaves
    )
    rounded_df = _round_copies(
        units_df,
        compute_source_targets(sizes_df, weights, budget, max_copies),
        seed,
        fan_in,
    )
    exploded_df = rounded_df.withColumn("row", explode(sequence(lit(1), "rows")))
    return exploded_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    documents: DataFrame, weights: Weights, **options: float
) -> DataFrame:
    """Resample documents to the copy counts from `plan_mix` with the given options, preserving all columns."""
    join_keys = ["doc_id", "source", "size"]
    plan_df = (
        plan_mix(documents, weights, **options)
        .filter("copies > 0")
        .select(*join_keys, "copies")
        .distinct()
    )
    joined_df = skew_join(
        documents.select(*_sampling_unit_columns(), struct("*").alias("row")),
        plan_df,
        join_keys,
        nulls_match=True,
    )
    return joined_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def compute_source_targets(
    sizes_df: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Add a `target` word count to a DataFrame with `source` and `source_size` columns.

    Uses water-filling: all sources below their cap get the same number of words per unit of weight. Each
    iteration raises that level by redistributing the excess from capped sources, until no more reach their cap.
    """
    weighted_df = materialize(_with_weights(sizes_df, weights))
    cap = max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = weighted_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return weighted_df.withColumn(
                "target", least(col("weight") * level, cap.cast("double"))
            )
        level = next_level


def _sampling_unit_columns() -> list[Column]:
    word_count = regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")
    return [
        doc_id(),
        col("source").cast("string").alias("source"),
        word_count.alias("size"),
    ]


def _with_weights(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sizes_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))

    # Source cardinality can be high (e.g. web domains), so number sources per range partition and add offsets.
    source_order = col("source").asc_nulls_last()
    partitioned_df = materialize(
        sizes_df.repartitionByRange(source_order).withColumn(
            "range", spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("range").count().select("range", offset.alias("before"))
    )
    source_idx = (
        col("before")
        + row_number().over(Window.partitionBy("range").orderBy(source_order))
        - 1
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (source_idx % len(weights)).cast("int"),
    )
    return partitioned_df.join(offsets_df, "range").select(
        *sizes_df.columns, weight.alias("weight")
    )


def _round_copies(
    units_df: DataFrame, targets_df: DataFrame, seed: int, fan_in: int
) -> DataFrame:
    """Add `copies` by pivotal sampling over one tree per source, materializing one table per tree level."""
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    unit_hash = xxhash64(lit(seed), "doc_id", "source", "size")
    pending_df = skew_join(units_df, targets_df, "source", nulls_match=True).select(
        *units_df.columns,
        "source_size",
        "target",
        floor(expected_copies).alias("whole"),
        (expected_copies % 1).alias("chance"),
        unit_hash.alias("draw"),
        xxhash64(isnull("source"), "source").alias("tree"),
        pmod(unit_hash, "leaves").alias("node"),
    )

    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided_dfs = []
    num_nodes = targets_df.agg(F.max("leaves")).first()[0] or 1
    while True:
        partitioned_df = pending_df.repartition("tree", "node").sortWithinPartitions(
            "tree", "node", "draw"
        )
        sampled_df = materialize(
            partitioned_df.mapInArrow(_sample_tree_nodes, pending_df.schema)
        )
        if num_nodes == 1:
            combined_df = reduce(DataFrame.unionByName, decided_dfs, sampled_df)
            return combined_df.withColumn(
                "copies", (col("whole") + F.round("chance")).cast("int")
            )
        decided_dfs.append(sampled_df.filter(~is_undecided))
        pending_df = sampled_df.filter(is_undecided).withColumn(
            "node", floor(col("node") / fan_in)
        )
        num_nodes = -(-num_nodes // fan_in)


def _sample_tree_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply pivotal steps to document pairs within each tree node until at most one document is undecided."""
    for batch, offsets in rebatch_by_group(batches, "tree", "node"):
        words = batch["words"].to_numpy()
        hashes = batch["draw"].to_numpy().view(np.uint64)
        probs = np.where(words > 0, batch["chance"].to_numpy(), 0.0)
        node_ids = np.repeat(offsets[:-1], np.diff(offsets))
        while True:
            undecided = np.flatnonzero((probs > 0) & (probs < 1))
            run_offsets = find_run_offsets(node_ids[undecided])
            pair_counts = np.diff(run_offsets) // 2
            if not pair_counts.any():
                break
            pair_starts = np.repeat(run_offsets[:-1], pair_counts) + 2 * concat_ranges(
                np.zeros_like(pair_counts), pair_counts
            )
            left = undecided[pair_starts]
            right = undecided[pair_starts + 1]
            uniform_draw = mix64(hashes[left] ^ mix64(hashes[right])) / 2.0**64
            probs[left], probs[right] = _apply_pivotal_step(
                probs[left], words[left], probs[right], words[right], uniform_draw
            )
        yield batch.set_column(
            batch.schema.get_field_index("chance"), "chance", pa.array(probs)
        )


def _apply_pivotal_step(
    left_prob: np.ndarray,
    left_words: np.ndarray,
    right_prob: np.ndarray,
    right_words: np.ndarray,
    uniform_draw: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's probabilities after randomly shifting as much word-weighted mass as possible to one side."""
    total_mass = left_prob * left_words + right_prob * right_words
    left_max = np.minimum(total_mass, left_words)
    left_min = np.maximum(total_mass - right_words, 0)
    choose_left = (
        uniform_draw * (left_max - left_min) < left_prob * left_words - left_min
    )
    right_mass = np.where(
        choose_left, total_mass - left_max, np.minimum(total_mass, right_words)
    )
    return (
        np.where(choose_left, left_max, left_min) / left_words,
        right_mass / right_words,
    )
