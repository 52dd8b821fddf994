"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    xxhash64,
)

from tillsift.operators.bloom import in_bloom_filter
from tillsift.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_LABELS = 1000
ROW_KEY = ["doc_id", "text_hash"]


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns. The text hash distinguishes rows with duplicate or null IDs."""
    return [doc_id(), xxhash64(sanitized_text()).alias("text_hash")]


def bloom_might_contain(keys_df: DataFrame, on: Sequence[str] = ROW_KEY) -> Column:
    """Return whether a row's key might be in the materialized `keys_df`, so that other rows can skip the join.

    Uses a Bloom filter of at most 16 MB. Above roughly ten million keys it saturates and produces more
    false positives, which the join then resolves.
    """
    return in_bloom_filter(keys_df, on, keys_df.count(), written=True)


def compute_shard_count(documents: DataFrame, shard_bytes: int) -> int:
    """Return the shard count for at most about `shard_bytes` of text per shard and at least one shard per core."""
    total_bytes = (
        documents.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    )
    return max(
        math.ceil(total_bytes / shard_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )


def sample_by_label(examples: DataFrame, label: Column, max_chars: int) -> DataFrame:
    """Sample distinct, untruncated texts for each label until their total length reaches `max_chars`.

    Returns `(label, place, text)`, where `place` is the 1-based row number within the label. Sampling depends
    only on a hash of the text, so it is deterministic. Rows with a null label or no text are dropped.
    The sample is materialized to shared storage.
    """
    labeled_df = examples.select(label.alias("label"), sanitized_text()).filter(
        "label IS NOT NULL AND text != ''"
    )
    # Oversample by 2x plus a few rows so that there is enough data for the exact cutoff below.
    fraction = 2 * max_chars / F.sum(length("text")) + 20 / count("*")
    fractions = labeled_df.groupBy("label").agg(fraction).take(MAX_LABELS + 1)
    if len(fractions) > MAX_LABELS:
        raise ValueError(f"A classifier can tell at most {MAX_LABELS} labels apart")

    label_fraction = create_map(*(lit(value) for row in fractions for value in row))[
        col("label")
    ]
    normalized_hash = xxhash64("text") / 2.0**64 + 0.5
    sampled_df = labeled_df.filter(
        normalized_hash <= label_fraction if fractions else lit(False)
    ).distinct()
    window = Window.partitionBy("label").orderBy(xxhash64("text"), "text")
    chars_before = F.sum(length("text")).over(window) - length("text")
    ranked_df = sampled_df.select(
        "label",
        row_number().over(window).alias("place"),
        "text",
        chars_before.alias("before"),
    )
    return materialize(
        ranked_df.filter(col("before") < max_chars).drop("before").repartition("place")
    )
