"""Store token ids in ORC files that support parallel reads for training and point lookups by document.

A token folder contains two datasets:

- `tokens`: one row per document, sorted by ascending `doc_id` within and across files. ORC stores the ids
  and list lengths with integer run-length encoding. Each stripe can be read by a separate task, and has a
  row index and Bloom filters on `doc_id` that let lookups skip most of the data.
- `shards`: one row per file, with its global token offset. It is written last, so its presence marks the
  folder as complete.
"""

import os
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from tokenizers import Tokenizer

from tillsift.llm.arrays import lengths_to_offsets, to_list_array, iter_text_slices
from tillsift.llm.corpus import doc_id, compute_shard_count, sanitized_text
from tillsift.llm.vocabulary import (
    SLICE_BYTES,
    TOKEN_IDS,
    TextEncoder,
    splits_on_whitespace,
    load_tokenizer,
    broadcast_tokenizer,
)

TOKENS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
SHARDS_SCHEMA = "shard int, shard_start long, n_documents long, shard_tokens long"
SHARD_BYTES = 128 << 20
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.write.format": "0.12",
    "orc.stripe.size": str(16 << 20),
    "orc.rows.between.memory.checks": "1000",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "\x01"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Encode each row's text with the `tokenizers` library, append `end_id` and write a new token folder.

    A null or empty text encodes to just `end_id`. Rows with duplicate ids are all written, ordered by text, and
    null ids sort last. The text is shuffled once, into shards of about `shard_bytes`, and encoded once. Long
    texts are never truncated, other columns are ignored, and empty input gives a folder that reads as empty.
    Fails if the token folder already exists.
    """
    spark = documents.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load_tokenizer(tokenizer_broadcast.value)
        encode = _encode_words if splits_on_whitespace(tokenizer) else _encode_batch
        encoder = TextEncoder(tokenizer, partial(encode, tokenizer))
        tokens_written = 0
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_text_slices(batch["text"], SLICE_BYTES)
        ):
            ids = encoder.encode(rows["text"])
            lengths = ids.value_lengths().to_numpy()
            offsets = lengths_to_offsets(lengths + 1)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shard": np.full(
                        len(rows), TaskContext.get().partitionId(), np.int32
                    ),
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(
                        offsets,
                        np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id),
                    ),
                }
            )
            tokens_written += offsets[-1]

    id_order = col("doc_id").asc_nulls_last()
    shards = documents.select(doc_id(), sanitized_text()).repartitionByRange(
        compute_shard_count(documents, shard_bytes), id_order
    )
    tokens = shards.sortWithinPartitions(id_order, "text").mapInArrow(
        encode_shard, TOKENS_SCHEMA
    )
    tokens.write.options(**ORC_OPTIONS).orc(f"{folder}/tokens")

    shard_sizes = _read_tokens(spark, folder).groupBy("shard")
    shard_sizes = shard_sizes.agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("shard_tokens")
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_sizes.withColumn("shard_start", shard_start).write.orc(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for all documents, or only those in `doc_ids`.

    `start` is the document's token offset across the whole folder. Column pruning skips `ids` when it is not
    used. The broadcast shard table has one small row per file.
    """
    tokens = _read_tokens(spark, folder)
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    shards = (
        spark.read.schema(SHARDS_SCHEMA)
        .orc(f"{folder}/shards")
        .select("shard", "shard_start")
    )
    start = col("shard_start") + col("start_in_shard")
    return tokens.join(shards, "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{folder}/tokens")


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    return pa.array(
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        TOKEN_IDS,
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode words at half the cost of `_encode_batch` by joining them with a separator and splitting the ids."""
    separator_ids = _encode_batch(tokenizer, [_WORD_SEPARATOR]).values.to_numpy()
    parts = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = words[start : start + _WORDS_PER_CALL]
        ids = _encode_batch(
            tokenizer, [f" {_WORD_SEPARATOR} ".join([*chunk, ""])]
        ).values.to_numpy()
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(word_ends) == len(chunk):
            parts.append(
                to_list_array(
                    np.append(0, word_ends - np.arange(len(chunk))),
                    np.delete(ids, word_ends),
                )
            )
        else:
            parts.append(_encode_batch(tokenizer, chunk))
    return pa.chunked_array(parts, TOKEN_IDS).combine_chunks()
