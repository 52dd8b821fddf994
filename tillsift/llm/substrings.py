"""Exact substring deduplication: remove passages found in an earlier document, using one FM-index per shard.

Querying every shard's index with every document would be quadratic. Shards are instead partitioned by content,
so that identical windows always land in the same shard:

1. Each window is assigned an anchor (a minimizer): the smallest hash among its shorter word n-grams.
   Consecutive windows with the same anchor form a passage.
2. Anchors are counted across the corpus. A passage whose anchor occurs only once cannot have a match.
3. The remaining passages are partitioned by anchor. Passages with a hot anchor are split into single windows and
   partitioned by the full window hash. Each block of documents sends only its earliest copy of a passage.
4. Each shard indexes its distinct passages and queries the index with them. Matches of at least the window
   length are reported back if they occur in an earlier document.

Hashes are used only for partitioning. Matching compares the words themselves, so the result is exact. The text is
shuffled once, into blocks, and all three passes over it reuse that shuffle.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from tillsift.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    find_run_offsets,
    mix64,
    split_words,
)
from tillsift.llm.corpus import doc_id, compute_shard_count, sanitized_text
from tillsift.llm.fm_index import NO_OWNER, FMIndex

WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20
HOT_ANCHOR_THRESHOLD = 4096
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"

_BLOCKS_PER_BUCKET = 4
_ANCHOR_COUNTS_SCHEMA = "bucket long, block long, anchors array<long>, uses array<int>"
_SHARED_ANCHORS_SCHEMA = "block long, anchors array<long>, crowded array<boolean>"
# Sent from a block to a shard: passages, each with its earliest document and its count and positions there.
_SHARD_PAYLOAD_SCHEMA = (
    "shard long, block long, passages binary, owners array<long>, copies array<int>, starts array<int>, "
    "repeats array<int>"
)
_REPEATS_SCHEMA = "block long, repeats array<int>"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    *,
    block_bytes: int = BLOCK_BYTES,
    crowded_from: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller id.

    Returns one `RESULT_SCHEMA` row per input row. A window is `window` consecutive words, matched against the
    original input. `spans` holds the removed ranges as zero-based, end-exclusive word indices, and `text` holds
    the remaining words joined by single spaces. A null or empty text has no words. Repeats within a document, or
    between rows with the same id, are kept. Null ids sort last. Long texts are not truncated, and neither
    `block_bytes` nor `crowded_from` (the hot anchor threshold) affects the result. Other columns are ignored, and
    empty input gives an empty result.
    """
    num_blocks = compute_shard_count(documents, block_bytes)
    steps = _DedupConfig(
        window, num_blocks, math.ceil(num_blocks / _BLOCKS_PER_BUCKET), crowded_from
    )
    texts = documents.select(doc_id(), sanitized_text())
    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
    ).groupBy("block")

    def apply_to_groups(
        groups: GroupedData,
        func: Callable[[_DedupConfig, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        def apply(group: pa.Table) -> pa.Table:
            return func(steps, group)

        return groups.applyInArrow(apply, schema)

    anchor_counts = apply_to_groups(blocks, _count_anchors, _ANCHOR_COUNTS_SCHEMA)
    shared = apply_to_groups(
        anchor_counts.groupBy("bucket"), _find_shared_anchors, _SHARED_ANCHORS_SCHEMA
    )
    payloads = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        partial(_build_shard_payloads, steps), _SHARD_PAYLOAD_SCHEMA
    )
    repeats = apply_to_groups(
        payloads.groupBy("shard"), _find_repeats_in_shard, _REPEATS_SCHEMA
    )
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        partial(_remove_repeats, steps), RESULT_SCHEMA
    )


class _DedupConfig(NamedTuple):
    """Settings shared by all stages of a deduplication run."""

    window: int
    shards: int
    buckets: int
    crowded_from: int


class _Passages(NamedTuple):
    """Runs of consecutive windows in a block: first word position, window count and partitioning hash."""

    starts: np.ndarray
    windows: np.ndarray
    routes: np.ndarray

    def take(self, selection: np.ndarray) -> "_Passages":
        return _Passages(*(values[selection] for values in self))


def _read_block(block: pa.Table) -> tuple[pa.Array, TokenizedTexts]:
    """Return a block's ids and words in a deterministic order, so word positions are stable across passes."""
    ordered = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return ordered["doc_id"].combine_chunks(), split_words(
        ordered["text"].combine_chunks()
    )


def _flatten(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def _source_blocks(rows: pa.Table, column: str) -> np.ndarray:
    """Return the source block id for each element of a list column."""
    return np.repeat(
        rows["block"].to_numpy(), pc.list_value_length(rows[column]).to_numpy()
    )


def _group_by_key(key_column: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per distinct key, collecting each column's values into a list."""
    order = np.argsort(keys, kind="stable")
    offsets = find_run_offsets(keys[order])
    list_columns = {
        name: to_list_array(offsets, values[order]) for name, values in columns.items()
    }
    return pa.table({key_column: keys[order[offsets[:-1]]], **list_columns})


def _split_passages(words: TokenizedTexts, window: int) -> _Passages:
    ngrams_per_window = max(window // 2, 1)
    hashes = words.gram_hashes(window - ngrams_per_window + 1)
    starts, counts = words.gram_starts(window)
    anchors = hashes[starts]
    for shift in range(1, ngrams_per_window):
        np.minimum(anchors, hashes[starts + shift], out=anchors)

    # Repetitive text can keep the same anchor indefinitely, so split runs at the normal maximum length.
    run_offsets = find_run_offsets(anchors, np.repeat(np.arange(len(counts)), counts))
    first_windows = np.flatnonzero(
        concat_ranges(np.zeros(len(run_offsets) - 1, np.int64), np.diff(run_offsets))
        % ngrams_per_window
        == 0
    )
    partition_hashes = mix64(anchors[first_windows]).view(np.int64)
    return _Passages(
        starts[first_windows],
        np.diff(first_windows, append=len(starts)),
        partition_hashes,
    )


def _count_anchors(steps: _DedupConfig, block: pa.Table) -> pa.Table:
    anchors, counts = np.unique(
        _split_passages(_read_block(block)[1], steps.window).routes, return_counts=True
    )
    rows = _group_by_key(
        "bucket", anchors % steps.buckets, anchors=anchors, uses=counts.astype(np.int32)
    )
    return rows.add_column(1, "block", pa.repeat(block["block"][0], len(rows)))


def _find_shared_anchors(steps: _DedupConfig, bucket: pa.Table) -> pa.Table:
    anchors = _flatten(bucket["anchors"])
    anchor_indices = np.unique(anchors, return_inverse=True)[1]
    counts = np.bincount(anchor_indices, _flatten(bucket["uses"]))[anchor_indices]
    is_shared = counts > 1
    is_hot = counts[is_shared] >= steps.crowded_from
    return _group_by_key(
        "block",
        _source_blocks(bucket, "anchors")[is_shared],
        anchors=anchors[is_shared],
        crowded=is_hot,
    )


def _find_candidate_passages(
    words: TokenizedTexts, shared: pa.Table, window: int
) -> _Passages:
    """Return the passages with a shared anchor, splitting those with a hot anchor into single windows."""
    passages = _split_passages(words, window)
    anchor_indices = pc.index_in(passages.routes, pa.array(_flatten(shared["anchors"])))
    passages = passages.take(anchor_indices.is_valid().to_numpy(False))
    is_hot = _flatten(shared["crowded"])[anchor_indices.drop_null().to_numpy()]
    if not is_hot.any():
        return passages
    starts = concat_ranges(passages.starts[is_hot], passages.windows[is_hot])
    single_windows = _Passages(
        starts, np.ones_like(starts), words.gram_hashes(window)[starts].view(np.int64)
    )
    return _Passages(*map(np.concatenate, zip(passages.take(~is_hot), single_windows)))


def _build_shard_payloads(
    steps: _DedupConfig, block: pa.Table, shared: pa.Table
) -> pa.Table:
    """Build one payload row per target shard.

    Duplicates found within the block need no lookup, so their window positions go in the first row's `repeats`.
    """
    ids, words = _read_block(block)
    passages = _find_candidate_passages(words, shared, steps.window)
    passages = passages.take(np.argsort(passages.routes % steps.shards, kind="stable"))
    source_doc_ids = ids.fill_null(NO_OWNER).to_numpy()[
        np.searchsorted(words.bounds, passages.starts, "right") - 1
    ]
    lengths = passages.windows + steps.window - 1
    encoded = words.joined(
        concat_ranges(passages.starts, lengths), lengths_to_offsets(lengths)
    ).dictionary_encode()
    passage_codes = encoded.indices.to_numpy()
    texts = encoded.dictionary.to_numpy(False)
    owners = np.full(len(texts), NO_OWNER)
    np.minimum.at(owners, passage_codes, source_doc_ids)

    local_duplicates = passages.take(source_doc_ids > owners[passage_codes])
    payload_indices = np.flatnonzero(source_doc_ids == owners[passage_codes])
    payload_indices = payload_indices[
        np.argsort(passage_codes[payload_indices], kind="stable")
    ]
    copy_offsets = find_run_offsets(passage_codes[payload_indices])
    shards = passages.routes[payload_indices[copy_offsets[:-1]]] % steps.shards
    shard_offsets = find_run_offsets(shards)
    compress = zstandard.ZstdCompressor().compress
    compressed = [
        compress("\n".join(texts[start:end]).encode())
        for start, end in pairwise(shard_offsets)
    ]
    repeats = concat_ranges(local_duplicates.starts, local_duplicates.windows).astype(
        np.int32
    )
    return pa.table(
        {
            "shard": shards[shard_offsets[:-1]],
            "block": pa.repeat(block["block"][0], len(compressed)),
            "passages": pa.array(compressed, pa.binary()),
            "owners": to_list_array(shard_offsets, owners),
            "copies": to_list_array(
                shard_offsets, np.diff(copy_offsets).astype(np.int32)
            ),
            "starts": to_list_array(
                copy_offsets[shard_offsets],
                passages.starts[payload_indices].astype(np.int32),
            ),
            "repeats": to_list_array(
                np.where(shard_offsets > 0, len(repeats), 0), repeats
            ),
        }
    )


def _find_repeats_in_shard(steps: _DedupConfig, parcels: pa.Table) -> pa.Table:
    """Return, for each block, the start positions of windows that also occur in an earlier document."""
    lines = b"\n".join(
        map(zstandard.ZstdDecompressor().decompress, parcels["passages"].to_pylist())
    )
    encoded = pa.array(lines.split(b"\n"), pa.string()).dictionary_encode()
    passage_codes = encoded.indices.to_numpy()
    words = split_words(encoded.dictionary)
    source_doc_ids = _flatten(parcels["owners"])
    owners = np.full(len(encoded.dictionary), NO_OWNER)
    np.minimum.at(owners, passage_codes, source_doc_ids)

    # A passage received only once would match itself, so require two occurrences for it.
    index = FMIndex(words.codes, words.bounds, owners, steps.window)
    match_lengths, earliest_doc_ids = index.matching_statistics(
        words.codes, words.bounds, 1 + (np.bincount(passage_codes) == 1)
    )

    passage_indices = np.repeat(
        np.arange(len(passage_codes)), _flatten(parcels["copies"])
    )
    window_counts = np.diff(words.bounds) - steps.window + 1
    counts = window_counts[passage_codes[passage_indices]]
    windows = concat_ranges(
        lengths_to_offsets(window_counts)[passage_codes[passage_indices]], counts
    )
    positions = concat_ranges(_flatten(parcels["starts"]), counts)
    passage_indices = np.repeat(passage_indices, counts)
    is_repeat = (match_lengths[windows] >= steps.window) & (
        earliest_doc_ids[windows] < source_doc_ids[passage_indices]
    )
    blocks = np.append(
        _source_blocks(parcels, "owners")[passage_indices[is_repeat]],
        _source_blocks(parcels, "repeats"),
    )
    repeats = np.append(positions[is_repeat], _flatten(parcels["repeats"]))
    return _group_by_key("block", blocks, repeats=repeats.astype(np.int32))


def _remove_repeats(
    steps: _DedupConfig, block: pa.Table, repeats: pa.Table
) -> pa.Table:
    ids, words = _read_block(block)
    starts = _flatten(repeats["repeats"])
    size = len(words.codes) + 1
    coverage_deltas = np.bincount(starts, minlength=size) - np.bincount(
        starts + steps.window, minlength=size
    )
    is_removed = np.cumsum(coverage_deltas)[:-1] > 0

    word_to_row = np.repeat(np.arange(len(ids)), np.diff(words.bounds))
    run_offsets = find_run_offsets(is_removed, word_to_row)
    span_starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
    span_ends = run_offsets[1:][is_removed[run_offsets[:-1]]]
    doc_starts = words.bounds[word_to_row[span_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": ids,
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
            "spans": to_list_array(np.searchsorted(span_starts, words.bounds), spans),
            "text": words.joined(
                np.flatnonzero(~is_removed),
                lengths_to_offsets(~is_removed)[words.bounds],
            ),
        }
    )
