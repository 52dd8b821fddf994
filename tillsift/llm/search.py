"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are partitioned into shards and queries into blocks, and each task processes one (block, shard) pair.
It builds an inverted index of its shard, with a posting list of candidates and weights per term (dimension), and
accumulates the postings for the query terms into a dense score array. Each task emits only the top k per query.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from tillsift.llm.arrays import concat_ranges, find_run_offsets

SHARD_ROWS = 32_768
BLOCK_ROWS = 4096
HITS_SCHEMA = "query_id long, vec_id long, score long"

# Panels are sized so that the score array fits in the CPU cache.
_PANEL_CANDIDATES, _PANEL_QUERIES = 512, 256
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `(vec_id, vector)`, quantizing each component x of `embedding` to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    vector = transform(values, lambda value: floor(value * scale)).alias("vector")
    return embeddings.filter(isnotnull("vec_id") & is_finite).select(
        col("vec_id").cast("long"), vector
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's top k candidates, excluding those with its own id.

    Both inputs have the `(vec_id, vector)` schema produced by `quantize`. Ties go to the smaller id. Shorter
    vectors are treated as zero-padded, and scores are clamped to the range of a long. Candidates with duplicate
    ids are ranked individually, while queries with duplicate ids share one ranking.
    Other columns are ignored, and empty input returns an empty result.
    """
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_shards = max(
        math.ceil(candidates.count() / shard_rows), math.ceil(parallelism / num_blocks)
    )

    def hash_to_bucket(num_buckets: int) -> Column:
        return pmod(F.hash("vec_id", "vector"), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    blocks_df = queries.select(
        "vec_id",
        "vector",
        hash_to_bucket(num_blocks).alias("block"),
        explode_buckets(num_shards).alias("shard"),
    )
    shards_df = candidates.select(
        "vec_id",
        "vector",
        explode_buckets(num_blocks).alias("block"),
        hash_to_bucket(num_shards).alias("shard"),
    )
    hits_df = (
        blocks_df.groupBy("block", "shard")
        .cogroup(shards_df.groupBy("block", "shard"))
        .applyInArrow(search, HITS_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _InvertedIndex(NamedTuple):
    """Inverted index mapping each term to the row indices and weights of its nonzero entries."""

    ids: np.ndarray
    by_term: dict[int, tuple[np.ndarray, np.ndarray]]
    largest_weight: int


def _build_inverted_index(vectors: pa.Table) -> _InvertedIndex:
    column = vectors["vector"].combine_chunks()
    lengths, weights = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    rows, terms = np.repeat(np.arange(len(column)), lengths), concat_ranges(
        np.zeros_like(lengths), lengths
    )
    order = np.argsort(terms, kind="stable")
    order = order[weights[order] != 0]
    rows, terms, weights = rows[order], terms[order], weights[order]
    postings = {
        int(terms[start]): (rows[start:end], weights[start:end])
        for start, end in pairwise(find_run_offsets(terms))
    }
    max_abs_weight = max(int(weights.max(initial=0)), -int(weights.min(initial=0)))
    return _InvertedIndex(vectors["vec_id"].to_numpy(), postings, max_abs_weight)


def _compute_scores(queries: _InvertedIndex, candidates: _InvertedIndex) -> np.ndarray:
    """Score each candidate (row) against each query (column), accumulating in the narrowest overflow-safe dtype."""
    score_bound = (
        queries.largest_weight * candidates.largest_weight * len(queries.by_term)
    )
    dtype = (
        np.int32
        if score_bound < 2**31
        else np.int64 if score_bound <= _INT64_INFO.max else object
    )
    scores = np.zeros((len(candidates.ids), len(queries.ids)), dtype)
    for term in queries.by_term.keys() & candidates.by_term.keys():
        (columns, query_weights), (rows, weights) = (
            queries.by_term[term],
            candidates.by_term[term],
        )
        dense_query_weights = np.zeros(len(queries.ids), dtype)
        dense_query_weights[columns] = query_weights
        scores[rows] += weights.astype(dtype)[:, None] * dense_query_weights
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max) if dtype is object else scores
    ).astype(np.int64)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    panels = [
        _build_inverted_index(shard.slice(start, _PANEL_CANDIDATES))
        for start in range(0, len(shard), _PANEL_CANDIDATES)
    ]
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(block), _PANEL_QUERIES):
        queries = _build_inverted_index(block.slice(start, _PANEL_QUERIES))
        top_hits = results[0]
        for candidates in panels:
            top_hits = _select_top_k_hits(
                np.hstack([top_hits, _select_candidate_hits(queries, candidates, k)]), k
            )
        results.append(top_hits)
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _select_candidate_hits(
    queries: _InvertedIndex, candidates: _InvertedIndex, k: int
) -> np.ndarray:
    """Return the hits at or above each query's k-th highest score, using `np.partition` to avoid a full sort."""
    is_eligible = queries.ids[:, None] != candidates.ids
    scores = np.where(
        is_eligible, _compute_scores(queries, candidates).T, _INT64_INFO.min
    )
    kth_idx = max(len(candidates.ids) - k, 0)
    query_idx, candidate_idx = np.nonzero(
        is_eligible & (scores >= np.partition(scores, kth_idx, axis=1)[:, [kth_idx]])
    )
    return np.stack(
        [
            queries.ids[query_idx],
            candidates.ids[candidate_idx],
            scores[query_idx, candidate_idx],
        ]
    )


def _select_top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    query_ids, vec_ids, scores = hits
    hits = hits[:, np.lexsort((vec_ids, ~scores, query_ids))]
    offsets = find_run_offsets(hits[0])
    return hits[:, concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
