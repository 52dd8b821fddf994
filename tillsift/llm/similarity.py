"""Jaccard similarity self-join on word shingles, with Bayesian pruning of MinHash candidates.

1. Documents with identical word sequences are deduplicated into a single node.
2. Nodes that share an LSH band are candidate pairs. Their signatures are compared incrementally, and a pair is
   pruned as soon as it is too unlikely to reach the threshold. The connected components of the remaining pairs
   form candidate groups.
3. Text is fetched only for nodes in a candidate group. Within a group, every pair that passes the same pruning
   is verified with exact Jaccard similarity.

Pairs are generated in chunks and never leave a task, which emits only a count and a spanning edge per node.
Each LSH bucket or candidate group has a core, whose pairs are resolved with one comparison per node: against the
bucket's pivot or the group's centre. Many near duplicates of one text therefore take linear time. Pairs with a
node outside the core are partitioned into tiles of bounded size and distributed across tasks.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillsift.llm import minhash
from tillsift.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    find_run_offsets,
    split_words,
    iter_text_slices,
    rebatch_by_group,
)
from tillsift.llm.corpus import ROW_KEY, bloom_might_contain, row_key, sanitized_text
from tillsift.operators.components import connected_components
from tillsift.operators.joins import skew_join
from tillsift.sources.scratch import materialize

_SKETCH_SCHEMA = "doc_id long, text_hash long, digest binary, bytes int, signature binary, bands array<long>"
_TILE_KEY = ["group", "low", "high"]
_SLICE_BYTES = 3 << 20
_CHUNK_PAIRS = 1 << 16
_NUM_REFERENCE_TEXTS = 7


class JoinSettings(NamedTuple):
    """Similarity join settings. Texts are linked if their similarity is at least `threshold`.

    Similarity is computed over shingles of `shingle_words` words. A pair is pruned when its posterior probability
    of reaching the threshold falls below `tolerance`. `slice_rows` controls tile size and does not affect the
    result. LSH banding misses a pair of similarity s with probability (1 - s**6)**32, which is 6e-5 at 0.8, so
    thresholds below 0.7 are not recommended.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5
    slice_rows: int = 1024


def cluster_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicate documents and return `(doc_id, class_id, n_links)` for each row.

    `n_links` counts the other similar rows, including exact duplicates. A cluster is a connected component of the
    similarity graph, and `class_id` is its smallest id. Words are compared without normalization. A text shorter
    than a shingle matches only texts with the same words, and a null or wordless text matches nothing. Rows with
    null or duplicate ids are treated like any other. Long texts are not truncated, and the threshold is
    inclusive. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_clusters(documents, settings).select(
        "doc_id", col("keeper.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """One row of each class with all its columns: that with the smallest id. Unlinked rows are not shuffled."""
    linked = _assign_clusters(documents, settings).filter("n_links > 0")
    linked = materialize(
        linked.select(
            *ROW_KEY, (col("keeper") == _id_sort_key()).alias("stays")
        ).distinct()
    )
    rows = documents.select(*row_key(), struct("*").alias("row"))
    maybe_linked = bloom_might_contain(linked)
    joined = skew_join(
        rows.filter(maybe_linked), linked, ROW_KEY, "left", nulls_match=True
    )
    representatives = joined.filter("stays").dropDuplicates(ROW_KEY)
    parts = [
        part.select("row.*")
        for part in (
            rows.filter(~maybe_linked),
            joined.filter(isnull("stays")),
            representatives,
        )
    ]
    return parts[0].union(parts[1]).union(parts[2])


def _id_sort_key() -> Column:
    """Return a sort key that orders rows by id, nulls last."""
    return struct(isnull("doc_id").alias("unnumbered"), *ROW_KEY)


def _assign_clusters(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    texts = documents.select(*row_key(), sanitized_text())
    sketches = materialize(
        texts.mapInArrow(partial(_compute_signatures, settings), _SKETCH_SCHEMA)
    )
    nodes = (
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min(_id_sort_key()).alias("first"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("bytes", "signature", "bands")),
        )
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    verified = _verify_candidate_links(
        texts, nodes, _find_candidate_groups(nodes, settings), settings
    )

    degrees = verified.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked = nodes.select("node", "digest", "first", "copies").join(
        degrees, "node", "left"
    )
    linked = linked.join(
        connected_components(verified.select("a", "b")), "node", "left"
    ).select(
        "digest",
        "first",
        coalesce("component", "node").alias("class"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    linked = materialize(linked.filter("n_links > 0"))
    clusters = skew_join(
        linked, linked.groupBy("class").agg(F.min("first").alias("keeper")), "class"
    )
    rows = skew_join(sketches.select(*ROW_KEY, "digest"), clusters, "digest", "left")
    return rows.withColumn("keeper", coalesce("keeper", _id_sort_key())).fillna(
        0, "n_links"
    )


def _find_candidate_groups(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return `(node, group)` for each node in a candidate pair that passes pruning.

    Nodes that pass pruning against their bucket's pivot form its core, as the pivot already connects them.
    """
    buckets = nodes.select("node", explode("bands").alias("group"))
    signatures = nodes.select("node", "signature")
    pivots = buckets.groupBy("group").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    members = materialize(skew_join(buckets, pivots.filter("n > 1").drop("n"), "group"))

    pairs = skew_join(members.select("node", "pivot").distinct(), signatures, "node")
    pairs = skew_join(pairs, signatures.toDF("pivot", "pivot_signature"), "pivot")
    pivot_edges = materialize(
        pairs.filter(
            _is_candidate_pair(settings, "signature", "pivot_signature")
        ).select("node", "pivot")
    )

    members = members.join(
        pivot_edges.withColumn("core", lit(True)), ["node", "pivot"], "left"
    ).drop("pivot")
    tiles = _partition_by_tile(
        skew_join(
            _assign_tiles(members, _node_weight(settings, lit(0))), signatures, "node"
        )
    )
    edges = tiles.mapInArrow(
        partial(_candidate_edges, settings), "a long, b long"
    ).union(pivot_edges)
    return connected_components(edges).withColumnRenamed("component", "group")


def _verify_candidate_links(
    texts: DataFrame,
    nodes: DataFrame,
    candidate_groups: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Return `(a, b, links)` per tile or core: node `a` has `links` similar documents and is connected to `b`."""
    candidates = nodes.select(
        "node", "first.doc_id", "first.text_hash", "copies", "bytes", "signature"
    )
    candidates = materialize(candidates.join(candidate_groups, "node"))
    members = skew_join(
        texts.filter(bloom_might_contain(candidates)),
        candidates,
        ROW_KEY,
        nulls_match=True,
    )
    members = materialize(members.drop(*ROW_KEY).dropDuplicates(["node"]))
    weight = _node_weight(settings, col("bytes"))

    cores = materialize(_find_core_nodes(members, weight, settings))
    totals = cores.groupBy("group").agg(
        F.min("node").alias("hub"), F.sum("copies").alias("total")
    )
    core_links = skew_join(cores, totals, "group").select(
        "node", "hub", col("total") - col("copies")
    )
    assignments = _assign_tiles(
        members.join(cores.select("node", lit(True).alias("core")), "node", "left"),
        weight,
    )
    tile_links = _partition_by_tile(assignments).mapInArrow(
        partial(_verify_pairs, settings), "a long, b long, links long"
    )
    return materialize(tile_links.union(core_links))


def _find_core_nodes(
    members: DataFrame, weight: Column, settings: JoinSettings
) -> DataFrame:
    """Return `(group, node, copies)` for nodes close enough to their group's centre to be pairwise similar.

    The centre is derived from a few reference texts (`guides`), which are replicated to every slice. Groups that
    fit in one tile need no core.
    """
    hash_bucket = pmod(F.hash("node"), lit(_NUM_REFERENCE_TEXTS))
    references = array_compact(
        array(
            *(
                F.min(when(hash_bucket == i, col("node")))
                for i in range(_NUM_REFERENCE_TEXTS)
            )
        )
    )
    large_groups = (
        members.groupBy("group")
        .agg(_slice_count(weight).alias("slices"), references.alias("guides"))
        .filter("slices > 1")
    )
    is_reference = array_contains("guides", col("node"))
    own_slice = pmod(xxhash64("node"), "slices")
    target_slices = when(is_reference, sequence(lit(0), col("slices") - 1)).otherwise(
        array(own_slice)
    )
    assignments = skew_join(members, large_groups, "group").select(
        "group",
        "node",
        "copies",
        "text",
        is_reference.alias("guide"),
        explode(target_slices).alias("slice"),
    )
    partitioned = assignments.repartition("group", "slice").sortWithinPartitions(
        "group", "slice"
    )
    return partitioned.mapInArrow(
        partial(_filter_near_centre, settings), "group long, node long, copies long"
    ).distinct()


def _assign_tiles(members: DataFrame, weight: Column) -> DataFrame:
    """Split each group into slices and replicate each node to every tile that includes its slice.

    A tile pairs slice `low` with slice `high`. Nodes whose `core` is true go in the last slices, which are not
    paired with one another. Every other pair of nodes in the group is covered by exactly one tile.
    """
    in_core = col("core").eqNullSafe(True)
    non_core_slices = col("outer")
    core_slices = col("inner")
    slice_counts = members.groupBy("group").agg(
        _slice_count(when(~in_core, weight)).alias("outer"),
        _slice_count(when(in_core, weight)).alias("inner"),
    )
    own_slice = when(
        in_core, non_core_slices + pmod(xxhash64("node"), core_slices)
    ).otherwise(pmod(xxhash64("node"), non_core_slices))
    paired_slices = sequence(
        lit(0),
        when(in_core, non_core_slices).otherwise(non_core_slices + core_slices) - 1,
    )
    with_counts = skew_join(members, slice_counts.filter(non_core_slices > 0), "group")
    replicated = with_counts.select(
        "*", own_slice.alias("own"), explode(paired_slices).alias("other")
    )
    tile_columns = {"low": least("own", "other"), "high": greatest("own", "other")}
    return replicated.withColumns(tile_columns).drop("core", "outer", "inner", "other")


def _node_weight(settings: JoinSettings, text_bytes: Column) -> Column:
    """Return a node's weight in bytes, with a minimum so that slices are bounded in both rows and text size."""
    return greatest(text_bytes, lit(max(_SLICE_BYTES // settings.slice_rows, 1)))


def _slice_count(weight: Column) -> Column:
    return ceil(coalesce(F.sum(weight), lit(0)) / _SLICE_BYTES)


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    return assignments.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "own")


def _compute_signatures(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    ):
        words = split_words(rows["text"])
        normalized = words.joined(np.arange(len(words.codes)), words.bounds).cast(
            pa.binary()
        )
        digests = [
            hashlib.sha256(text).digest()[:16] if text else None
            for text in normalized.to_pylist()
        ]
        signatures = minhash.compute_signatures(words, settings.shingle_words)
        has_shingles = np.diff(words.bounds) >= settings.shingle_words
        bands = minhash.compute_band_keys(signatures[has_shingles]).ravel()
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "text_hash": rows["text_hash"],
                "digest": pa.array(digests, pa.binary()),
                "bytes": pc.binary_length(normalized),
                "signature": pa.array(
                    [row.tobytes() for row in minhash.compress_signatures(signatures)]
                ),
                "bands": to_list_array(
                    lengths_to_offsets(has_shingles) * minhash.BANDS, bands
                ),
            }
        )


def _tile_pairs(rows: pa.RecordBatch, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row index pairs covered by the given tiles, in chunks."""
    own_slice, low, high = (rows[name].to_numpy() for name in ("own", "low", "high"))
    row_indices = np.arange(len(rows))
    slice_offsets = np.union1d(offsets, find_run_offsets(own_slice))
    right_starts = np.where(
        low == high,
        row_indices + 1,
        np.repeat(slice_offsets[1:], np.diff(slice_offsets)),
    )
    counts = np.repeat(offsets[1:], np.diff(offsets)) - right_starts
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(counts)[:-1] // _CHUNK_PAIRS)
    ):
        chunk = slice(start, end)
        yield np.stack(
            [
                np.repeat(row_indices[chunk], counts[chunk]),
                concat_ranges(right_starts[chunk], counts[chunk]),
            ]
        )


def _decode_signatures(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        -1, minhash.NUM_HASHES
    )


def _is_candidate_pair(settings: JoinSettings, left: str, right: str) -> Column:
    """Return a boolean column that is true where the signatures in `left` and `right` pass pruning."""
    min_matches = minhash.compute_min_matches(settings.threshold, settings.tolerance)

    def passes_pruning(
        left_signatures: pa.Array, right_signatures: pa.Array
    ) -> pa.Array:
        signatures = _decode_signatures(
            pa.concat_arrays([left_signatures, right_signatures])
        )
        pairs = np.arange(len(signatures)).reshape(2, -1)
        return pa.array(
            np.isin(
                pairs[0],
                minhash.prune_candidate_pairs(signatures, pairs, min_matches)[0],
            )
        )

    return arrow_udf(passes_pruning, "boolean").asNondeterministic()(left, right)


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Merge each pair's union-find sets in place, compressing paths so entries point to their set's minimum."""
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]


def _candidate_edges(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the pairs that pass pruning, skipping pairs that are already connected."""
    min_matches = minhash.compute_min_matches(settings.threshold, settings.tolerance)
    for rows, offsets in rebatch_by_group(batches, *_TILE_KEY):
        nodes, first_rows, row_to_node = np.unique(
            rows["node"].to_numpy(), return_index=True, return_inverse=True
        )
        signatures = _decode_signatures(rows["signature"].take(first_rows))
        roots = np.arange(len(nodes))
        for row_pairs in _tile_pairs(rows, offsets):
            pairs = row_to_node[row_pairs]
            _union_pairs(
                roots,
                minhash.prune_candidate_pairs(
                    signatures,
                    pairs[:, roots[pairs[0]] != roots[pairs[1]]],
                    min_matches,
                ),
            )
        yield pa.record_batch({"a": nodes, "b": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _filter_near_centre(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in rebatch_by_group(batches, "group", "slice"):
        for part in (rows[start:end] for start, end in pairwise(offsets)):
            lower_bounds = minhash.compute_similarity_lower_bounds(
                part["text"], part["guide"].to_numpy(False), settings.shingle_words
            )
            yield part.select(["group", "node", "copies"]).filter(
                lower_bounds >= settings.threshold
            )


def _verify_pairs(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_matches = minhash.compute_min_matches(settings.threshold, settings.tolerance)
    for rows, offsets in rebatch_by_group(batches, *_TILE_KEY):
        nodes, row_to_node = np.unique(rows["node"].to_numpy(), return_inverse=True)
        signatures, copies = (
            _decode_signatures(rows["signature"]),
            rows["copies"].to_numpy(),
        )
        roots = np.arange(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for start, end in pairwise(offsets):
            chunks = _tile_pairs(rows[start:end], np.array([0, end - start]))
            pairs = np.hstack(
                [
                    minhash.prune_candidate_pairs(
                        signatures[start:end], chunk, min_matches
                    )
                    for chunk in chunks
                ]
            )
            if pairs.size:
                similarities = minhash.compute_exact_jaccard(
                    rows["text"][start:end], pairs, settings.shingle_words
                )
                similar_pairs = start + pairs[:, similarities >= settings.threshold]
                np.add.at(
                    link_counts,
                    row_to_node[similar_pairs].ravel(),
                    copies[similar_pairs[::-1]].ravel(),
                )
                _union_pairs(roots, row_to_node[similar_pairs])
        yield pa.record_batch(
            {"a": nodes, "b": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)
