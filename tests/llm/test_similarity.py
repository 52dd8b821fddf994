import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    sort_by_id,
    generate_text,
    split_on_whitespace,
)
from tillsift.llm import minhash
from tillsift.llm.arrays import split_words
from tillsift.llm.similarity import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    """Return `(doc_id, class_id, n_links, is_representative)` by comparing all pairs that share a shingle."""
    rows = sort_by_id(rows)
    shingle_sets = []
    inverted_index = defaultdict(list)
    for index, (_, text) in enumerate(rows):
        words = split_on_whitespace(text)
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
                if words
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)
    neighbors = []
    for index, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != index
        )
        neighbors.append(
            [
                other
                for other, n in overlaps.items()
                if 5 * n >= 4 * (len(shingles) + len(shingle_sets[other]) - n)
            ]
        )
    roots = {}
    for index in range(len(rows)):
        stack = [index]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = index
                stack += neighbors[node]
    return [
        (id_, rows[roots[n]][0], len(neighbors[n]), roots[n] == n)
        for n, (id_, _) in enumerate(rows)
    ]


def corpus() -> list[tuple]:
    rng = random.Random(10)
    base_words = generate_text(rng, 150).split()
    unique_words = [f"w{i}" for i in range(20_000)]
    texts = [
        " ".join(
            word if rng.random() > 0.012 else generate_text(rng, 1)
            for word in base_words
        )
        for _ in range(70)
    ]
    texts += [
        " ".join(unique_words[start : start + 100]) for start in range(1000, 1100, 8)
    ]
    # Overlaps of 80 and 79 out of 100 shingles: at and just below the similarity threshold.
    texts += [
        " ".join(unique_words[:104]),
        " ".join(unique_words[:84]),
        " ".join(unique_words[21:104]),
    ]
    shared_prefix = generate_text(rng, 60)
    texts += [f"{shared_prefix} {generate_text(rng, 25)}" for _ in range(30)] + [
        generate_text(rng, 50)
    ] * 60
    texts += [
        "two words",
        "two\n words ",
        "Two words",
        " ".join(unique_words),
        " ".join(unique_words[50:]),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, " ".join(base_words))]


@pytest.mark.parametrize("settings", [JoinSettings(), JoinSettings(slice_rows=16)])
def test_clusters_and_link_counts_match_brute_force(spark, settings):
    clusters_df = cluster_near_duplicates(make_documents_df(spark, corpus()), settings)
    assert to_multiset(clusters_df) == to_multiset(
        row[:3] for row in brute_force_clusters(corpus())
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    documents_df = make_documents_df(spark, corpus())
    deduplicated_df = drop_near_duplicates(documents_df)
    rows = to_multiset(deduplicated_df)
    assert deduplicated_df.columns == documents_df.columns and rows <= to_multiset(
        documents_df
    )
    assert Counter(row[0] for row in rows.elements()) == Counter(
        row[0] for row in brute_force_clusters(corpus()) if row[3]
    )


def test_counts_all_links_in_large_near_duplicate_cluster(spark):
    """Comparing all pairs of the cluster's 625 slices would be too slow. One outlier matches half the cluster."""
    words = [f"w{i}" for i in range(104)]
    near_duplicates = [
        (id_, " ".join([*words[: 104 - 4 * (id_ % 2)], f"own{id_}"]))
        for id_ in range(10_000)
    ]
    documents_df = make_documents_df(
        spark, [*near_duplicates, (10_000, " ".join(words[18:]))]
    )
    clusters_df = cluster_near_duplicates(documents_df, JoinSettings(slice_rows=16))
    assert to_multiset(clusters_df) == to_multiset(
        [*((id_, 0, 10_000 - id_ % 2) for id_, _ in near_duplicates), (10_000, 0, 5000)]
    )


def test_similarity_lower_bounds_hold_for_all_pairs():
    texts = pa.array(
        [text for _, text in corpus() if 100 < len(split_on_whitespace(text)) < 200]
    )
    is_reference = np.array(
        [len(split_on_whitespace(text)) == 150 for text in texts.to_pylist()]
    ) & (np.arange(len(texts)) < 9)
    lower_bounds = minhash.compute_similarity_lower_bounds(texts, is_reference, 5)
    pairs = np.array(np.triu_indices(len(texts), 1))
    assert (
        minhash.compute_exact_jaccard(texts, pairs, 5)
        >= lower_bounds[pairs].min(axis=0)
    ).all()
    assert 10 < (lower_bounds >= 0.8).sum() < len(texts)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_pruning_keeps_pairs_at_the_threshold_and_drops_those_far_below():
    def count_retained_pairs(n_shared_shingles: int) -> int:
        word_lists = [
            [f"{pair}.{position}" for position in range(104)] for pair in range(500)
        ]
        texts = [
            " ".join(words[:length])
            for length in (104, n_shared_shingles + 4)
            for words in word_lists
        ]
        signatures = minhash.compute_signatures(split_words(pa.array(texts)), 5)
        bands = minhash.compute_band_keys(signatures)
        candidates = np.arange(1000).reshape(2, 500)[
            :, (bands[:500] == bands[500:]).any(axis=1)
        ]
        return minhash.prune_candidate_pairs(
            minhash.compress_signatures(signatures),
            candidates,
            minhash.compute_min_matches(0.8, 1e-5),
        ).shape[1]

    assert (count_retained_pairs(80), count_retained_pairs(50)) == (500, 0)


def test_min_matches_is_smallest_count_reaching_posterior_threshold():
    grid = np.linspace(0, 1, 200_001)

    def posterior(n_matches: int, n_compared: int) -> float:
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for step, min_matches in enumerate(minhash.compute_min_matches(0.8, 1e-3), 1):
        assert (
            posterior(min_matches - 1, 32 * step)
            < 1e-3
            <= posterior(min_matches, 32 * step)
        )
