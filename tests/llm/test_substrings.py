import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)
from tillsift.llm.arrays import lengths_to_offsets
from tillsift.llm.fm_index import NO_OWNER, FMIndex, WaveletTree
from tillsift.llm.substrings import remove_repeated_passages


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return `(doc_id, n_words, n_removed, text)` after removing word windows seen in an earlier document."""

    def sliding_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    documents = [
        (math.inf if id_ is None else id_, id_, split_on_whitespace(text))
        for id_, text in rows
    ]
    first_seen = {}
    for sort_key, _, words in documents:
        first_seen |= {
            window: min(sort_key, first_seen.get(window, sort_key))
            for window in sliding_windows(words)
        }
    result = []
    for sort_key, id_, words in documents:
        starts = [
            start
            for start, window in enumerate(sliding_windows(words))
            if first_seen[window] < sort_key
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result.append(
            (id_, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return result


def corpus() -> list[tuple]:
    rng = random.Random(7)
    passages = [generate_text(rng, length) for length in (12, 13, 14, 25, 60)]
    texts = [
        f"{generate_text(rng, rng.randint(0, 30))}\n{rng.choice(passages)}\t{generate_text(rng, 20)}"
        for _ in range(150)
    ]
    texts += [texts[0]] * 60 + ["echo " * 400, "echo " * 13, "Echo " * 30]
    texts += [" ".join(rng.choices("ab", k=80)) for _ in range(40)] + [
        f"{generate_text(rng, 40_000)} {passages[-1]}"
    ]
    rng.shuffle(texts)
    duplicate_id_text = generate_text(rng, 20)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, passages[-1]),
        (500, duplicate_id_text),
        (500, duplicate_id_text),
        (-3, passages[3]),
    ]


@pytest.mark.parametrize(
    "width, sizes",
    [(13, {}), (13, {"block_bytes": 20_000, "crowded_from": 20}), (4, {}), (1, {})],
)
def test_passage_removal_matches_brute_force(spark, width, sizes):
    result_df = remove_repeated_passages(
        make_documents_df(spark, corpus()), width, **sizes
    )
    assert to_multiset(result_df.drop("spans")) == to_multiset(
        brute_force_dedup(corpus(), width)
    )


def test_reports_removed_spans_and_matches_windows_against_original_text(spark):
    rows = [(1, "a b c"), (2, "a b c d x a b c"), (3, "b c d"), (4, "q r s q r s")]
    assert to_multiset(
        remove_repeated_passages(make_documents_df(spark, rows), 3)
    ) == to_multiset(
        [
            (1, 3, 0, [], "a b c"),
            (2, 8, 6, [(0, 3), (5, 8)], "d x"),
            (3, 3, 3, [(0, 3)], ""),
            (4, 6, 0, [], "q r s q r s"),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    assert to_multiset(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == to_multiset((id_, 0, 0, [], "") for id_, _ in rows)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=200))
def test_wavelet_tree_ranks_match_prefix_counts(values):
    tree = WaveletTree(np.array(values), 10)
    positions = np.arange(len(values) + 1)
    for symbol in range(10):
        ranks = tree.rank(np.full(len(positions), symbol), positions)
        assert ranks.tolist() == [
            values[:position].count(symbol) for position in positions
        ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("012", max_size=12), max_size=6),
    st.text("012", min_size=4, max_size=20),
)
def test_matching_statistics_for_unindexed_text(indexed_texts, query_text):
    indexed_texts = [*indexed_texts, "012"]
    symbols = np.array([int(digit) for digit in "".join(indexed_texts)])
    index = FMIndex(
        symbols,
        lengths_to_offsets([len(text) for text in indexed_texts]),
        np.arange(len(indexed_texts)),
        depth=4,
    )
    query_symbols = np.array([int(digit) for digit in query_text])
    lengths, owners = index.matching_statistics(
        query_symbols, np.array([0, len(query_symbols)]), np.array([1])
    )
    for start, (length, owner) in enumerate(zip(lengths, owners)):
        window = query_text[start : start + 4]
        assert length == max(
            size
            for size in range(1, 5)
            if any(window[-size:] in text for text in indexed_texts)
        )
        assert owner == min(
            (id_ for id_, text in enumerate(indexed_texts) if window in text),
            default=NO_OWNER,
        )
