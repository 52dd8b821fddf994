import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    split_on_whitespace,
)
from tillsift.llm.mixing import mix_documents, plan_mix, compute_source_targets

SOURCES = ["hot"] * 12 + ["a", "B", "é", "😀", "\uffff", "", None] * 2
RNG = random.Random(5)
ROWS = [
    (doc_id, "word " * RNG.randint(0, 30), None, RNG.choice(SOURCES))
    for doc_id in range(3000)
]
ROWS += [
    (3000, "rare words", None, "tiny"),
    (3001, "long " * 2000, None, "hot"),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize(
    "weights, budget, expected",
    [
        # In code point order, B, a, é and null get weights 5, 2, 1 and 5. B hits its cap immediately,
        # and null hits its cap once B's excess is redistributed.
        ((5, 2, 1), 1.0, {"B": 30, "a": 340, "é": 170, None: 450}),
        ({"a": 1, None: 1}, 0.5, {"B": 0, "a": 247.5, "é": 0, None: 247.5}),
        ((1,), 4.0, {"B": 30, "a": 1500, "é": 990, None: 450}),
    ],
)
def test_source_targets_respect_weights_budget_and_cap(
    spark, weights, budget, expected
):
    sizes_df = spark.sql(
        "FROM VALUES ('a', 500), ('B', 10), ('é', 330), (NULL, 150) AS sizes(source, source_size)"
    )
    targets_df = compute_source_targets(sizes_df, weights, budget, 3).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == pytest.approx(expected)


@pytest.fixture(scope="module")
def plan(spark) -> list:
    return plan_mix(make_documents_df(spark, ROWS), (5, 2, 1), fan_in=16).collect()


def test_plan_covers_all_rows_and_meets_targets_within_half_a_document(plan):
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        (row[0], len(split_on_whitespace(row[1]))) for row in ROWS
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
    for rows in rows_by_source.values():
        sampled_words = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_words - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        sum(row.size for row in plan)
    )


def test_sampling_rate_is_independent_of_document_length(plan):
    hot_source_rows = [row for row in plan if row.source == "hot"]
    for size_range in (range(1, 11), range(21, 31)):
        copies = [row.copies for row in hot_source_rows if row.size in size_range]
        assert sum(copies) / len(copies) == pytest.approx(
            hot_source_rows[0].target / hot_source_rows[0].source_size, abs=0.06
        )


def test_mix_matches_plan_regardless_of_partitioning(spark, plan):
    input_df = make_documents_df(spark, ROWS[::-1], partitions=5)
    mixed_df = mix_documents(input_df, (5, 2, 1), fan_in=16)
    assert mixed_df.columns == input_df.columns
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_plans_zero_copies_for_corpus_without_words(spark, rows):
    assert to_multiset(
        plan_mix(make_documents_df(spark, rows), (5, 2, 1))
    ) == to_multiset((doc_id, None, 0, 0, 0.0, 0) for doc_id, _ in rows)
