import random

import pytest
from pyspark.sql.functions import col, lit, size

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    sort_by_id,
    generate_text,
)
from tillsift.llm import fingerprints
from tillsift.llm.fingerprints import (
    estimate_containment,
    fingerprint,
    fingerprint_similarity,
    merge,
    estimate_jaccard,
    compute_sketch,
)


def build_edited_texts(rows: list[tuple]) -> list[tuple]:
    """Return the expected `(doc_id, text, edited_text, next_text)` for each row."""
    sorted_rows = [(doc_id, text or "") for doc_id, text in sort_by_id(rows)]
    texts_with_id = [text for doc_id, text in sorted_rows if doc_id is not None]
    next_texts = [
        *texts_with_id[1:],
        *texts_with_id[:1],
        *[""] * (len(rows) - len(texts_with_id)),
    ]
    return [
        (
            doc_id,
            text,
            text[: len(text) - len(text) // 4] + next_text[: len(text) // 4],
            next_text,
        )
        for (doc_id, text), next_text in zip(sorted_rows, next_texts)
    ]


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def test_similarity_estimates_for_very_different_text_lengths(spark):
    spans = {
        "book": (0, 60_000),
        "quote": (700, 1100),
        "half_out": (59_000, 61_000),
        "rest": (59_996, 61_000),
    }
    texts_df = spark.createDataFrame(
        [[make_numbered_words(*span) for span in spans.values()]], list(spans)
    )
    book, quote, half_overlap, continuation = (
        compute_sketch(col(name)) for name in spans
    )
    sketch_size, quote_containment, half_containment, jaccard, merges_equal = (
        texts_df.select(
            size(book),
            estimate_containment(quote, book),
            estimate_containment(half_overlap, book),
            estimate_jaccard(quote, book),
            merge(book, continuation) == merge(book, half_overlap),
        ).first()
    )
    assert sketch_size == pytest.approx(60_000 / 8, rel=0.05) and merges_equal
    assert (
        quote_containment == 1
        and half_containment == pytest.approx(0.5, abs=0.1)
        and jaccard < 0.02
    )


def test_sketch_keeps_all_hashes_below_threshold(spark):
    text = lit(make_numbered_words(0, 504))
    all_hashes, sketch = (
        spark.range(1)
        .select(compute_sketch(text, scale=1), compute_sketch(text))
        .first()
    )
    assert len(all_hashes) == 500 and sketch == [
        value for value in all_hashes if value < 2**48 // 8
    ]


def test_similarity_of_texts_too_short_to_sketch(spark):
    pairs_df = spark.createDataFrame(
        [("", ""), ("hi", "hi"), ("hi", "ho"), ("", " ")], ["a", "b"]
    )
    similarity = fingerprint_similarity(fingerprint(col("a")), fingerprint(col("b")))
    assert [row[0] for row in pairs_df.select(similarity).collect()] == [1, 1, 0, 0]


LARGE_CORPUS = [
    (i**3 - 10**6, generate_text(random.Random(i), i % 40)) for i in range(700)
]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(5, "one lone text")],
        [(None, "no ids at all")],
        LARGE_CORPUS * 2 + EDGE_CASE_ROWS,
    ],
)
def test_edits_replace_suffix_with_prefix_of_next_document(spark, rows):
    expected = build_edited_texts(rows)
    texts = sorted({text for row in expected for text in row[1:]})
    fingerprints_df = fingerprints.fingerprint_documents(
        make_documents_df(spark, enumerate(texts))
    )
    fp_by_text = {texts[i]: fp for i, fp in fingerprints_df.collect()}
    assert to_multiset(
        fingerprints.fingerprint_edits(make_documents_df(spark, rows))
    ) == to_multiset(
        (
            doc_id,
            text,
            edited,
            fp_by_text[text],
            fp_by_text[edited],
            fp_by_text[next_text],
        )
        for doc_id, text, edited, next_text in expected
    )
