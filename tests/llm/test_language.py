import math
import random
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tillsift.llm.language import NGRAM_ORDER, fit_language_model, identify_languages

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri",
    "bb": "sch ung ei ber ö ge keit",
    "cc": "да но ски ров ть же",
}
RNG = random.Random(1)
EXAMPLES = [
    (None, generate_text(RNG, RNG.randint(3, 80), SYLLABLES[lang]), lang)
    for lang in SYLLABLES
    for _ in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(
            spark, [*EXAMPLES, *EDGE_CASE_ROWS, (1, None, "aa"), (2, "123", "dd")]
        )
    )


def predict_languages(spark, model, texts: list) -> list:
    return sorted(
        identify_languages(make_documents_df(spark, enumerate(texts)), model).collect()
    )


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, model):
    cases = [
        (lang, generate_text(RNG, length, SYLLABLES[lang]))
        for lang in SYLLABLES
        for length in (2, 9, 200, 200_000)
    ]
    predictions = predict_languages(
        spark, model, [f"** {text.upper()}, 42!" for _, text in cases]
    )
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]
    assert all(0.5 < row.score <= 1 and not row.rejected for row in predictions)


def test_accepts_mixed_text_and_predicts_dominant_language(spark, model):
    (row,) = predict_languages(
        spark,
        model,
        [
            f"{generate_text(RNG, 3000, SYLLABLES['aa'])} {generate_text(RNG, 9000, SYLLABLES['bb'])}"
        ],
    )
    assert (row.lang_pred, row.rejected) == ("bb", False)


def test_unknown_languages_are_rejected(spark, model):
    predictions = predict_languages(
        spark,
        model,
        [
            generate_text(RNG, 60, "qu xy zw pf ht"),
            "漢字 かな " * 30,
            generate_text(RNG, 60, "ak ol im us"),
        ],
    )
    assert all(
        row.rejected and row.score < 0.5 and row.lang_pred in SYLLABLES
        for row in predictions
    )


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    undetermined_rows = [row for row in predictions if row.lang_pred == "und"]
    assert {row.doc_id for row in undetermined_rows} == {9001, 9002, 9003, 9004, None}
    assert all(row.score == 0 and row.rejected for row in undetermined_rows)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_predicts_undetermined_without_labeled_training_data(spark):
    predictions = predict_languages(
        spark,
        fit_language_model(make_documents_df(spark, EDGE_CASE_ROWS)),
        ["some words", "42"],
    )
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions] == [
        ("und", 0, False),
        ("und", 0, True),
    ]


def test_cross_entropy_matches_kneser_ney_reference(spark):
    def extract_ngrams(text: str) -> list[str]:
        padded = " " * (NGRAM_ORDER - 1) + text + " "
        return [padded[start : start + NGRAM_ORDER] for start in range(len(text) + 1)]

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-17
        count_of_counts = Counter(
            n for other, n in counts.items() if len(other) == len(ngram)
        )
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
        )
        context_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
        if not context_counts:
            return compute_probability(ngram[1:])
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * compute_probability(ngram[1:])
        ) / sum(context_counts)

    train_text = generate_text(RNG, 100)
    eval_text = generate_text(RNG, 10) + " xyz"
    counts = Counter(extract_ngrams(train_text))
    counts += Counter(
        suffix[1:]
        for suffix in {
            ngram[start:] for ngram in counts for start in range(NGRAM_ORDER - 1)
        }
    )
    (row,) = predict_languages(
        spark,
        fit_language_model(make_documents_df(spark, [(1, train_text, "aa")])),
        [eval_text],
    )
    bits = [
        -math.log2(compute_probability(ngram)) for ngram in extract_ngrams(eval_text)
    ]
    assert row.cross_entropy == pytest.approx(sum(bits) / len(bits), rel=1e-5)
