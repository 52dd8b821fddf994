import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tillsift.llm.toxicity import fit_toxicity_model, score_toxicity

# Synthetic placeholders for insults.
INSULTS = ["blorf", "zung", "kalomizzle", "grök"]
RNG = random.Random(3)


def generate_toxic_text(length: int) -> str:
    return " ".join(
        f"{generate_text(RNG, 30)} {RNG.choice(INSULTS)}" for _ in range(length // 30)
    )


def make_labelled_df(spark, rows: list[tuple]):
    """Build a training DataFrame that uses `doc_id` as the `toxic` label."""
    return make_documents_df(spark, rows).withColumn("toxic", col("doc_id"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(0, generate_text(RNG, RNG.randint(5, 400))) for _ in range(300)]
    rows += [(1, generate_toxic_text(RNG.randint(60, 400))) for _ in range(60)] + [
        (1, f"harmless {generate_toxic_text(90)} bystander")
    ] * 200
    return fit_toxicity_model(
        make_labelled_df(spark, [*rows, (None, "no label"), (1, None), (0, "")])
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    non_toxic_text = generate_text(RNG, 100_000)
    cases = {
        generate_text(RNG, 200): False,
        non_toxic_text: False,
        "a harmless bystander " * 20: False,
        "kalomi mizzle blorfs " * 20: False,
        generate_toxic_text(150): True,
        generate_toxic_text(150).upper().replace(" ", "!! "): True,
        f"{non_toxic_text} {generate_toxic_text(300)}": True,
    }
    scores = [
        row.score
        for row in sorted(
            score_toxicity(make_documents_df(spark, enumerate(cases)), model).collect()
        )
    ]
    assert [score >= 0.7 for score in scores] == list(cases.values())


def test_handles_edge_case_rows_and_empty_input(spark, model):
    actual = score_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS, partitions=8), model
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        id_ for id_, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.7 for row in actual)
    assert {row.doc_id for row in actual if row.score == row.n_windows == 0} == {
        9001,
        9002,
        9003,
        9004,
        None,
    }
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(0, "only one class")], [(0, "one of"), (1, "each")]]
)
def test_flags_nothing_with_insufficient_training_data(spark, rows):
    (row,) = score_toxicity(
        make_documents_df(spark, [(1, generate_toxic_text(90))]),
        fit_toxicity_model(make_labelled_df(spark, rows)),
    ).collect()
    assert row.n_flagged == 0 and row.score < 0.7
