import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)
from tillsift.llm.queries import TOKENIZER
from tillsift.llm.vocabulary import tokenizer_path
from tillsift.sources.scratch import materialize


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    clean_rows = [
        (doc_id, generate_text(rng, 100), "aa", "abc"[doc_id % 3])
        for doc_id in range(90)
    ]
    text_prefix = generate_text(rng, 100)
    dirty_rows = [
        (100, generate_text(rng, 50, "qu xy zw"), None, "a"),
        (101, clean_rows[1][1], "aa", "a"),
        (102, f"{clean_rows[2][1]} kalo", "aa", "a"),
        # This secret is a fake test value.
        (103, f"{text_prefix} token=0123456789ab", None, "a"),
    ]
    docs = input_df = make_documents_df(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(
            [row for row in docs.collect() if row.doc_id in range(200)]
        )
    filtered, deduplicated, masked, mixed, encoded = stage_outputs

    assert to_multiset(row[:4] for row in filtered) == to_multiset(
        clean_rows + dirty_rows[1:]
    )
    assert to_multiset(row[:4] for row in deduplicated) == to_multiset(
        clean_rows + dirty_rows[3:]
    )
    assert to_multiset(row[:4] for row in masked) == to_multiset(
        [*clean_rows, (103, f"{text_prefix} token=[SECRET]", None, "a")]
    )
    assert all(row.n_chars == len(row.text) for row in masked) and set(mixed) <= set(
        masked
    )
    for source, weight in zip("abc", (5, 2, 1)):
        assert abs(sum(row.source == source for row in mixed) - 91 * weight / 8) < 1.5
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    assert to_multiset(encoded) == to_multiset(
        (row.doc_id, len(ids := tokenizer.encode(row.text).ids), ids) for row in mixed
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids"] and result_df.collect() == []
    )
