"""Validate queries on the test dataset against Python reference implementations or held-out labels."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import collect_rows
from tests.llm import (
    test_credentials,
    test_fingerprints,
    test_search,
    test_similarity,
    test_substrings,
)
from tests.llm.corpora import to_multiset
from tillsift.llm import queries
from tillsift.llm.vocabulary import tokenizer_path


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(shop) -> list[tuple]:
    return sorted(
        collect_rows(
            pq.read_table(f"{shop}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def test_language_id(spark, shop):
    result_pdf = (
        queries.language_id(spark, shop)
        .toPandas()
        .merge(pd.read_parquet(f"{shop}/documents.parquet"), "right")
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.99
    assert result_pdf.score.between(0, 1).all() and result_pdf.rejected.mean() <= 0.002


def test_secret_scan(spark, shop, rows):
    expected = []
    for doc_id, text in rows:
        spans = test_credentials.find_strong_spans(text)
        counts = [
            sum(span[2] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                digest(",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)),
            )
        )
    assert to_multiset(queries.secret_scan(spark, shop).drop("spans")) == to_multiset(
        expected
    )


def test_toxicity_scores(spark, shop):
    result_pdf = (
        queries.toxicity_scores(spark, shop)
        .toPandas()
        .merge(pd.read_parquet(f"{shop}/labels.parquet"))
    )
    assert list(result_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    positive_rate_by_label = (
        result_pdf[result_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.02


def test_bpe_and_token_file_round_trips(spark, shop, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    encoded = [
        row.ids
        for row in tokenizer.encode_batch(
            [text for _, text in rows], add_special_tokens=False
        )
    ]
    assert to_multiset(queries.bpe_round_trip(spark, shop)) == to_multiset(
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, False)),
        )
        for (doc_id, _), ids in zip(rows, encoded)
    )
    offsets = accumulate((len(ids) + 1 for ids in encoded), initial=0)
    assert to_multiset(queries.token_file_round_trip(spark, shop)) == to_multiset(
        (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4").tobytes()))
        for (doc_id, _), ids, offset in zip(rows, encoded, offsets)
    )


def test_source_mix(spark, shop, rows):
    result_pdf = queries.source_mix(spark, shop).toPandas()
    source_stats = result_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert (
        len(result_pdf) == len(rows)
        and (result_pdf.taken <= 3 * result_pdf["size"]).all()
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert source_stats.target.sum() == pytest.approx(result_pdf["size"].sum())


def test_substring_dedup(spark, shop, rows):
    expected = [
        (*row[:3], digest(row[3]))
        for row in test_substrings.brute_force_dedup(rows, 13)
    ]
    assert to_multiset(queries.substring_dedup(spark, shop)) == to_multiset(expected)


def test_nearest_vectors(spark, shop):
    vectors = collect_rows(
        pq.read_table(f"{shop}/embeddings.parquet", columns=["vec_id", "embedding"])
    )
    assert to_multiset(queries.nearest_vectors(spark, shop)) == to_multiset(
        test_search.brute_force_top_k(vectors, 50, 5)
    )


def test_fingerprint_similarity(spark, shop, rows):
    result_pdf = (
        queries.fingerprint_likeness(spark, shop).toPandas().sort_values("doc_id")
    )
    assert list(result_pdf.edited_sha256) == [
        digest(row[2]) for row in test_fingerprints.build_edited_texts(rows)
    ]
    assert len(set(zip(result_pdf.fingerprint, dict(rows).values()))) == len(
        set(dict(rows).values())
    )
    assert (result_pdf.near_edited > result_pdf.near_next).mean() >= 0.95


def test_jaccard_join(spark, shop, rows):
    assert to_multiset(queries.jaccard_join(spark, shop)) == to_multiset(
        row[:3] for row in test_similarity.brute_force_clusters(rows)
    )
