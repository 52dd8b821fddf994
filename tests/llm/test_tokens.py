import json
import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    sort_by_id,
    generate_text,
)
from tillsift.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tillsift.llm.token_files import read_token_files, write_token_files
from tillsift.llm.vocabulary import TextEncoder, splits_on_whitespace, tokenizer_path

BY_WORD = tokenizer_path("word_bpe_49k.json")
BY_BYTE = tokenizer_path("byte_bpe_50k.json")
CODECS = {path: BytePairCodec(Path(path).read_text()) for path in (BY_WORD, BY_BYTE)}
ROWS = [
    *((id_, generate_text(random.Random(id_), 40)) for id_ in range(60, 0, -1)),
    (
        100,
        "It's 2024: they'LL pay $1,000.50 <|endoftext|>now<|startoftext|><|ENDOFTEXT|>",
    ),
    (101, "a" * 5001 + " " + "ha" * 777 + " " + "!" * 99 + " " + "😂" * 13),
    (102, generate_text(random.Random(0), 30_000)),
    *EDGE_CASE_ROWS,
]
FRAGMENTS = [
    "a",
    "aa",
    "the",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u0301",
    "1",
    ".",
    "Σ",
    "<|endoftext|>",
]


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", CODECS)
@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=8)
)
def test_codec_matches_reference_tokenizer(path, texts):
    codec = CODECS[path]
    ids = TextEncoder(codec.tokenizer, codec.encode).encode(
        pa.array(texts, pa.string())
    )
    assert ids.to_pylist() == [
        encode_with_reference(codec.tokenizer, text) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [
        codec.tokenizer.decode(row, False) for row in ids.to_pylist()
    ]


def test_only_word_level_tokenizer_splits_on_whitespace():
    assert splits_on_whitespace(CODECS[BY_WORD].tokenizer) and not splits_on_whitespace(
        CODECS[BY_BYTE].tokenizer
    )


def test_full_cache_does_not_affect_encoding():
    codec = CODECS[BY_WORD]
    encoder = TextEncoder(codec.tokenizer, codec.encode, memory_bytes=1000)
    for _, text in ROWS[:20]:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encode_with_reference(codec.tokenizer, text)
        ]


def test_document_encoding_and_decoding_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(BY_WORD)
    expected = [
        (
            id_,
            ids := encode_with_reference(tokenizer, text),
            tokenizer.decode(ids, False),
        )
        for id_, text in ROWS
    ]
    assert to_multiset(
        encode_documents(make_documents_df(spark, ROWS), BY_WORD, with_decoded=True)
    ) == to_multiset(expected)


def test_byte_level_round_trip_is_lossless(spark):
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, ROWS), BY_BYTE), BY_BYTE
    )
    assert to_multiset(decoded_df) == to_multiset(
        (id_, text or "") for id_, text in ROWS
    )


def test_decoding_skips_null_and_unknown_token_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 10**6, 65])], "doc_id long, ids array<int>"
    )
    assert to_multiset(
        decode_documents(encoded_df.coalesce(1), BY_BYTE)
    ) == to_multiset([(1, ""), (2, "ab")])


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    file = tmp_path / "random.json"
    file.write_text(
        json.dumps(
            {
                "model": {"type": "BPE", "dropout": 0.1},
                "pre_tokenizer": 1,
                "added_tokens": [],
            }
        )
    )
    with pytest.raises(ValueError, match="dropout"):
        encode_documents(make_documents_df(spark, []), str(file))


@pytest.fixture(scope="module")
def token_folder(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("tokens")
    write_token_files(
        make_documents_df(spark, ROWS), str(output_dir), BY_WORD, end_id=1
    )
    return output_dir


def test_token_files_round_trip_with_correct_offsets(spark, token_folder):
    rows = [
        (id_, [*encode_with_reference(CODECS[BY_WORD].tokenizer, text), 1])
        for id_, text in sort_by_id(ROWS)
    ]
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (id_, offset, len(ids), ids) for (id_, ids), offset in zip(rows, offsets)
    ]
    assert to_multiset(read_token_files(spark, str(token_folder))) == to_multiset(
        expected
    )


def test_pyarrow_reads_sorted_doc_ids_from_indexed_orc_stripes(token_folder):
    files = [
        orc.ORCFile(path) for path in sorted((token_folder / "tokens").glob("*.orc"))
    ]
    ids = [id_ for file in files for id_ in file.read(["doc_id"])["doc_id"].to_pylist()]
    assert len(files) > 1 and ids == [id_ for id_, _ in sort_by_id(ROWS)]
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }


def test_orc_stripes_have_bloom_filter_on_doc_id(spark, token_folder):
    apache = spark._jvm.org.apache
    file = min((token_folder / "tokens").glob("*.orc"))
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(file)), options)
    streams = reader.rows().readStripeFooter(reader.getStripes()[0]).getStreamsList()
    assert {
        stream.getColumn()
        for stream in streams.toArray()
        if "BLOOM" in stream.getKind().toString()
    } == {1}


def test_doc_id_lookup_uses_predicate_pushdown(spark, token_folder):
    result_df = read_token_files(spark, str(token_folder), [7, 55, 12345])
    assert sorted(row.doc_id for row in result_df.collect()) == [7, 55]
    assert (
        "PushedFilters: [In(doc_id"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_write_fails_if_output_path_exists(spark, token_folder):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            make_documents_df(spark, []), str(token_folder), BY_WORD, end_id=1
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), BY_WORD, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert encode_documents(make_documents_df(spark, []), BY_WORD).collect() == []
