"""Queries that run the corpus operators on a directory of Parquet tables and output digests for easy comparison."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tillsift.llm import (
    bpe,
    credentials,
    fingerprints,
    language,
    mixing,
    search,
    similarity,
    substrings,
    token_files,
    toxicity,
)
from tillsift.llm.vocabulary import tokenizer_path
from tillsift.sources.scratch import scratch_path

TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
END_OF_DOCUMENT = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    predictions_df = language.identify_languages(
        documents, language.fit_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of the `STRONG_KINDS` spans, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return credentials.find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in credentials.STRONG_KINDS
        ),
        sha2(format_spans(filter_spans(*credentials.STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels from training."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    examples = toxicity.labelled_examples(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores_df = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(examples)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "n_flagged",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = bpe.encode_documents(
        read_corpus_table(spark, data_dir), tokenizer_path(TOKENIZER), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    plan_df = mixing.plan_mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = col("size") * col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
        "source",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, read them back, and return each document's offset, length and checksum."""

    def compute_checksums(ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(np.asarray(row.values, "<u4")) for row in ids], pa.int64()
        )

    output_dir = scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        tokenizer_path(TOKENIZER),
        END_OF_DOCUMENT,
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id",
        "start",
        "n_tokens",
        arrow_udf(compute_checksums, "long")("ids").alias("ids_crc32"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents, returning word counts and a digest of the remaining text."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir)
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every vector whose id is divisible by 50."""
    vectors_df = search.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search.top_k(vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, 5)


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to those of an edited copy and the next document."""
    original_fp = col("fingerprint")
    edited_fp = col("edited_fingerprint")
    next_fp = col("next_fingerprint")
    return fingerprints.fingerprint_edits(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.format_fingerprint(original_fp).alias("fingerprint"),
        fingerprints.format_fingerprint(edited_fp).alias("edited_fingerprint"),
        fingerprints.fingerprint_similarity(original_fp, edited_fp).alias(
            "near_edited"
        ),
        fingerprints.fingerprint_similarity(original_fp, next_fp).alias("near_next"),
        fingerprints.estimate_containment(
            original_fp["sketch"], edited_fp["sketch"]
        ).alias("contained_in_edited"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches with Jaccard similarity >= 0.8."""
    return similarity.cluster_near_duplicates(read_corpus_table(spark, data_dir))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
