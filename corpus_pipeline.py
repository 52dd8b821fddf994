"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and `sf_dir` is the
input table directory. Every stage except the last preserves its input columns, including extra columns with
arbitrary names. Any column may be null, ids may be duplicated, texts may have any length, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillsift.llm.bpe import encode_documents
from tillsift.llm.corpus import sanitized_text
from tillsift.llm.credentials import redact_secrets
from tillsift.llm.language import fit_language_model
from tillsift.llm.mixing import mix_documents
from tillsift.llm.queries import SOURCE_WEIGHTS, TOKENIZER, read_corpus_table
from tillsift.llm.similarity import drop_near_duplicates
from tillsift.llm.vocabulary import SLICE_BYTES, tokenizer_path
from tillsift.sources.scratch import materialize

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    Each batch is copied several times outside the JVM heap, and the operators do not benefit from large batches.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(SLICE_BYTES))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the `lang` labels and drop documents that match none of those languages.

    Null texts and texts without letters are also dropped. `lang` may be null or incorrect and is left unchanged.
    """
    _configure_arrow_batch_size(spark)
    return docs.filter(~fit_language_model(docs).identify(sanitized_text())["rejected"])


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each class of copies and near copies, keep one row with the smallest id. Wordless texts all stay."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that per-source word counts match the source weights.

    Repeated documents keep their id, and null is treated as a separate source.
    """
    return mix_documents(docs, SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `(doc_id, n_tokens, ids)`. Null or empty text produces no tokens."""
    _configure_arrow_batch_size(spark)
    encoded_df = encode_documents(docs, tokenizer_path(TOKENIZER))
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_class),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
