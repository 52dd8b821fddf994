"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row text_hash size start end kind spans block shard node group score label place copies ids fingerprint "
    "run guest verdict digest target n gaps tail stays words"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, "1234 ... !!!"),
    (9005, "İstanbul ΟΔΟΣ Straße e\u0301te\u0301 \u0301x 😀👩\u200d👩\u200d👧 中文"),
    (9008, "a\u00a0b\u2003c\u0085d\x1ce \x00 \x01 \ufeff\uffff"),
    (9006, "twice the same row"),
    (9006, "twice the same row"),
    (9007, "one id"),
    (9007, "but two texts"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "the smallest id"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang[, source]])` rows, with extra columns to test name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    n_chars = length("text").cast("long").alias("n_chars")
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .select("*", n_chars, *extra_columns)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po de gu"
) -> str:
    """Generate `num_words` random words from the given syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, converting lists to tuples so they are hashable."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by id (nulls last), then by text."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
