"""Threshold-scaled fingerprints of documents, with built-in functions only.

A sketch keeps every shingle hash that falls in the lowest `1 / scale` of the range. Unlike a sketch of fixed
size it grows with the text, and whether a shingle is kept never depends on the rest of the text. So a short
text's sketch is a subset of that of any text that contains it, and the union of sketches is the sketch of
all their texts together.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillsift.functions.binding import let
from tillsift.llm.corpus import WORD_PATTERN, doc_id, sanitized_text

SHINGLE_WORDS = 5
SCALE = 8
HASH_BITS = 48
DOCUMENTS_PER_RANGE = 128
MAX_RANGES = 200_000

_SAMPLES_PER_RANGE = 8


def compute_sketch(
    text: Column, *, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sorted, distinct hashes below the threshold.

    A text with fewer words than a shingle is one shingle. A null or wordless text has an empty sketch.
    """

    def shingle_hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(F.slice(words, start, shingle_words)), 64 - HASH_BITS
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    word_hashes = transform(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), lambda word: xxhash64(word)
    )
    kept = F.filter(
        let(word_hashes, shingle_hashes), lambda value: value < 2**HASH_BITS // scale
    )
    return sort_array(array_distinct(kept))


def merge(left: Column, right: Column) -> Column:
    """The sketch of both texts' shingles together."""
    return sort_array(array_union(left, right))


def estimate_containment(part: Column, whole: Column) -> Column:
    """The estimated share of one text's shingles that another holds. Null if the first sketch is empty."""
    return try_divide(size(array_intersect(part, whole)), size(part))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """The estimated Jaccard similarity of two texts' shingles. Null if both sketches are empty."""
    shared = size(array_intersect(left, right))
    return try_divide(shared, size(left) + size(right) - shared)


def fingerprint(text: Column, **options: int) -> Column:
    """A struct of the text's `sketch` and its `checksum`, which tells texts too short to sketch apart."""
    return struct(
        xxhash64(text).alias("checksum"),
        compute_sketch(text, **options).alias("sketch"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """How alike two fingerprints are: 1 for equal texts, else their resemblance, or 0 if that is unknown."""
    estimate = coalesce(estimate_jaccard(left["sketch"], right["sketch"]), lit(0.0))
    return when(left["checksum"] == right["checksum"], 1.0).otherwise(estimate)


def format_fingerprint(mark: Column) -> Column:
    """A fingerprint as text: the checksum, a colon and the hashes, in hex of fixed widths."""
    hashes = transform(
        mark["sketch"], lambda value: lpad(F.hex(value), HASH_BITS // 4, "0")
    )
    return lower(
        concat(lpad(F.hex(mark["checksum"]), 16, "0"), lit(":"), array_join(hashes, ""))
    )


def fingerprint_documents(documents: DataFrame, **options: int) -> DataFrame:
    """`(doc_id, fingerprint)` for each row, null and repeated ids included. Nothing is shuffled.

    A null text counts as empty, and a long one whole. Other columns are ignored, and an empty table gives an
    empty result.
    """
    return documents.select(
        doc_id(), fingerprint(sanitized_text(), **options).alias("fingerprint")
    )


def fingerprint_edits(documents: DataFrame, **options: int) -> DataFrame:
    """Show how fingerprints stand up to edits, so that a threshold can be chosen for a corpus.

    Each text's last quarter is replaced by as much of the beginning of the next document, in the order of
    ids and then texts; the first follows the last. A row without an id has an empty text as its next. Gives
    `(doc_id, text, edited_text, fingerprint, edited_fingerprint, next_fingerprint)` for each row.

    The text is shuffled once, into runs of ids. Each run also gets the first document of the next as a guest.
    """
    firsts = _compute_range_bounds(documents)
    first_ids = split(lit(",".join(map(str, firsts))), ",").cast("array<long>")
    texts = documents.select(doc_id(), sanitized_text()).withColumn(
        "run", _find_range_index(first_ids, len(firsts))
    )

    unplaced = -1 - pmod(F.hash("text"), lit(MAX_RANGES))
    own_run = when(isnull("doc_id"), unplaced).otherwise(col("run"))
    home = struct(own_run.alias("run"), lit(False).alias("guest"))
    visit = struct(
        pmod(col("run") - 1, lit(len(firsts))).alias("run"), lit(True).alias("guest")
    )
    seats = when(col("doc_id") == get(first_ids, "run"), array(home, visit)).otherwise(
        array(home)
    )
    runs = texts.select("doc_id", "text", inline(seats)).repartition("run")
    runs = runs.withColumn("fingerprint", fingerprint(col("text"), **options))

    def of_next(name: str, otherwise: Column) -> Column:
        following = lead(name).over(
            Window.partitionBy("run").orderBy("guest", "doc_id", "text")
        )
        return (
            when(isnotnull("doc_id"), following)
            .otherwise(otherwise)
            .alias(f"next_{name}")
        )

    paired = runs.select(
        "*",
        of_next("text", lit("")),
        of_next("fingerprint", fingerprint(lit(""), **options)),
    )
    quarter = floor(length("text") / 4).cast("int")
    edited = concat(
        F.left("text", length("text") - quarter), F.left("next_text", quarter)
    )
    return (
        paired.filter(~col("guest"))
        .withColumn("edited_text", edited)
        .select(
            "doc_id",
            "text",
            "edited_text",
            "fingerprint",
            fingerprint(col("edited_text"), **options).alias("edited_fingerprint"),
            "next_fingerprint",
        )
    )


def _compute_range_bounds(documents: DataFrame) -> list[int]:
    """Ids that cut the documents into runs of about equal length, beginning with the smallest id.

    They are the bounds of a range partitioning, at most `MAX_RUNS` of them, and never change a result.
    """
    ids = documents.select(doc_id()).dropna()
    count, smallest = ids.agg(F.count("*"), F.min("doc_id")).first()
    every = (
        max(DOCUMENTS_PER_RANGE, math.ceil(count / MAX_RANGES)) // _SAMPLES_PER_RANGE
    )
    drawn = ids.filter(pmod(xxhash64("doc_id"), lit(every)) == 0).distinct()
    sample = (
        drawn.limit(MAX_RANGES * _SAMPLES_PER_RANGE)
        .toArrow()["doc_id"]
        .sort()
        .to_pylist()
    )
    return sorted({smallest or 0, *sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]})


def _find_range_index(sorted_ids: Column, count: int) -> Column:
    """The place of the last of the ids that is not above `doc_id`, by binary search."""
    strides = lit([1 << power for power in reversed(range(count.bit_length()))])

    def advance(place: Column, stride: Column) -> Column:
        return when(
            get(sorted_ids, place + stride) <= col("doc_id"), place + stride
        ).otherwise(place)

    return aggregate(strides, lit(0), advance)
