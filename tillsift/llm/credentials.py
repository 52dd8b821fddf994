"""Find secrets in texts by linking the parts of credentials, with built-in functions only.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are reported
wherever they stand. Weak ones, such as a user name, a short password or a URL, are too common for that: they
are reported only if a complementary part lies close by in the same scope. A secret complements the other two
parts, and either of those complements a secret. Blank lines and `[section]` headers divide a text into scopes.
"""

import codecs
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillsift.functions.binding import let
from tillsift.llm.corpus import ROW_KEY, bloom_might_contain, row_key, sanitized_text
from tillsift.operators.joins import skew_join
from tillsift.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200
SPANS_TYPE = "array<struct<start: long, end: long, kind: string>>"


class DetectionRule(NamedTuple):
    """A kind of part. Of the pattern's leftmost matches that do not overlap, the closing `group` is the part.

    Every match holds one of the `marks`, so a text without any is spared the much slower pattern.
    """

    kind: str
    role: str | None
    pattern: str
    group: int = 0
    marks: tuple[str, ...] = ("",)


_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)"
_ACCOUNT_NAME_PATTERN = (
    r"(?i)(?<![a-z])(user(?:_?name)?|login|(?:client|account|key)_?id)"
)
_HOST_NAME_PATTERN = r"(?i)(?<![a-z])(host(?:name)?|server|endpoint)"
_STRONG_VALUE_CHARS, _WEAK_VALUE_CHARS = 12, 4

STRONG_KINDS = ("assign", "access", "hex")
RULES = (
    DetectionRule(
        "assign", SECRET, _SECRET_ASSIGNMENT_PATTERN, 2, _ASSIGNMENT_OPERATORS
    ),
    DetectionRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", marks=("AKIA",)),
    DetectionRule("hex", SECRET, r"[0-9a-f]{16,}"),
    DetectionRule(
        "account",
        IDENTIFIER,
        rf"{_ACCOUNT_NAME_PATTERN}{_ASSIGNMENT_PATTERN}([\w.@-]{{3,}})",
        2,
        _ASSIGNMENT_OPERATORS,
    ),
    DetectionRule("opaque", SECRET, r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}"),
    DetectionRule("url_login", SECRET, r"://[^\s:/@]+:[^\s/@]+@", marks=("://",)),
    DetectionRule(
        "url",
        ENDPOINT,
        r"""(?<![A-Za-z0-9+])[A-Za-z][A-Za-z0-9+]*+://[^\s"'<>]+""",
        marks=("://",),
    ),
    DetectionRule(
        "host",
        ENDPOINT,
        rf"{_HOST_NAME_PATTERN}{_ASSIGNMENT_PATTERN}([\w-]+\.[\w.:-]*\w)",
        2,
        _ASSIGNMENT_OPERATORS,
    ),
    DetectionRule("scope", None, r"\n[\x20\t\r]*(?=\n|\[[^\]\n]+\])"),
)
KINDS = (*(rule.kind for rule in RULES), "short_assign")


def find_secrets(documents: DataFrame, *, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """`(doc_id, spans)` for each row, null and repeated ids included.

    A span is `(start, end, kind)`, in code points from 0 with the end exclusive. A strong one covers its whole
    match, an assignment's name included, while that of a weak assignment covers the value alone. Spans are
    ordered by start, ties as in `KINDS`, and those of different kinds may overlap. A weak part needs its
    complement within `reach` characters, names not counting as parts. A null or empty text has no spans, and a
    long one is searched whole. Other columns are ignored, and an empty table gives an empty result.
    """
    start = (
        when(col("kind").isin(*STRONG_KINDS), col("match_start"))
        .otherwise(col("start"))
        .alias("start")
    )
    turn = array_position(lit(list(KINDS)), col("kind")).alias("turn")
    in_order = sort_array(collect_list(struct(start, turn, "end", "kind")))
    spans = transform(in_order, lambda span: span.dropFields("turn")).alias("spans")
    found = _detect_secret_spans(documents, reach).groupBy(ROW_KEY).agg(spans)
    rows = skew_join(
        documents.select(*row_key()), found, ROW_KEY, "left", nulls_match=True
    )
    return rows.select(
        "doc_id", coalesce("spans", array().cast(SPANS_TYPE)).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    *,
    placeholder: str = "[SECRET]",
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """All rows and columns, with each run of touching or overlapping spans in `text` replaced.

    An assignment keeps its name and loses its value. A null text stays null. Rows without secrets are not shuffled.
    """
    before = (
        Window.partitionBy(ROW_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _detect_secret_spans(documents, reach).withColumn(
        "covered", F.max("end").over(before)
    )
    opens_run = isnull("covered") | (col("start") > col("covered"))
    gap = struct(coalesce("covered", lit(0)).alias("start"), col("start").alias("end"))
    gaps = sort_array(collect_list(when(opens_run, gap))).alias("gaps")
    cuts = materialize(spans.groupBy(ROW_KEY).agg(gaps, F.max("end").alias("tail")))

    rows = documents.select(*row_key(), struct("*").alias("row"), sanitized_text())
    suspect = bloom_might_contain(cuts)
    joined = skew_join(rows.filter(suspect), cuts, ROW_KEY, "left", nulls_match=True)
    text = when(isnotnull("tail"), _build_redacted_text(placeholder)).otherwise(
        col("row.text")
    )
    redacted = joined.select(col("row").withField("text", text).alias("row"))
    return redacted.select("row.*").union(rows.filter(~suspect).select("row.*"))


def _detect_secret_spans(documents: DataFrame, reach: int) -> DataFrame:
    parts = materialize(_parts(documents.select(*row_key(), sanitized_text())))
    strong = col("kind").isin(*STRONG_KINDS)
    return parts.filter(strong).unionByName(
        _filter_linked_matches(parts.filter(~strong), parts, reach)
    )


def _parts(texts: DataFrame) -> DataFrame:
    """Every match with its place, role and scope. Only the matches' lengths leave the scan, not the texts."""
    matches = texts.select(
        *ROW_KEY, inline(concat(*map(_extract_matches, RULES)))
    ).distinct()
    in_turn = Window.partitionBy(*ROW_KEY, "rule").orderBy("turn")
    placed = matches.repartition(*ROW_KEY).withColumn(
        "end", F.sum(col("gap") + col("length")).over(in_turn)
    )
    placed = placed.withColumn("start", col("end") - col("part_length"))
    scope = count_if(col("rule") == "scope").over(
        Window.partitionBy(*ROW_KEY).orderBy("start")
    )
    match_start = (col("end") - col("length")).alias("match_start")
    parts = placed.select(
        *ROW_KEY, scope.alias("scope"), "kind", "role", match_start, "start", "end"
    )
    return parts.dropna(subset=["kind", "role"])


def _extract_matches(rule: DetectionRule) -> Column:
    """A rule's matches in `text`, each with its length, its part's, and that of the gap before it."""

    def part(match: Column) -> Column:
        return regexp_extract(match, rule.pattern, rule.group) if rule.group else match

    def describe(found: Column, gaps: Column) -> Column:
        return transform(
            found,
            lambda match, turn: struct(
                lit(rule.kind).alias("rule"),
                turn.alias("turn"),
                length(get(gaps, turn)).alias("gap"),
                length(match).alias("length"),
                length(part(match)).alias("part_length"),
                _classify_match(rule, part(match)).alias("kind"),
                lit(rule.role).cast("string").alias("role"),
            ),
        )

    def with_gaps(found: Column) -> Column:
        return let(
            when(size(found) > 0, split("text", rule.pattern)),
            lambda gaps: describe(found, gaps),
        )

    marked = coalesce(
        *(when(col("text").contains(mark), col("text")) for mark in rule.marks), lit("")
    )
    return let(regexp_extract_all(marked, lit(rule.pattern), 0), with_gaps)


def _classify_match(rule: DetectionRule, part: Column) -> Column:
    """What a part counts as, or null if it fails its rule's test."""
    if rule.kind == "assign":
        chars = length(part)
        return when(chars >= _STRONG_VALUE_CHARS, "assign").when(
            chars >= _WEAK_VALUE_CHARS, "short_assign"
        )
    if rule.kind == "opaque":
        return when(
            part.rlike("[a-z]") & part.rlike("[A-Z]") & part.rlike("[0-9]"), rule.kind
        )
    return lit(rule.kind)


def _filter_linked_matches(weak: DataFrame, parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that have a complement within reach: an interval join, made an equi-join on cells.

    The parts in a cell are first reduced to their hull, so that a text full of parts gives no more pairs
    than parts. That loses nothing: a gap inside a hull is narrower than any part's surroundings.
    """

    def cells(start: Column, end: Column) -> Column:
        return explode(
            sequence(floor(start / (reach + 1)), floor(end / (reach + 1)))
        ).alias("cell")

    is_secret = col("role") == SECRET
    keys = [*ROW_KEY, "scope", "cell", "secret"]
    hulls = parts.select(
        "*", cells(col("start"), col("end")), is_secret.alias("secret")
    )
    hulls = hulls.groupBy(*keys).agg(
        F.min("start").alias("first"), F.max("end").alias("last")
    )
    low = col("start") - reach
    high = col("end") + reach
    near = weak.select("*", cells(low, high), (~is_secret).alias("secret")).join(
        hulls, keys
    )
    return (
        near.filter((col("first") <= high) & (col("last") >= low))
        .select(weak.columns)
        .distinct()
    )


def _build_redacted_text(placeholder: str) -> Column:
    """The `gaps` and the `tail` of `text`, joined by the placeholder.

    They are cut from the text in UTF-32, where a place is found without counting from the start. Each piece
    gets a byte order mark, so that decoding cannot mistake its first character for one.
    """

    def pieces(points: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            cut = substring(
                points, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), cut), "UTF-32")

        inner = transform("gaps", lambda gap: piece(gap["start"], gap["end"]))
        return array_append(inner, piece(col("tail"), length("text")))

    return array_join(let(encode("text", "UTF-32"), pieces), placeholder)
