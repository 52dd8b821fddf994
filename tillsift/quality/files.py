"""Detect schema drift in the raw files that reading with a fixed schema would hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    lower,
    map_entries,
    min_by,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import MapType

from tillsift.functions.binding import let
from tillsift.schemas import FRAUD_CHECK_SCHEMA, ORDER_LINE_SCHEMA, PAYMENT_SCHEMA, TEXT
from tillsift.sources.feeds import has_content
from tillsift.sources.order_records import SEPARATOR
from tillsift.sources.payment_records import parse_json_objects

_DECLARED_KEYS = [
    *PAYMENT_SCHEMA.names,
    *[f"avaliacao_fraude.{name}" for name in FRAUD_CHECK_SCHEMA.names],
]
_JSON_OBJECT_TYPE = MapType(TEXT, TEXT)

# Valid JSON tokens. The groups capture what `_json_skeleton` keeps: keys, string quotes and a number's first digit.
_CHARACTERS = r'(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_KEY = rf'("{_CHARACTERS}"\s*+:)'
_STRING = rf'("){_CHARACTERS}(")'
_NUMBER = r"(?<=[:,\[\s])-?(?:(0)|([1-9])\d*+)(?:\.\d++)?(?=[,}\]\s])"
# Capture the rest of the line after an invalid string, or each remaining quote would start a new match attempt.
_MALFORMED_TAIL = r'("(?s:.*+))'


def order_header_audit(raw_orders: DataFrame) -> DataFrame:
    """Classify each order file's header as `ok`, `reordered`, `missing` or `different`.

    Columns are read by position, so a reordered file would silently load into the wrong columns, and a file
    without a header would lose its first record.
    """
    files = (
        raw_orders.filter(has_content())
        .groupBy("arquivo")
        .agg(
            min_by("texto", "linha").alias("header_text"),
            (count("*") - 1).alias("record_count"),
        )
    )
    clean_header = regexp_replace("header_text", r'\A\x{FEFF}|"', "")
    actual_cols = transform(
        split(clean_header, SEPARATOR), lambda name: lower(trim(name))
    )
    expected_cols = lit(ORDER_LINE_SCHEMA.names)
    status = (
        when(actual_cols == expected_cols, "ok")
        .when(sort_array(actual_cols) == sort_array(expected_cols), "reordered")
        .when(arrays_overlap(actual_cols, expected_cols), "different")
        .otherwise("missing")
    )
    return files.select(
        "arquivo", "header_text", status.alias("verdict"), "record_count"
    )


def payment_key_drift(raw_payments: DataFrame) -> DataFrame:
    """Count records and files per JSON key and value type, two levels deep, flagging keys in the schema.

    Lines are first grouped by their JSON skeleton, so only the few distinct structures per file are parsed.
    """
    skeletons = raw_payments.groupBy(
        "arquivo", _json_skeleton(col("texto")).alias("skeleton")
    ).count()
    records = skeletons.withColumn(
        "record", explode(parse_json_objects(col("skeleton"), _JSON_OBJECT_TYPE))
    )
    key_types = flatten(
        transform(_object_entries(col("record"), lit("")), _infer_nested_types)
    )
    keys = records.select("arquivo", "count", inline(array_distinct(key_types)))
    return keys.groupBy("key_path", "json_type").agg(
        F.sum("count").alias("record_count"),
        count_distinct("arquivo").alias("file_count"),
        col("key_path").isin(_DECLARED_KEYS).alias("declared"),
    )


def _json_skeleton(text: Column) -> Column:
    """Reduce a JSON line to its structure by emptying string values and truncating numbers to one digit.

    Only valid tokens are shortened, so malformed lines stay malformed. Emptying strings also distinguishes
    the string "false" from the boolean once both have been parsed as text.
    """
    return regexp_replace(
        text, f"{_KEY}|{_STRING}|{_NUMBER}|{_MALFORMED_TAIL}", "$1$2$3$4$5$6"
    )


def _object_entries(json_object: Column, prefix: Column) -> Column:
    """Return an object's `(key_path, value)` pairs, keeping the last value for duplicate keys."""

    def deduplicate_keys(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(entries["key"], index + 2, size(entries)), entry["key"]
            )

        return F.filter(entries, is_last_occurrence)

    def with_key_path(entry: Column) -> Column:
        return struct(
            concat(prefix, entry["key"]).alias("key_path"),
            entry["value"].alias("value"),
        )

    return transform(let(map_entries(json_object), deduplicate_keys), with_key_path)


def _infer_nested_types(member: Column) -> Column:
    parent_type = array(_infer_json_type(member))
    children = _object_entries(
        from_json(member["value"], _JSON_OBJECT_TYPE),
        concat(member["key_path"], lit(".")),
    )
    is_object = member["value"].startswith("{")
    return when(
        is_object, concat(parent_type, transform(children, _infer_json_type))
    ).otherwise(parent_type)


def _infer_json_type(member: Column) -> Column:
    first_char = substring(member["value"], 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return struct(member["key_path"].alias("key_path"), json_type.alias("json_type"))
