"""Order record parsing and validation, shared by the strict readers, file screening and ingestion.

Spark's CSV parser is not used because it accepts numbers such as `1.5d` and `Inf`, cannot distinguish between
error types, and fails the whole job on a file with missing line terminators.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)

from tillsift.functions.times import order_time
from tillsift.schemas import INTEGER, NUMBER, ORDER_LINE_SCHEMA

SEPARATOR = ";"

_OPEN_QUOTE = r'"(?:[^"\\]++|\\.?)*+'
# Matches a quoted field, an unterminated quote that consumes the rest of the line, or an unquoted field.
_FIELD = rf'(?>{_OPEN_QUOTE}(?:"(?=;|\z)|\z)|[^;]*+)'
_QUOTED = rf'(?s)\A{_OPEN_QUOTE}"\z'
_DECIMAL = r"NaN|[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"


def split_records(records: DataFrame) -> DataFrame:
    """Add the seven fields of `texto` as string columns. Empty and missing fields become null."""
    text = col("texto")
    raw_fields = regexp_extract_all(
        concat(lit(SEPARATOR), text), lit(f"(?s);({_FIELD})"), 1
    )
    fields = when(text.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(text, SEPARATOR)
    )
    columns = {
        name: nullif(get("_fields", index), lit(""))
        for index, name in enumerate(ORDER_LINE_SCHEMA.names)
    }
    return records.withColumn("_fields", fields).withColumns(columns).drop("_fields")


def record_format_error() -> Column:
    """Return the error code for `texto`: `fields` (wrong field count), `number` (invalid number), or null."""

    def matches_fields(field_patterns: list[str]) -> Column:
        return col("texto").rlike(rf"(?s)\A{SEPARATOR.join(field_patterns)}\z")

    number_patterns = {NUMBER: _DECIMAL, INTEGER: _long_pattern()}
    patterns_by_type = {
        data_type: f'(?:{pattern}|"(?:{pattern})?"|)'
        for data_type, pattern in number_patterns.items()
    }
    is_valid = matches_fields(
        [patterns_by_type.get(field.dataType, _FIELD) for field in ORDER_LINE_SCHEMA]
    )
    return (
        when(is_valid, None)
        .when(matches_fields([_FIELD] * len(ORDER_LINE_SCHEMA)), "number")
        .otherwise("fields")
    )


def typed_fields() -> dict[str, Column]:
    """Return expressions that cast each field from `split_records` to its schema type."""
    return {
        field.name: col(field.name).try_cast(field.dataType)
        for field in ORDER_LINE_SCHEMA
    }


def parse_order_records(records: DataFrame) -> DataFrame:
    """Parse the order record in `texto`, adding a `fault` error code and the seven typed fields.

    In addition to the codes from `record_format_error`, `missing` marks a record without an id or timestamp and
    `time` marks an invalid timestamp. All fields of an invalid record are null.
    """
    value_error = when(isnull("id_pedido") | isnull("data_criacao"), "missing").when(
        isnull("_created"), "time"
    )
    error_code = coalesce(record_format_error(), value_error)
    parsed_df = split_records(records).withColumn(
        "_created", order_time(col("data_criacao"))
    )
    typed_cols = typed_fields() | {"data_criacao": col("_created")}
    validated_cols = [
        when(isnull("fault"), column).alias(name) for name, column in typed_cols.items()
    ]
    return parsed_df.withColumn("fault", error_code).select(
        *records.columns, "fault", *validated_cols
    )


def _long_pattern() -> str:
    """Build a regex for signed 64-bit integers, checking the range by length and then digit by digit."""
    max_long = str(2**63 - 1)
    below_max_patterns = [
        rf"{max_long[:index]}[0-{int(digit) - 1}]\d{{{len(max_long) - index - 1}}}"
        for index, digit in enumerate(max_long)
        if digit != "0"
    ]
    return rf"[+-]?(?=\d)0*+(?:\d{{0,{len(max_long) - 1}}}+|{'|'.join(below_max_patterns)}|{max_long})|-0*+{2**63}"


def _unquote(field: Column) -> Column:
    unquoted = substr(field, lit(2), length(field) - 2)
    return when(
        field.rlike(_QUOTED), regexp_replace(unquoted, r'\\(["\\])', "$1")
    ).otherwise(field)
