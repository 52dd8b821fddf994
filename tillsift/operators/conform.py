"""Conform an input DataFrame to a declared schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillsift.functions.times import as_utc, parse_order_time_strict


class ColumnError(ValueError):
    """Raised when a required input column is missing or duplicated."""


def require_columns(
    df: DataFrame, names: Iterable[str], input_name: str = "input"
) -> list[StructField]:
    """Return the fields of `df` that match `names` case-insensitively. `input_name` appears in error messages."""
    matches = {
        name: [field for field in df.schema if field.name.lower() == name.lower()]
        for name in names
    }
    if missing := [name for name, fields in matches.items() if not fields]:
        raise ColumnError(
            f"Missing in the {input_name}: {', '.join(missing)}. Found: {', '.join(df.columns)}"
        )
    if duplicates := [name for name, fields in matches.items() if len(fields) > 1]:
        raise ColumnError(
            f"More than once in the {input_name}: {', '.join(duplicates)}"
        )
    return [fields[0] for fields in matches.values()]


def cast_strict(field: StructField, target_type: DataType) -> Column:
    """Cast the field to `target_type`, failing the job if a non-null value cannot be converted.

    Timestamps are interpreted as UTC, and fractional values are never truncated to integers.
    """
    value = col("`" + field.name.replace("`", "``") + "`")
    source_type = field.dataType
    if source_type == target_type:
        return value
    if isinstance(target_type, TimestampType) and isinstance(source_type, StringType):
        return parse_order_time_strict(value)
    if isinstance(target_type, TimestampType) and isinstance(
        source_type, TimestampNTZType | DateType
    ):
        return as_utc(value)

    converted = value.try_cast(target_type)
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        converted = when(converted == value, converted)
    error_prefix = f"Cannot convert {field.name} to {target_type.simpleString()}: "
    error_message = concat(lit(error_prefix), value.cast("string"))
    return coalesce(
        converted, when(value.isNotNull(), raise_error(error_message)).cast(target_type)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`; other columns are dropped."""
    source_fields = require_columns(df, schema.names)
    return df.select(
        [
            cast_strict(source, target.dataType).alias(target.name)
            for source, target in zip(source_fields, schema)
        ]
    )
