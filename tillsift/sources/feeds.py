"""Strict readers for the source files: `;`-delimited CSV order lines and JSON Lines payments.

A path may be a file, folder, URI or glob pattern, and files may be plain or compressed. Every field of every
scanned record is validated, regardless of downstream filters and projections.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    inline,
    left,
    lit,
    raise_error,
    regexp_extract,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillsift.functions.binding import alias_columns
from tillsift.schemas import ORDER_LINE_SCHEMA, TEXT, build_schema
from tillsift.sources.filesystem import file_count
from tillsift.sources.order_records import (
    SEPARATOR,
    record_format_error,
    split_records,
    typed_fields,
)
from tillsift.sources.payment_records import classify_line_error, parse_payment_line

Paths = str | Sequence[str]

# Use the CSV reader only to skip headers and blank lines. This separator and quote cannot occur within a line.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": True,
    "sep": "\r",
    "quote": "\n",
    "mode": "FAILFAST",
}
_HEADER = SEPARATOR.join(ORDER_LINE_SCHEMA.names)
_DELIVERY_DAY_PATTERN = r".*(?:pedidos|pagamentos)-(\d{4}-\d\d-\d\d)"
_ERROR_SNIPPET_CHARS = 200


def path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list for Spark's readers."""
    return [paths] if isinstance(paths, str) else list(paths)


def delivery_day(path: Column) -> Column:
    """The day in a path such as `loja/pedidos-2025-03-01.csv.gz`; null if it names none."""
    return regexp_extract(path, _DELIVERY_DAY_PATTERN, 1).try_cast("date")


def has_content() -> Column:
    """Check whether `texto` contains anything other than spaces and tabs."""
    return col("texto").rlike(r"[^ \t]")


def require_files(df: DataFrame, paths: Paths) -> DataFrame:
    """Raise FileNotFoundError if `df` has no input files. Spark rejects unmatched globs, but not empty folders."""
    if not file_count(df):
        raise FileNotFoundError(f"No file at {paths}")
    return df


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the URIs of all non-empty files as `arquivo`, without opening them."""
    return spark.read.format("binaryFile").load(path_list(paths)).select(_source_file())


def read_order_record_lines(spark: SparkSession, paths: Paths, **options) -> DataFrame:
    """Read order files as `(arquivo, texto)` rows, skipping headers and blank lines."""
    return _non_blank_lines(
        require_files(_order_reader(spark.read, options).csv(path_list(paths)), paths)
    )


def read_payment_lines(spark: SparkSession, paths: Paths, **options) -> DataFrame:
    """Read payment files as `(arquivo, texto)` rows, skipping blank lines."""
    return _non_blank_lines(
        require_files(spark.read.options(**options).text(path_list(paths)), paths)
    )


def read_order_lines(
    spark: SparkSession,
    paths: Paths,
    *,
    dated: bool = False,
    traced: bool = False,
    **options,
) -> DataFrame:
    """Read order lines, mapping fields to the fixed schema by position. Any malformed field fails the job.

    `dated` adds `data_arquivo` from the path, and `traced` adds the file URI as `arquivo`. `options` are passed
    to the underlying CSV reader, e.g. `encoding`, or `enforceSchema=False` to also validate the header.
    """
    return _parse_orders_strict(
        read_order_record_lines(spark, paths, **options),
        _lineage_columns(dated, traced),
    )


def read_payments(
    spark: SparkSession,
    paths: Paths,
    *,
    dated: bool = False,
    traced: bool = False,
    non_finite: bool = False,
    **options,
) -> DataFrame:
    """Read payments with the fixed nested schema. Any malformed field fails the job.

    See `read_order_lines` for `dated` and `traced`. `non_finite` allows NaN and infinite values, for files
    that Spark exported from a table. `options` are passed to Spark's text reader.
    """
    return _parse_payments_strict(
        read_payment_lines(spark, paths, **options),
        _lineage_columns(dated, traced),
        non_finite,
    )


def stream_order_lines(
    spark: SparkSession, path: str, *, dated: bool = False, **options
) -> DataFrame:
    """Streaming version of `read_order_lines`. Set `maxBytesPerTrigger` in `options` to limit micro-batch size."""
    return _parse_orders_strict(
        _non_blank_lines(_order_reader(spark.readStream, options).csv(path)),
        _lineage_columns(dated),
    )


def stream_payments(
    spark: SparkSession, path: str, *, dated: bool = False, **options
) -> DataFrame:
    """Streaming version of `read_payments`. Set `maxBytesPerTrigger` in `options` to limit micro-batch size."""
    return _parse_payments_strict(
        _non_blank_lines(spark.readStream.options(**options).text(path)),
        _lineage_columns(dated),
    )


def _source_file() -> Column:
    return col("_metadata.file_path").alias("arquivo")


def _order_reader(
    reader: DataFrameReader | DataStreamReader, options: dict
) -> DataFrameReader | DataStreamReader:
    return reader.options(**_WHOLE_LINE_CSV_OPTIONS | options).schema(
        build_schema(**{_HEADER: TEXT})
    )


def _non_blank_lines(source_df: DataFrame) -> DataFrame:
    return source_df.select(_source_file(), source_df[0].alias("texto")).filter(
        has_content()
    )


def _lineage_columns(dated: bool, traced: bool = False) -> list[Column]:
    return [delivery_day(col("arquivo")).alias("data_arquivo")] * dated + [
        col("arquivo")
    ] * traced


def _raise_parse_error(error_code: Column) -> Column:
    message = "[MALFORMED_RECORD_IN_PARSING] Fault '%s' in %s: %s"
    return raise_error(
        format_string(
            message, error_code, "arquivo", left("texto", lit(_ERROR_SNIPPET_CHARS))
        )
    )


def _parse_orders_strict(lines: DataFrame, lineage_cols: list[Column]) -> DataFrame:
    error_code = record_format_error()
    valid_lines = lines.filter(
        when(error_code.isNull(), True).otherwise(_raise_parse_error(error_code))
    )
    return _block_filter_pushdown(
        split_records(valid_lines).select(*alias_columns(typed_fields()), *lineage_cols)
    )


def _parse_payments_strict(
    lines: DataFrame, lineage_cols: list[Column], non_finite: bool = False
) -> DataFrame:
    text = col("texto")
    payments = inline(
        coalesce(
            parse_payment_line(text, non_finite),
            _raise_parse_error(classify_line_error(text)),
        )
    )
    return _block_filter_pushdown(lines.select(payments, *lineage_cols))


def _block_filter_pushdown(validated_df: DataFrame) -> DataFrame:
    """Add an observation as a predicate pushdown barrier, so no record is filtered out before validation."""
    return validated_df.observe(f"checked_{uuid4().hex}", count("*").alias("records"))
