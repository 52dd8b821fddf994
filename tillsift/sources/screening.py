"""File-level validation: a source file is rejected in full if any of its records is malformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_sort, col, collect_set, count

from tillsift.functions.binding import alias_columns
from tillsift.operators.joins import skew_join
from tillsift.schemas import FLAT_PAYMENT_SCHEMA
from tillsift.sources.feeds import Paths, read_order_record_lines, read_payment_lines
from tillsift.sources.order_records import (
    record_format_error,
    split_records,
    typed_fields,
)
from tillsift.sources.payment_records import parse_payment_records
from tillsift.sources.scratch import materialize


def screen_order_files(
    spark: SparkSession, paths: Paths, rejects_path: str
) -> DataFrame:
    """Return the records from valid order files, with the source file URI as `arquivo`.

    Rejected files are listed in a new Parquet folder at `rejects_path`, with their malformed record
    counts and error codes.
    """
    records = split_records(read_order_record_lines(spark, paths)).withColumn(
        "fault", record_format_error()
    )
    return _records_from_valid_files(
        records.select("arquivo", "fault", *alias_columns(typed_fields())), rejects_path
    )


def screen_payment_files(
    spark: SparkSession, paths: Paths, rejects_path: str
) -> DataFrame:
    """Return the flattened payments from valid payment files. See `screen_order_files`."""
    records = parse_payment_records(read_payment_lines(spark, paths))
    return _records_from_valid_files(
        records.select("arquivo", "fault", *FLAT_PAYMENT_SCHEMA.names), rejects_path
    )


def _records_from_valid_files(parsed_df: DataFrame, rejects_path: str) -> DataFrame:
    """Report and drop rejected files, materializing first so each file is decompressed and parsed only once."""
    records = materialize(parsed_df)
    errors_by_file = records.groupBy("arquivo").agg(
        count("fault").alias("malformed_records"),
        array_sort(collect_set("fault")).alias("faults"),
    )
    errors_by_file.filter(col("malformed_records") > 0).write.parquet(rejects_path)
    rejected_files = records.sparkSession.read.schema(errors_by_file.schema).parquet(
        rejects_path
    )
    return skew_join(
        records.drop("fault"), rejected_files.select("arquivo"), "arquivo", "anti"
    )
