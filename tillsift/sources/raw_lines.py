"""Read source files as numbered text lines: `(arquivo, linha, texto)`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, when

from tillsift.operators.joins import skew_join
from tillsift.sources.feeds import (
    Paths,
    has_content,
    list_files,
    path_list,
    require_files,
)
from tillsift.sources.scratch import materialize


def read_raw_lines(
    spark: SparkSession, paths: Paths, skipping: DataFrame | None = None
) -> DataFrame:
    """Read every line with its file URI and 1-based line number.

    Lines are numbered within each input split and offset by the line counts of earlier splits, so a large
    uncompressed file is still read and numbered in parallel. Files in the `arquivo` column of `skipping` are
    pruned from Spark's file listing and never opened.
    """
    source_df = require_files(spark.read.text(path_list(paths)), paths)
    if skipping is not None and not skipping.isEmpty():
        new_files = list_files(spark, paths).join(skipping, "arquivo", "anti")
        source_df = source_df.filter(
            col("_metadata.file_path").isin(
                [row["arquivo"] for row in new_files.collect()]
            )
        )
    lines = materialize(
        source_df.select(
            col("_metadata.file_path").alias("arquivo"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("texto"),
        )
    )
    block_stats = lines.groupBy("arquivo", "block").agg(
        F.max("serial").alias("last"), count("*").alias("size")
    )
    last_line = F.sum("size").over(Window.partitionBy("arquivo").orderBy("block"))
    block_offsets = block_stats.select(
        "arquivo", "block", (last_line - col("last")).alias("shift")
    )
    lines_with_offsets = skew_join(lines, block_offsets, ["arquivo", "block"])
    return lines_with_offsets.select(
        "arquivo", (col("serial") + col("shift")).alias("linha"), "texto"
    )


def first_lines(raw_lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line number as `first_line`, or null if all its lines are blank."""
    return raw_lines.groupBy("arquivo").agg(
        F.min(when(has_content(), col("linha"))).alias("first_line")
    )
