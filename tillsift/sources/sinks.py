"""Read and write the report as a plain Parquet folder."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.schemas import REPORT_SCHEMA

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def check_save_mode(mode: str) -> str:
    """Return the save mode in lowercase. Raises ValueError if it is unknown."""
    if mode.lower() not in SAVE_MODES:
        raise ValueError(
            f"Unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}"
        )
    return mode.lower()


def write_report(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the report as unpartitioned Parquet, preserving row order across files sorted by name.

    An empty report still writes its schema. Overwriting is not atomic; if readers must never see a
    partially written report, use `tillsift.plans.publishing.PublishedReport`.
    """
    report.write.parquet(path, mode=check_save_mode(mode))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report. Row order is not guaranteed."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path)
