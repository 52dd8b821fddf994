"""Publish reports by atomic replacement or as a table partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from tillsift.functions.times import utc_year
from tillsift.plans.report import declined_legitimate_report, report_rows, sort_report
from tillsift.schemas import REPORT_SCHEMA, build_schema
from tillsift.sources.sinks import write_report
from tillsift.sources.stored import StoredTable


class PublishedReport(StoredTable):
    """An atomically published report: `read` always returns a complete version, either old or new.

    After an interrupted run, call `publish` again; no cleanup is needed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, REPORT_SCHEMA)

    def publish(self, lines: DataFrame, payments: DataFrame, year: int) -> None:
        """Write the year's sorted report as a new version, then switch readers over to it."""
        self.replace(declined_legitimate_report(lines, payments, year))


class YearlyReports:
    """Reports for all years in one Parquet table, with a sorted partition per `report_year`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def backfill(self, lines: DataFrame, payments: DataFrame) -> None:
        """Overwrite the whole table, building every year in one pass over the input."""
        report = report_rows(lines, payments, None).withColumn(
            "report_year", utc_year(col("data_pedido"))
        )
        writer = sort_report(report, "report_year").write
        writer.parquet(self._root, mode="overwrite", partitionBy="report_year")

    def rebuild(self, lines: DataFrame, payments: DataFrame, year: int) -> None:
        """Overwrite one year's partition, even if the new report is empty, leaving other partitions untouched."""
        write_report(
            declined_legitimate_report(lines, payments, year),
            f"{self._root}/report_year={year}",
        )

    def read(self) -> DataFrame:
        """Return all stored rows. Filtering on `report_year` prunes the other partitions."""
        return self._spark.read.schema(
            build_schema(REPORT_SCHEMA, report_year=IntegerType())
        ).parquet(self._root)
