"""A compacted, partitioned history of order lines, so that a yearly report scans only its own year."""

import json
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    substring,
    when,
)

from tillsift.functions.binding import evaluate_once
from tillsift.operators.orders import creation_time
from tillsift.schemas import DELIVERED_ORDER_LINE_SCHEMA, TEXT, build_schema
from tillsift.sources.filesystem import Location
from tillsift.sources.scratch import empty_dataframe


class OrderHistory:
    """Unmodified order lines in a plain Parquet table partitioned by creation month.

    `order_month` is `yyyy-MM`, or `unknown` for lines without a valid timestamp. Each load archives the files
    it replaces under `_loads`, which readers ignore. Nothing is deleted; a retention job may clear that folder
    as long as `_pending.json` does not exist.
    """

    SCHEMA = build_schema(DELIVERED_ORDER_LINE_SCHEMA, order_month=TEXT)

    def __init__(
        self, spark: SparkSession, root: str, small_file_bytes: int = 16 * 2**20
    ) -> None:
        self._spark = spark
        self._root = root
        self._small_file_bytes = small_file_bytes
        self._pending = self._at("_pending.json")

    def load(self, lines: DataFrame) -> None:
        """Load complete delivery days. Reloading a day replaces its rows, so reruns are idempotent.

        New lines are compacted with the small files in the affected partitions, and with any file, in any
        partition, that contains one of their delivery days. Other files are untouched, so a few late-arriving
        lines never force a rewrite of a large partition. New files are staged and the swap is logged before it
        begins, so the next `load` or `read` completes an interrupted swap.
        """
        has_timestamp = creation_time(lines).isNotNull()
        month = when(has_timestamp, substring("data_criacao", 1, 7)).otherwise(
            "unknown"
        )
        batch = lines.withColumn("order_month", evaluate_once(month)).select(
            self.SCHEMA.names
        )
        # Safe to collect: the lists have at most one entry per calendar month or day.
        months, days = batch.agg(
            collect_set("order_month"), collect_set("data_arquivo")
        ).first()
        if not months:
            return

        replaced = self._files_holding(days)
        partitions = {f"order_month={month}" for month in months} | {
            file.split("/")[0] for file in replaced
        }
        replaced |= {
            file
            for file, size in self._files_in("", partitions).items()
            if size < self._small_file_bytes
        }
        if replaced:
            batch = batch.union(
                self._scan(*replaced).filter(~col("data_arquivo").isin(days))
            )

        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        load_dir = f"_loads/{uuid4().hex}"
        batch.hint("rebalance", "order_month").write.parquet(
            f"{self._root}/{load_dir}/new", partitionBy="order_month"
        )
        added = list(self._files_in(f"{load_dir}/new", partitions))
        self._pending.create(
            json.dumps({"work": load_dir, "added": added, "replaced": sorted(replaced)})
        )
        self._finish_swap()

    def read(self, year: int | None = None) -> DataFrame:
        """Return the stored lines, scanning only the partitions for `year` if given."""
        if not self._at("").exists():
            return empty_dataframe(self._spark, self.SCHEMA)
        self._finish_swap()
        lines = self._scan("")
        return (
            lines
            if year is None
            else lines.filter(col("order_month").startswith(f"{year:04d}-"))
        )

    def summary(self) -> DataFrame:
        """Return each month's line count, distinct order count, and first and last delivery day."""
        return (
            self.read()
            .groupBy("order_month")
            .agg(
                count("*").alias("line_count"),
                count_distinct("id_pedido").alias("order_count"),
                F.min("data_arquivo").alias("first_delivery"),
                F.max("data_arquivo").alias("last_delivery"),
            )
        )

    def _at(self, path: str) -> Location:
        return Location(self._spark, f"{self._root}/{path}")

    def _scan(self, *paths: str) -> DataFrame:
        reader = self._spark.read.schema(self.SCHEMA).option("basePath", self._root)
        return reader.parquet(*[f"{self._root}/{path}" for path in paths])

    def _files_in(self, parent: str, partitions: set[str]) -> dict[str, int]:
        listings = {
            partition: self._at(f"{parent}/{partition}").parquet_files()
            for partition in partitions
        }
        return {
            f"{partition}/{name}": size
            for partition, files in listings.items()
            for name, size in files.items()
        }

    def _files_holding(self, days: list[date]) -> set[str]:
        """Find the files containing any of the given delivery days.

        Parquet statistics let Spark skip most files. The result is no larger than Spark's own file listing.
        """
        if not self._at("").exists():
            return set()
        matches = (
            self.read()
            .filter(col("data_arquivo").isin(days))
            .select("order_month", "_metadata.file_name")
        )
        return {
            f"order_month={month}/{name}"
            for month, name in matches.distinct().collect()
        }

    def _finish_swap(self) -> None:
        """Complete any pending swap. New files are added first, so an interruption never leaves rows missing."""
        if not self._pending.exists():
            return
        swap = json.loads(self._pending.read_text())
        for file in swap["added"]:
            self._at(f"{swap['work']}/new/{file}").move_to(self._at(file))
        for file in swap["replaced"]:
            self._at(file).move_to(self._at(f"{swap['work']}/replaced/{file}"))
        self._pending.move_to(self._at(f"{swap['work']}/swap.json"))
