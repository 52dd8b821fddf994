"""Ingest raw files into typed tables, quarantining bad records instead of failing.

The input is numbered text lines, as produced by `tillsift.sources.raw_lines.read_raw_lines`.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.types import IntegerType, StructType

from tillsift.operators.joins import skew_join
from tillsift.plans.report import declined_legitimate_report
from tillsift.schemas import (
    FLAT_PAYMENT_SCHEMA,
    FRAUD_CHECK_SCHEMA,
    INTEGER,
    TEXT,
    TYPED_ORDER_LINE_SCHEMA,
    build_schema,
)
from tillsift.sources.feeds import Paths, has_content
from tillsift.sources.order_records import parse_order_records
from tillsift.sources.payment_records import parse_payment_records, require_order_id
from tillsift.sources.raw_lines import first_lines, read_raw_lines
from tillsift.sources.scratch import temporary_table
from tillsift.sources.sinks import write_report
from tillsift.sources.stored import StoredTable


class IngestedFeed(ABC):
    """A feed's accepted records, quarantined records and list of loaded files.

    All three are partitions of one table, so a load parses each line once and commits atomically. An
    interruption cannot leave a file partially loaded or loaded twice.
    """

    origin: StructType
    fields: StructType

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        schema = build_schema(
            self.origin, self.fields, fault=TEXT, texto=TEXT, part=TEXT
        )
        self._table = StoredTable(spark, root, schema, ["part"])

    def load(self, raw_lines: DataFrame) -> None:
        """Ingest the lines of complete files, skipping files that are already loaded."""
        pending_files = self._files_in(raw_lines).join(self.files(), "arquivo", "anti")
        # Materialize the file list so that Spark knows its size and can broadcast it when small.
        with temporary_table(raw_lines.sparkSession, pending_files) as new_files:
            if not new_files.isEmpty():
                self._table.add(self._sorted_into_parts(raw_lines, new_files))

    def unread_lines(self, paths: Paths) -> DataFrame:
        """Read the raw lines of new files in `paths`. Already loaded files are not opened."""
        return read_raw_lines(self._spark, paths, skipping=self.files())

    def read(self) -> DataFrame:
        """Return all records: accepted ones with their fields, quarantined ones with `fault` and `texto`."""
        columns = [*self.origin.names, "fault", *self.fields.names, "texto"]
        return self._parts("accepted", "quarantine").select(columns)

    def accepted(self) -> DataFrame:
        """Return the valid, typed records with their source location."""
        return self._parts("accepted").select(*self.origin.names, *self.fields.names)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their source location, `fault` and raw line."""
        return self._parts("quarantine").select(*self.origin.names, "fault", "texto")

    def files(self) -> DataFrame:
        """Return the names of the loaded files."""
        return self._parts("files").select("arquivo")

    def _parts(self, *partitions: str) -> DataFrame:
        return self._table.read().filter(col("part").isin(*partitions))

    def _sorted_into_parts(self, raw_lines: DataFrame, files: DataFrame) -> DataFrame:
        is_invalid = isnotnull("fault")
        records = (
            self._parse(skew_join(raw_lines.filter(has_content()), files, "arquivo"))
            .withColumn("part", when(is_invalid, "quarantine").otherwise("accepted"))
            .withColumn("texto", when(is_invalid, col("texto")))
        )
        return records.unionByName(
            files.withColumn("part", lit("files")), allowMissingColumns=True
        )

    @abstractmethod
    def _files_in(self, raw_lines: DataFrame) -> DataFrame:
        """Return one row per `arquivo`, with any file metadata the parser needs."""

    @abstractmethod
    def _parse(self, lines: DataFrame) -> DataFrame:
        """Parse non-blank lines, joined to their `_files_in` metadata, into records with a `fault` column."""


class IngestedOrderLines(IngestedFeed):
    """Ingested order files. The first non-blank line of each file is always treated as its header."""

    origin = build_schema(arquivo=TEXT, linha=INTEGER)
    fields = TYPED_ORDER_LINE_SCHEMA

    def _files_in(self, raw_lines: DataFrame) -> DataFrame:
        return first_lines(raw_lines)

    def _parse(self, lines: DataFrame) -> DataFrame:
        return parse_order_records(lines.filter(col("linha") > col("first_line")))


class IngestedPayments(IngestedFeed):
    """Ingested payment files. `record_no` identifies each payment in a line that contains an array."""

    origin = build_schema(arquivo=TEXT, linha=INTEGER, record_no=IntegerType())
    fields = FLAT_PAYMENT_SCHEMA

    def nested(self) -> DataFrame:
        """Return the accepted payments with the fraud check restored to the struct the analyses expect."""
        fraud_cols = FRAUD_CHECK_SCHEMA.names
        return (
            self.accepted()
            .withColumn("avaliacao_fraude", struct(*fraud_cols))
            .drop(*fraud_cols)
        )

    def _files_in(self, raw_lines: DataFrame) -> DataFrame:
        return raw_lines.select("arquivo").distinct()

    def _parse(self, lines: DataFrame) -> DataFrame:
        return require_order_id(parse_payment_records(lines))


def ingested_feeds(
    spark: SparkSession, store_path: str
) -> tuple[IngestedOrderLines, IngestedPayments]:
    """Return the order and payment feeds stored under `store_path`."""
    return IngestedOrderLines(spark, f"{store_path}/pedidos"), IngestedPayments(
        spark, f"{store_path}/pagamentos"
    )


def write_tolerant_report(
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    store_path: str,
    output_path: str,
    year: int,
) -> None:
    """Write the report, quarantining records that would fail the strict job.

    The feeds are ingested under `store_path/pedidos` and `store_path/pagamentos`, where quarantined records
    can be inspected afterwards. The report covers all records accepted there so far.
    """
    orders, payments = ingested_feeds(raw_orders.sparkSession, store_path)
    orders.load(raw_orders)
    payments.load(raw_payments)
    write_report(
        declined_legitimate_report(orders.accepted(), payments.nested(), year),
        output_path,
    )
