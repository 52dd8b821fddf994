"""Entry points for the report and ETL jobs. Each reads from a folder of input tables.

Jobs that write output use scratch storage and return the written data. To persist a table, use its command
or its class with your own output directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from tillsift.functions.verdicts import is_legitimate_decline
from tillsift.operators.conform import conform_to_schema
from tillsift.operators.orders import created_in
from tillsift.plans import report
from tillsift.plans.history import OrderHistory
from tillsift.plans.incremental import LatestPayments
from tillsift.plans.ingestion import (
    IngestedOrderLines,
    IngestedPayments,
    write_tolerant_report,
)
from tillsift.plans.publishing import YearlyReports
from tillsift.plans.star import SalesStarSchema
from tillsift.schemas import DEFAULT_REPORT_YEAR, REPORT_SCHEMA
from tillsift.sources.scratch import scratch_path
from tillsift.sources.sinks import read_report, write_report
from tillsift.sources.tables import read_feeds, read_table


def declined_legitimate_report(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return the sorted report of the year's orders with a declined payment that passed the fraud check."""
    return report.declined_legitimate_report(*read_feeds(spark, folder), year)


def approved_fraud_report(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return the year's orders with an approved payment that was flagged as fraud."""
    return report.approved_fraud_report(*read_feeds(spark, folder), year)


def orders_with_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order total to its payments."""
    return report.orders_with_payments(*read_feeds(spark, folder))


def filter_report_rules(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return the joined totals and payments that pass the report filters, with their status and fraud flags."""
    lines, payments = read_feeds(spark, folder)
    return report.orders_with_payments(
        lines, payments.filter(is_legitimate_decline())
    ).filter(created_in(year))


def conform_report_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform all joined totals and payments to the five-column report schema."""
    return conform_to_schema(orders_with_payments(spark, folder), REPORT_SCHEMA)


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report rows for all years, in report sort order."""
    return report.sort_report(report.report_rows(*read_feeds(spark, folder), None))


def sink_parquet(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Write the year's report as Parquet and read it back."""
    path = scratch_path(spark, "report")
    write_report(declined_legitimate_report(spark, folder, year), path)
    return read_report(spark, path)


def report_backfill_years(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Backfill the reports for all years, then rebuild only `year`."""
    feeds = read_feeds(spark, folder)
    reports = YearlyReports(spark, scratch_path(spark, "reports"))
    reports.backfill(*feeds)
    reports.rebuild(*feeds, year)
    return reports.read()


def ingest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw order files into typed and quarantine tables, and return each record's validation result."""
    ingested = IngestedOrderLines(spark, scratch_path(spark, "pedidos"))
    ingested.load(read_table(spark, folder, "pedidos_csv"))
    return ingested.read().drop("texto")


def ingest_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw payment files into flat and quarantine tables, and return each record's validation result."""
    ingested = IngestedPayments(spark, scratch_path(spark, "pagamentos"))
    ingested.load(read_table(spark, folder, "pagamentos_json"))
    return ingested.read().drop("texto")


def report_from_dirty_files(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Build the year's report from the raw files, quarantining malformed records."""
    raw_orders = read_table(spark, folder, "pedidos_csv")
    raw_payments = read_table(spark, folder, "pagamentos_json")
    output_path = scratch_path(spark, "report")
    write_tolerant_report(
        raw_orders, raw_payments, scratch_path(spark, "ingested"), output_path, year
    )
    return read_report(spark, output_path)


def compact_order_history(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Store order lines by creation month, loading deliveries through year end first, and return a summary."""
    lines = read_table(spark, folder, "pedidos")
    history = OrderHistory(spark, scratch_path(spark, "history"))
    delivered_by_year_end = col("data_arquivo") <= date(year, 12, 31)
    history.load(lines.filter(delivered_by_year_end))
    history.load(lines.filter(~delivered_by_year_end))
    return history.summary()


def latest_payment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert payments one delivery year at a time and return the latest payment for each order."""
    payments = read_table(spark, folder, "pagamentos")
    latest_payments = LatestPayments(spark, scratch_path(spark, "latest"))
    for year in sorted(payments.agg(collect_set(F.year("data_arquivo"))).first()[0]):
        latest_payments.upsert(
            payments.filter(
                col("data_arquivo").between(date(year, 1, 1), date(year, 12, 31))
            )
        )
    return latest_payments.read()


def sales_star_schema(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Load the star schema in two delivery batches, split at year end, and return the denormalized rows."""
    star = SalesStarSchema(spark, scratch_path(spark, "star"))
    for cutoff_date in (date(year, 12, 31), date.max):
        star.catch_up(
            *read_feeds(spark, folder),
            read_table(spark, folder, "estados"),
            cutoff_date
        )
    return star.read()
