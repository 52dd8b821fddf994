"""Entry points for the data quality checks. Each reads from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.quality import (
    cleaning,
    files,
    matching,
    orders,
    products,
    profiles,
    report_audit,
)
from tillsift.schemas import DEFAULT_REPORT_YEAR
from tillsift.sources.tables import read_feeds, read_table


def order_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each raw order file's header as `ok`, `reordered`, `different` or `missing`."""
    return files.order_header_audit(read_table(spark, folder, "pedidos_csv"))


def payment_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON keys and value types observed in the raw payment files."""
    return files.payment_key_drift(read_table(spark, folder, "pagamentos_json"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null counts, distinct counts, ranges and lengths for every column of both feeds."""
    return profiles.column_profile(*read_feeds(spark, folder))


def input_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of the feeds' unenforced data contract rules per delivery month."""
    return profiles.input_rule_violations(
        *read_feeds(spark, folder), read_table(spark, folder, "estados")
    )


def delivery_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily row counts and delivery lag, including days with no delivery."""
    return profiles.delivery_calendar(*read_feeds(spark, folder))


def repeated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicated order lines that inflate totals."""
    return orders.repeated_order_lines(read_table(spark, folder, "pedidos"))


def split_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose lines differ in state, creation time or customer."""
    return orders.split_orders(read_table(spark, folder, "pedidos"))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines priced above four times or below a quarter of their product's median."""
    return orders.price_outliers(read_table(spark, folder, "pedidos"))


def orders_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with no payment attempt."""
    return matching.orders_without_payment(*read_feeds(spark, folder))


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return order ids in the payment feed that have no matching order, with the likely match if any."""
    return matching.orphan_payments(*read_feeds(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order's value with its approved payments."""
    return matching.payment_reconciliation(*read_feeds(spark, folder))


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Return repeat charges of the same amount to the same order."""
    return matching.double_charges(read_table(spark, folder, "pagamentos"))


def report_exclusion_reasons(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Count the payments excluded from the year's report, by reason."""
    return report_audit.report_exclusion_reasons(*read_feeds(spark, folder), year)


def report_restatement_diff(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return the changes to the year's report caused by data delivered after the year-end close."""
    return report_audit.report_restatement_diff(*read_feeds(spark, folder), year)


def report_settling_curve(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Measure how many days the year's report rows take to become final."""
    return report_audit.report_settling_curve(*read_feeds(spark, folder), year)


def cleaned_report(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Build the year's report after normalizing and deduplicating both feeds."""
    return cleaning.cleaned_report(*read_feeds(spark, folder), year)


def report_audit_sample(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return a reproducible audit sample of 20 reported orders per state."""
    return report_audit.report_audit_sample(*read_feeds(spark, folder), year)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Map each product name variant to its canonical catalog name."""
    return products.product_catalog(read_table(spark, folder, "pedidos"))
