"""The report's order and payment transformations, each as a query over a folder of loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.functions.verdicts import is_declined, is_fraud, is_legitimate
from tillsift.operators import orders, payments
from tillsift.schemas import DEFAULT_REPORT_YEAR
from tillsift.sources.tables import read_table


def normalize_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's order id, state, parsed creation time and amount."""
    return orders.normalize_order_lines(read_table(spark, folder, "pedidos"))


def parse_order_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's creation time as a UTC timestamp."""
    return normalize_order_lines(spark, folder).select("id_pedido", "data_pedido")


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's unit price times its quantity."""
    return normalize_order_lines(spark, folder).select("id_pedido", "valor_item")


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total per order id, state and creation time."""
    return orders.order_totals(read_table(spark, folder, "pedidos"))


def extract_order_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar year of each order total."""
    return order_totals(spark, folder).select("id_pedido", "order_year")


def filter_order_year(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return the totals of orders created in `year`."""
    return order_totals(spark, folder).filter(orders.created_in(year))


def normalize_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment's order id, method, status and fraud flag."""
    return payments.normalize_payments(read_table(spark, folder, "pagamentos"))


def extract_fraud_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment's nested fraud flag; null if there was no fraud check."""
    return read_table(spark, folder, "pagamentos").select(
        "id_pedido", is_fraud().alias("fraude")
    )


def filter_declined(spark: SparkSession, folder: str) -> DataFrame:
    """Return the declined payments."""
    return payments.normalize_payments(
        read_table(spark, folder, "pagamentos"), where=is_declined()
    )


def filter_legitimate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payments that passed the fraud check."""
    return payments.normalize_payments(
        read_table(spark, folder, "pagamentos"), where=is_legitimate()
    )
