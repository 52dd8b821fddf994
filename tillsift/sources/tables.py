"""Read and load Parquet tables, each stored as `<name>.parquet` under a common directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error

from tillsift import schemas
from tillsift.sources.feeds import Paths, delivery_day, read_order_lines, read_payments
from tillsift.sources.raw_lines import read_raw_lines

TABLE_SCHEMAS = {
    "pedidos": schemas.DELIVERED_ORDER_LINE_SCHEMA,
    "pagamentos": schemas.DELIVERED_PAYMENT_SCHEMA,
    "pedidos_csv": schemas.RAW_LINE_SCHEMA,
    "pagamentos_json": schemas.RAW_LINE_SCHEMA,
    "estados": schemas.STATE_SCHEMA,
    "chargebacks": schemas.CHARGEBACK_NOTICE_SCHEMA,
}
DELIVERED_TABLES = ("pedidos", "pagamentos", "pedidos_csv", "pagamentos_json")

_PARSED_READERS = {"pedidos": read_order_lines, "pagamentos": read_payments}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{base_dir}/{name}.parquet")
        .select(TABLE_SCHEMAS[name].names)
    )


def read_feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the order line and payment tables."""
    return read_table(spark, base_dir, "pedidos"), read_table(
        spark, base_dir, "pagamentos"
    )


def stream_table(spark: SparkSession, base_dir: str, name: str, **options) -> DataFrame:
    """Read an append-only table as a file stream with its declared schema."""
    return (
        spark.readStream.options(**options)
        .schema(TABLE_SCHEMAS[name])
        .parquet(f"{base_dir}/{name}.parquet")
    )


def load_table(spark: SparkSession, base_dir: str, name: str, paths: Paths) -> None:
    """Load all files for one or more delivery dates into a table partitioned by delivery date.

    `pedidos` and `pagamentos` are parsed strictly, while `pedidos_csv` and `pagamentos_json` keep the raw
    lines. Reloading a date overwrites its partition, so reruns are idempotent.
    """
    if TABLE_SCHEMAS[name] == schemas.RAW_LINE_SCHEMA:
        df = read_raw_lines(spark, paths).withColumn(
            "data_arquivo", delivery_day(col("arquivo"))
        )
    else:
        df = _PARSED_READERS[name](spark, paths, dated=True)
    missing_date_error = raise_error(
        f"A file of {name} has no delivery day in its path"
    ).cast("date")
    validated = df.withColumn(
        "data_arquivo", coalesce("data_arquivo", missing_date_error)
    )
    writer = validated.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        f"{base_dir}/{name}.parquet", mode="overwrite", partitionBy="data_arquivo"
    )
