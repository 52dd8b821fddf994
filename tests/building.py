"""Helpers for building test data and inspecting queries. All orders, customers and payments are synthetic."""

import gzip
import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsift.schemas import (
    DELIVERED_ORDER_LINE_SCHEMA,
    DELIVERED_PAYMENT_SCHEMA,
    ORDER_LINE_SCHEMA,
    PAYMENT_SCHEMA,
    RAW_LINE_SCHEMA,
)

HEADER = ";".join(ORDER_LINE_SCHEMA.names)
NOON = "2025-03-01T12:00:00"
DAY = date(2025, 3, 1)


def line(
    order,
    price=10.0,
    quantity=1,
    at=NOON,
    uf="SP",
    customer=1,
    product="LAMP",
    delivered=DAY,
) -> dict:
    return dict(
        zip(
            DELIVERED_ORDER_LINE_SCHEMA.names,
            (order, product, price, quantity, at, uf, customer, delivered),
        )
    )


def payment(
    order,
    status=False,
    fraud=False,
    method="PIX",
    amount=10.0,
    at=NOON,
    score=0.1,
    delivered=DAY,
) -> dict:
    """Build a payment record. Defaults to a declined, non-fraudulent payment."""
    fraud_assessment = {"fraude": fraud, "score": score}
    return dict(
        zip(
            DELIVERED_PAYMENT_SCHEMA.names,
            (order, method, amount, status, at, fraud_assessment, delivered),
        )
    )


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_order_lines_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, DELIVERED_ORDER_LINE_SCHEMA))


def make_payments_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, DELIVERED_PAYMENT_SCHEMA))


def to_raw_line_records(files: Mapping[str, Iterable[str]]) -> list[dict]:
    return [
        {"arquivo": file_name, "linha": line_number, "texto": text}
        for file_name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def make_raw_lines_df(spark: SparkSession, **files: Iterable[str]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(to_raw_line_records(files), RAW_LINE_SCHEMA)
    )


def csv_text(row: dict) -> str:
    def format_field(value: object) -> str:
        text = (
            ""
            if value is None
            else value if isinstance(value, str) else json.dumps(value)
        )
        return (
            json.dumps(text, ensure_ascii=False) if ";" in text or '"' in text else text
        )

    return ";".join(format_field(row[name]) for name in ORDER_LINE_SCHEMA.names)


def json_text(row: dict) -> str:
    return json.dumps({name: row[name] for name in PAYMENT_SCHEMA.names})


def write_file(path: Path, *lines: str) -> str:
    """Write lines to a file, using gzip compression if the path ends in `.gz`."""
    content = "".join(f"{text}\n" for text in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the query's current physical plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for i in range(leaves.size())
        if (leaf := leaves.apply(i)).nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_total_input_rows(spark: SparkSession) -> int:
    """Return the total number of rows read from files by all tasks in a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    metric_sources = context.env().metricsSystem().getSourcesByName("executor")
    return metric_sources.head().metricRegistry().counter("recordsRead").getCount()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the number of shuffle records written, including by subqueries."""

    def sum_shuffle_records(node) -> int:
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        groups = node.children(), node.subqueries()
        return node_records + sum(
            sum_shuffle_records(group.apply(i))
            for group in groups
            for i in range(group.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
