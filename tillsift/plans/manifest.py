"""The run manifest: the input files, their record counts, and how many records contributed to the report.

The report and manifest are both built from per-file aggregates of the feeds. Each aggregate row represents
`records` records from the file `arquivo`. Records that pass their own feed's filter are grouped by the columns
the report reads. The rest are only counted, in a row with a null order id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    isnotnull,
    lit,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from tillsift.functions.binding import alias_columns
from tillsift.functions.times import utc_year
from tillsift.functions.verdicts import is_legitimate_decline
from tillsift.operators.joins import skew_join
from tillsift.operators.orders import creation_time, normalize_order_lines

_DATASETS = ("pedidos", "pagamentos")


def aggregate_lines_by_file(lines: DataFrame, year: int) -> DataFrame:
    """Compute each file's `subtotal` of the year's order totals. Every timestamp is validated, as in the report."""
    normalized = normalize_order_lines(lines, "arquivo").withColumnRenamed(
        "data_pedido", "data_criacao"
    )
    in_year = utc_year(creation_time(normalized)) == year
    return _aggregate_by_file(
        normalized,
        in_year,
        ["id_pedido", "uf", "data_criacao"],
        subtotal=F.sum("valor_item"),
    )


def aggregate_payments_by_file(payments: DataFrame) -> DataFrame:
    """Count each file's legitimate declines by order and payment method."""
    return _aggregate_by_file(
        payments, is_legitimate_decline(), ["id_pedido", "forma_pagamento"]
    )


def feeds_from_aggregates(
    subtotals: DataFrame, declines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rebuild feeds that yield the same report: one line per subtotal and one payment per original decline."""
    lines = subtotals.withColumns(
        {"valor_unitario": col("subtotal"), "quantidade": lit(1)}
    )
    status = explode(array_repeat(lit(False), col("records").cast("int"))).alias(
        "status"
    )
    fraud_check = struct(lit(False).alias("fraude")).alias("avaliacao_fraude")
    return lines, declines.filter(isnotnull("id_pedido")).select(
        "id_pedido", "forma_pagamento", status, fraud_check
    )


def build_run_manifest(
    aggregates: tuple[DataFrame, DataFrame],
    files: tuple[DataFrame, DataFrame],
    report: DataFrame,
    report_count: int,
) -> DataFrame:
    """Return `(dataset, file_name, row_count, used_count)` for each input file, plus one row for the report.

    `aggregates` and `files` are (order lines, payments) pairs. `files` ensures that empty files are included. A
    record counts as used if it passes its own feed's filter and its order is in the report.
    """

    def union_feeds(feeds: tuple[DataFrame, DataFrame], *columns: str) -> DataFrame:
        lines, payments = (
            feed.select(lit(name).alias("dataset"), *columns)
            for name, feed in zip(_DATASETS, feeds)
        )
        return lines.union(payments)

    reported_ids = report.select("id_pedido", lit(True).alias("reported")).distinct()
    flagged = skew_join(
        union_feeds(aggregates, "arquivo", "id_pedido", "records"),
        reported_ids,
        "id_pedido",
        "left",
    )
    counts = flagged.groupBy("dataset", "arquivo").agg(
        F.sum("records").alias("row_count"),
        F.sum(when(col("reported"), col("records"))).alias("used_count"),
    )
    file_name = url_decode(
        replace(substring_index("arquivo", "/", -1), lit("+"), lit("%2B"))
    )
    file_stats = (
        union_feeds(files, "arquivo")
        .join(counts, ["dataset", "arquivo"], "left")
        .fillna(0)
    )
    report_stats = report.sparkSession.range(1).select(
        lit("report"), lit(None), lit(report_count), lit(None)
    )
    return file_stats.select(
        "dataset", file_name.alias("file_name"), "row_count", "used_count"
    ).union(report_stats)


def _aggregate_by_file(
    feed: DataFrame, condition: Column, group_cols: list[str], **extra_aggs: Column
) -> DataFrame:
    keys = {name: when(condition, col(name)) for name in group_cols}
    return feed.groupBy("arquivo", *alias_columns(keys)).agg(
        count("*").alias("records"), *alias_columns(extra_aggs)
    )
