"""Normalize order lines and aggregate them into totals and order headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull

from tillsift.functions.amounts import finite_sum, line_amount
from tillsift.functions.binding import alias_columns, evaluate_once, evaluate_together
from tillsift.functions.times import order_time, utc_year
from tillsift.operators.conform import cast_strict, require_columns
from tillsift.operators.hot_keys import HotKeys, find_hot_keys
from tillsift.schemas import INSTANT, TEXT

TOTAL_KEY = ("id_pedido", "uf", "data_pedido")
ORDER_TOTAL_INPUT_COLUMNS = (
    "id_pedido",
    "uf",
    "data_criacao",
    "valor_unitario",
    "quantidade",
)


def creation_time(lines: DataFrame) -> Column:
    """Return `data_criacao` as a timestamp, whether raw or already typed. Invalid strings become null."""
    (field,) = require_columns(lines, ["data_criacao"], "order lines")
    return (
        order_time(col(field.name))
        if field.dataType == TEXT
        else cast_strict(field, INSTANT)
    )


def timestamped_lines(lines: DataFrame) -> DataFrame:
    """Add `created_at` and drop lines without a valid creation time."""
    return lines.withColumn("created_at", evaluate_once(creation_time(lines))).filter(
        isnotnull("created_at")
    )


def normalize_order_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `(id_pedido, uf, data_pedido, valor_item)` and `extra_cols` for each line.

    This is the strict parsing used by the report, so a malformed creation time fails the job.
    """
    order_id, state, created, *_ = require_columns(
        lines, [*ORDER_TOTAL_INPUT_COLUMNS, *extra_cols], "order lines"
    )
    return lines.select(
        cast_strict(order_id, TEXT).alias("id_pedido"),
        cast_strict(state, TEXT).alias("uf"),
        cast_strict(created, INSTANT).alias("data_pedido"),
        line_amount().alias("valor_item"),
        *extra_cols,
    )


def order_totals(lines: DataFrame, *extra_cols: str, **extra_aggs: Column) -> DataFrame:
    """Compute the total, year and line count per order id, state and creation time.

    An order whose lines differ in state or time yields multiple totals. Null amounts are skipped, an
    all-null total is null, and NaN propagates. Every line's timestamp is validated, even if a later filter
    or join drops the line. `extra_aggs` are additional aggregates over `valor_item` and `extra_cols`.
    """
    return (
        normalize_order_lines(lines, *extra_cols)
        .select(
            evaluate_together("id_pedido", "data_pedido"),
            "uf",
            "valor_item",
            *extra_cols,
        )
        .groupBy(*TOTAL_KEY)
        .agg(
            utc_year(col("data_pedido")).alias("order_year"),
            F.sum("valor_item").alias("valor_total_pedido"),
            count("*").alias("line_count"),
            *alias_columns(extra_aggs),
        )
    )


def created_in(year: int, timestamp_col: str = "data_pedido") -> Column:
    """Return a predicate for orders created in the given UTC year."""
    return utc_year(col(timestamp_col)) == year


def order_headers(lines: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate lines into one row per non-null order id, including any `extra_aggs`.

    If lines conflict, `id_cliente` is the minimum customer id and `created_at` the earliest valid timestamp.
    `order_value` is the sum of the finite amounts.
    """
    return (
        lines.filter(isnotnull("id_pedido"))
        .groupBy("id_pedido")
        .agg(
            F.min("id_cliente").alias("id_cliente"),
            F.min(creation_time(lines)).alias("created_at"),
            count("*").alias("line_count"),
            finite_sum(line_amount()).alias("order_value"),
            *alias_columns(extra_aggs),
        )
    )


def customer_orders(lines: DataFrame) -> DataFrame:
    """Return the order headers that have both a customer and a creation time."""
    return order_headers(lines).filter(
        isnotnull("id_cliente") & isnotnull("created_at")
    )


def find_hot_customers(lines: DataFrame) -> HotKeys:
    """Find customers with too many lines to sort in a single task."""
    return find_hot_keys(lines, "id_cliente", creation_time(lines))


def with_region(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add `regiao`, null unless `uf` exactly matches a state code. The 27-row state lookup is broadcast."""
    return df.join(broadcast(states.select("uf", "regiao")), "uf", "left")
