"""Flatten payment attempts and aggregate them into one outcome per order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tillsift.functions.binding import alias_columns, evaluate_once
from tillsift.functions.times import payment_time
from tillsift.functions.verdicts import (
    any_true,
    fraud_score,
    is_approved,
    is_fraud,
    is_legitimate_decline,
)
from tillsift.operators.conform import cast_strict, require_columns
from tillsift.operators.hot_keys import HotKeys, find_hot_keys
from tillsift.operators.joins import skew_join
from tillsift.schemas import FLAT_PAYMENT_SCHEMA, TEXT


def processing_time() -> Column:
    """Parse the payment's processing timestamp; null if missing or invalid."""
    return payment_time(col("data_processamento"))


def timestamped_payments(payments: DataFrame) -> DataFrame:
    """Add `processed_at` and drop payments without a valid timestamp."""
    return payments.withColumn("processed_at", evaluate_once(processing_time())).filter(
        isnotnull("processed_at")
    )


def order_attempts(payments: DataFrame) -> DataFrame:
    """Return payments with an order id and a valid timestamp, so they can be sorted within each order."""
    return timestamped_payments(payments.filter(isnotnull("id_pedido")))


def find_hot_orders(payments: DataFrame) -> HotKeys:
    """Find orders with too many payments to sort in a single task."""
    return find_hot_keys(payments, "id_pedido", processing_time())


def flatten_payments(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the fraud check into `fraude` and `score`, then select the feed's fields and `extra_cols`."""
    flattened = payments.withColumns({"fraude": is_fraud(), "score": fraud_score()})
    return flattened.select(*FLAT_PAYMENT_SCHEMA.names, *extra_cols)


def normalize_payments(
    payments: DataFrame, *extra_cols: Column | str, where: Column | None = None
) -> DataFrame:
    """Return `(id_pedido, forma_pagamento, status_pagamento, fraude)` and `extra_cols` for each payment.

    `where` is an optional filter on the source columns.
    """
    required_cols = ["id_pedido", "forma_pagamento", "status", "avaliacao_fraude"]
    order_id, method, *_ = require_columns(payments, required_cols, "payments")
    filtered = payments if where is None else payments.filter(where)
    return filtered.select(
        cast_strict(order_id, TEXT).alias("id_pedido"),
        cast_strict(method, TEXT).alias("forma_pagamento"),
        is_approved().alias("status_pagamento"),
        is_fraud().alias("fraude"),
        *extra_cols,
    )


def order_outcomes(payments: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate payments into one row per non-null order id, including any `extra_aggs`.

    `paid` means an approval, `declined` a legitimate decline, and `lost` such a decline with no approval.
    """
    paid = any_true(is_approved())
    declined = any_true(is_legitimate_decline())
    return (
        payments.filter(isnotnull("id_pedido"))
        .groupBy("id_pedido")
        .agg(
            paid.alias("paid"),
            declined.alias("declined"),
            (declined & ~paid).alias("lost"),
            *alias_columns(extra_aggs),
        )
    )


def first_payment(among: Column | None = None) -> Column:
    """Aggregate to the method and amount of the earliest payment matching `among`. Null timestamps sort last."""
    sort_key = coalesce(unix_micros(processing_time()), lit(2**63 - 1))
    attempt = struct(sort_key, "forma_pagamento", "valor_pagamento")
    return F.min(attempt if among is None else when(among, attempt))


def first_method() -> Column:
    """Aggregate to the earliest payment's method, which is the one chosen at checkout."""
    return first_payment()["forma_pagamento"]


def filter_by_payment(
    df: DataFrame, payments: DataFrame, condition: Column
) -> DataFrame:
    """Keep rows whose order has a payment matching `condition`. Multiple matches do not duplicate rows."""
    return skew_join(
        df,
        payments.filter(condition).select("id_pedido").distinct(),
        "id_pedido",
        "semi",
    )


def with_outcome(
    orders: DataFrame, payments: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Join `order_outcomes` to a table with one row per order. Without payments, all three flags are false."""
    joined = orders.join(order_outcomes(payments, **extra_aggs), "id_pedido", "left")
    return joined.fillna(False, ["paid", "declined", "lost"])
