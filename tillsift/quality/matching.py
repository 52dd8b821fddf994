"""Reconciliation checks for id and amount mismatches between orders and payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, struct, when

from tillsift.functions.amounts import finite_sum, is_positive, amounts_match
from tillsift.functions.binding import evaluate_once
from tillsift.functions.spellings import normalize_order_id
from tillsift.functions.verdicts import is_approved
from tillsift.operators.joins import skew_join, anti_join_aggregate
from tillsift.operators.ordered import cumulative_scan
from tillsift.operators.orders import order_headers
from tillsift.operators.payments import find_hot_orders, order_attempts
from tillsift.sources.scratch import materialize


def orders_without_payment(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders with no payment attempt of any status."""
    return anti_join_aggregate(order_headers(lines), payments, "id_pedido")


def orphan_payments(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return order ids in the payment feed that have no matching order.

    `likely_order` is an existing order id that differs only in case, spaces or hyphens, if there is one.
    """
    payment_counts = (
        payments.filter(isnotnull("id_pedido"))
        .groupBy("id_pedido")
        .agg(
            count("*").alias("payment_count"),
            count_if(is_approved()).alias("approved_count"),
        )
    )
    normalized_id = evaluate_once(normalize_order_id(col("id_pedido")))
    orphans = materialize(
        anti_join_aggregate(payment_counts, lines, "id_pedido").withColumn(
            "plain_id", normalized_id
        )
    )
    orders = lines.select("id_pedido").dropna().withColumn("plain_id", normalized_id)
    likely_matches = (
        skew_join(orders, orphans.select("plain_id").distinct(), "plain_id", "semi")
        .groupBy("plain_id")
        .agg(F.min("id_pedido").alias("likely_order"))
    )
    return skew_join(orphans, likely_matches, "plain_id", "left").drop("plain_id")


def payment_reconciliation(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile order value with approved payments per order id, deduplicating redelivered approvals."""
    approval = when(
        is_approved(),
        struct("forma_pagamento", "valor_pagamento", "data_processamento"),
    )
    paid_totals = (
        payments.filter(isnotnull("id_pedido"))
        .select("id_pedido", approval.alias("approval"))
        .distinct()
        .groupBy("id_pedido")
        .agg(
            finite_sum(col("approval.valor_pagamento")).alias("paid_value"),
            count("approval").alias("approvals"),
        )
    )
    order_values = order_headers(lines).select("id_pedido", "order_value")
    status = (
        when(isnull("order_value"), "no_order")
        .when(col("approvals") == 0, "unpaid")
        .when(amounts_match(col("paid_value"), col("order_value")), "matched")
        .when(col("paid_value") < col("order_value"), "underpaid")
        .otherwise("overpaid")
    )
    joined = order_values.join(paid_totals, "id_pedido", "full").fillna(
        0, ["paid_value", "approvals"]
    )
    return joined.withColumn("verdict", status)


def double_charges(payments: DataFrame) -> DataFrame:
    """Return refund candidates: approvals that repeat an amount already charged to the same order.

    Redelivered rows have the same timestamp and count as a single charge.
    """
    keys = ["id_pedido", "valor_pagamento"]
    approved = payments.filter(is_approved() & is_positive(col("valor_pagamento")))
    hot_orders = find_hot_orders(approved)
    attempts = order_attempts(approved).select(
        *keys, col("processed_at").alias("charged_at")
    )
    charges = hot_orders.gather(attempts).distinct()
    lag_cols = {"previous_at": col("charged_at")}
    with_previous = cumulative_scan(
        charges, keys, ["charged_at"], hot_orders.slices("charged_at"), nearest=lag_cols
    )
    return with_previous.filter(isnotnull("previous_at"))
