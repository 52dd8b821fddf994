"""Reconciliation and vintage analysis of chargebacks (payments reclaimed through the payer's bank)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tillsift.functions.amounts import finite_sum, amounts_match
from tillsift.functions.times import month_number, order_time, utc_date, utc_month
from tillsift.functions.verdicts import is_approved
from tillsift.operators.hot_keys import find_hot_keys
from tillsift.operators.joins import skew_join
from tillsift.operators.ordered import cumulative_scan
from tillsift.operators.payments import order_attempts
from tillsift.sources.scratch import materialize


def chargeback_ledger(notices: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile the latest version of each chargeback against its order's approved payments.

    `charged_value` and `claimed_value` are the order's cumulative approvals and claims as of `opened_at`. The
    `verdict` is `untimed`, `no_charge`, `excess` or `matched`; `no_charge` and `excess` should be disputed.
    """
    latest = F.max(
        struct(
            "data_arquivo", "valor_estornado", "data_abertura", "id_pedido", "motivo"
        )
    ).alias("last")
    claims = materialize(
        notices.groupBy("id_chargeback")
        .agg(latest)
        .select(
            "id_chargeback",
            "last.id_pedido",
            "last.motivo",
            "last.valor_estornado",
            order_time(col("last.data_abertura")).alias("opened_at"),
        )
    )
    charged = col("charged_value")
    claimed = col("claimed_value")
    verdict = (
        when(isnull("opened_at"), "untimed")
        .when(isnull("charged_at"), "no_charge")
        .when((claimed > charged) & ~amounts_match(claimed, charged), "excess")
        .otherwise("matched")
    )
    with_balances = skew_join(
        claims,
        _compute_running_balances(claims, payments),
        ["id_pedido", "opened_at"],
        "left",
    )
    return with_balances.withColumn("verdict", verdict)


def chargeback_vintages(payments: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute the cumulative chargeback rate of paid orders by payment month, method and age in months.

    Chargebacks lag by months, so only cohorts of the same age are comparable. An order's cohort is the month
    and method of its first approval. Month 0 always has a row; later months appear only if an order had its
    first chargeback in that month.
    """
    first_approval = F.min(struct("processed_at", "forma_pagamento")).alias("first")
    paid_orders = (
        order_attempts(payments.filter(is_approved()))
        .groupBy("id_pedido")
        .agg(first_approval)
    )
    claims = (
        notices.select("id_pedido", order_time(col("data_abertura")).alias("opened_at"))
        .dropna()
        .distinct()
    )
    first_claim_at = F.min(
        when(col("opened_at") >= col("first.processed_at"), col("opened_at"))
    ).alias("hit_at")
    orders = (
        skew_join(paid_orders, claims, "id_pedido", "left")
        .groupBy("id_pedido", "first")
        .agg(first_claim_at)
    )

    month = utc_month(col("first.processed_at"))
    age = month_number(utc_date(col("hit_at"))) - month_number(month)
    counts_by_age = orders.groupBy(
        month.alias("paid_month"), "first.forma_pagamento", age.alias("age")
    ).count()
    # Each cohort now has one row per month, so the window partitions stay small.
    cohort_window = Window.partitionBy("paid_month", "forma_pagamento")
    chargebacks_at_age = when(
        col("age") == col("months_since"), col("count")
    ).otherwise(0)
    return (
        counts_by_age.withColumn("cohort_size", F.sum("count").over(cohort_window))
        .withColumn(
            "months_since",
            explode(array_distinct(array(lit(0), coalesce("age", lit(0))))),
        )
        .groupBy("paid_month", "forma_pagamento", "months_since", "cohort_size")
        .agg(F.sum(chargebacks_at_age).alias("hit_orders"))
        .withColumn(
            "hit_to_date",
            F.sum("hit_orders").over(cohort_window.orderBy("months_since")),
        )
        .withColumn("chargeback_rate", col("hit_to_date") / col("cohort_size"))
    )


def _compute_running_balances(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's running charge and claim totals at every claim time from its first charge on."""
    claim_events = claims.dropna(subset=["id_pedido", "opened_at"]).withColumn(
        "moment", col("opened_at")
    )
    approvals = order_attempts(payments.filter(is_approved())).select(
        "id_pedido", "processed_at", "valor_pagamento"
    )
    charges = skew_join(
        approvals, claim_events.select("id_pedido").distinct(), "id_pedido", "semi"
    ).distinct()
    events = materialize(
        claim_events.unionByName(
            charges.withColumn("moment", col("processed_at")), allowMissingColumns=True
        )
        .groupBy("id_pedido", "moment")
        .agg(
            F.max("opened_at").alias("opened_at"),
            F.max("processed_at").alias("processed_at"),
            finite_sum(col("valor_pagamento")).alias("charged"),
            finite_sum(col("valor_estornado")).alias("claimed"),
        )
    )
    running_totals = cumulative_scan(
        events,
        ["id_pedido"],
        ["moment"],
        find_hot_keys(events, "id_pedido", col("moment")).slices("moment"),
        totals={"charged_before": col("charged"), "claimed_before": col("claimed")},
        nearest={"previous_charge": col("processed_at")},
    )
    return running_totals.select(
        "id_pedido",
        "opened_at",
        coalesce("processed_at", "previous_charge").alias("charged_at"),
        (col("charged_before") + col("charged")).alias("charged_value"),
        (col("claimed_before") + col("claimed")).alias("claimed_value"),
    ).dropna(subset=["opened_at", "charged_at"])
