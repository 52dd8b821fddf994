"""Estimate the effect of a legitimate decline on a customer's subsequent spending."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    sqrt,
    struct,
    trunc,
    unix_seconds,
    var_samp,
    when,
)

from tillsift.functions.amounts import safe_log1p
from tillsift.functions.spellings import normalize_payment_method
from tillsift.functions.times import SECONDS_PER_DAY, seconds_between, utc_date
from tillsift.functions.verdicts import is_fraud
from tillsift.operators.joins import skew_join
from tillsift.operators.orders import customer_orders
from tillsift.operators.payments import first_method, with_outcome
from tillsift.sources.scratch import materialize

_STRATUM_COLUMNS = ("method", "value_band", "quarter")
_Z_SCORE_95 = 1.96


def decline_effect_on_spending(
    lines: DataFrame, payments: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Compare subsequent spending between customers whose first order was declined and matched controls.

    The outcome is the value of a customer's paid orders within `horizon_days` after their first. Controls are
    customers whose first order was paid without a legitimate decline. Since cards and large orders are
    declined more often, the comparison is stratified by first payment method, order value and quarter.
    Outliers are not capped. A few prices that are off by orders of magnitude can skew a mean, so
    `log_effect` repeats the comparison on `ln(1 + spending)`, which is robust to them.

    Returns a row for `any_decline` and for each of its subgroups, `recovered` and `lost`. `effect` is the mean
    difference per matched customer, negative for a loss, with a 95% confidence interval; `total_effect` is
    the sum. Customers self-select into recovery, so only `any_decline` suggests a causal effect.
    """
    aggregates = {
        "method": normalize_payment_method(first_method()),
        "fraud": bool_or(is_fraud()),
    }
    orders = materialize(with_outcome(customer_orders(lines), payments, **aggregates))
    stratum_stats = (
        _first_order_cohorts(orders, horizon_days * SECONDS_PER_DAY)
        .groupBy(*_STRATUM_COLUMNS, "experience")
        .agg(
            count("*").alias("size"),
            avg("later_spend").alias("mean"),
            var_samp("later_spend").alias("variance"),
            avg(safe_log1p(col("later_spend"))).alias("log_mean"),
            avg("returned").alias("returned"),
        )
    )
    is_control = col("experience") == "smooth"
    control_stats = F.max(
        when(is_control, struct("size", "mean", "variance", "log_mean", "returned"))
    )
    treated = stratum_stats.withColumn(
        "control", control_stats.over(Window.partitionBy(*_STRATUM_COLUMNS))
    ).filter(~is_control)

    # Sample variance needs at least two controls. A treated group of one falls back to the control variance.
    matched_count = when(col("control.size") >= 2, col("size"))
    control_mean_variance = col("control.variance") / col("control.size")
    effect_variance = (
        coalesce("variance", "control.variance") / matched_count + control_mean_variance
    )

    def matched_mean(value: Column) -> Column:
        return F.sum(matched_count * value) / F.sum(matched_count)

    estimates = treated.groupBy("experience").agg(
        F.sum("size").alias("customers"),
        coalesce(F.sum(matched_count), lit(0)).alias("matched_customers"),
        matched_mean(col("returned")).alias("return_rate"),
        matched_mean(col("control.returned")).alias("expected_return_rate"),
        matched_mean(col("mean")).alias("later_spend"),
        matched_mean(col("control.mean")).alias("expected_spend"),
        matched_mean(col("mean") - col("control.mean")).alias("effect"),
        matched_mean(col("log_mean") - col("control.log_mean")).alias("log_effect"),
        (
            sqrt(F.sum(matched_count**2 * effect_variance)) / F.sum(matched_count)
        ).alias("standard_error"),
    )
    effect = col("effect")
    margin = _Z_SCORE_95 * col("standard_error")
    return estimates.withColumns(
        {
            "effect_low": effect - margin,
            "effect_high": effect + margin,
            "total_effect": effect * col("matched_customers"),
        }
    )


def _first_order_cohorts(orders: DataFrame, horizon_seconds: int) -> DataFrame:
    """Return one row per customer and first-order cohort (`experience`), with stratum columns and `later_spend`.

    Excludes customers whose first order was fraudulent or too recent to observe for the full horizon.
    """
    (max_epoch_seconds,) = orders.agg(unix_seconds(F.max("created_at"))).first()
    first_order = F.min(
        struct(
            "created_at",
            "id_pedido",
            "order_value",
            "paid",
            "declined",
            "method",
            "fraud",
        )
    )
    first_orders = (
        orders.groupBy("id_cliente")
        .agg(first_order.alias("first"))
        .filter(
            unix_seconds("first.created_at") + horizon_seconds <= lit(max_epoch_seconds)
        )
        .filter(~col("first.fraud").eqNullSafe(True))
    )

    spending = (
        skew_join(orders.filter("paid"), first_orders, "id_cliente")
        .filter(
            seconds_between(col("first.created_at"), col("created_at")).between(
                1, horizon_seconds
            )
        )
        .groupBy("id_cliente")
        .agg(F.sum("order_value").alias("later_spend"))
    )
    is_paid = col("first.paid")
    decline_cohorts = array(
        lit("any_decline"), when(is_paid, "recovered").otherwise("lost")
    )
    cohorts = when(col("first.declined"), decline_cohorts).when(
        is_paid, lit(["smooth"])
    )
    return first_orders.join(spending, "id_cliente", "left").select(
        col("first.method").alias("method"),
        floor(safe_log1p(col("first.order_value"))).alias("value_band"),
        trunc(utc_date(col("first.created_at")), "quarter").alias("quarter"),
        explode(cohorts).alias("experience"),
        isnotnull("later_spend").cast("int").alias("returned"),
        coalesce("later_spend", lit(0.0)).alias("later_spend"),
    )
