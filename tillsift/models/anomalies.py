"""Anomaly scores for approved payments, used to surface fraud that the fraud check missed."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from tillsift.functions.amounts import finite_or_null, safe_log1p
from tillsift.functions.spellings import normalize_state_code
from tillsift.functions.times import utc_hour
from tillsift.functions.verdicts import is_approved, is_fraud
from tillsift.operators.joins import skew_join
from tillsift.operators.orders import order_headers
from tillsift.operators.payments import processing_time
from tillsift.sources.scratch import materialize

_SIZE_FEATURES = ("value", "top_price")
_DAY_PARTS = 8
# Smooth each customer's baseline with this many average orders, so a new account cannot set its own baseline.
_PRIOR_ORDERS = 10
# Typical log-scale change in an amount due to discounts and interest. Also the floor for standard deviations.
_ORDINARY_GAP = 0.25


def payment_anomaly_scores(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Score every approved payment that is not flagged as fraud; higher is more anomalous.

    The score has five components: `amount` and `basket` (highest unit price), when above the customer's
    baseline; `coverage`, when the amount deviates from the order value; and `state` and `hour`, when rare
    for the customer. Baselines come from the customer's other orders, smoothed towards the population
    average. `anomaly_score` is the sum of the components, and `main_reason` names the largest. A payment
    with no matching order is scored on its amount alone.
    """
    orders = materialize(_order_features(lines))
    population_stats = _population_stats(orders)
    unflagged = payments.filter(is_approved() & ~is_fraud().eqNullSafe(True)).select(
        "id_pedido",
        "forma_pagamento",
        "valor_pagamento",
        processing_time().alias("processed_at"),
    )
    enriched = skew_join(
        unflagged,
        _with_customer_baselines(orders, population_stats),
        "id_pedido",
        "left",
    )

    def positive_z_score(value: Column, feature: str) -> Column:
        baseline = coalesce(
            f"usual_{feature}", lit(population_stats[f"mean_{feature}"])
        )
        return greatest(
            (value - baseline) / population_stats[f"spread_{feature}"], lit(0.0)
        )

    log_amount = safe_log1p(col("valor_pagamento"))
    components = {
        "amount": log1p(positive_z_score(log_amount, "value") ** 2),
        "basket": log1p(positive_z_score(col("top_price"), "top_price") ** 2),
        "coverage": log1p(((log_amount - col("value")) / _ORDINARY_GAP) ** 2),
        "state": log(1 / col("state_share")),
        "hour": log(1 / col("hour_share")),
    }
    score_columns = {reason: f"{reason}_surprise" for reason in components}
    reasons = [
        struct(col(name).alias("size"), lit(reason).alias("why"))
        for reason, name in score_columns.items()
    ]
    scored = enriched.select(
        "id_pedido",
        "id_cliente",
        "forma_pagamento",
        "valor_pagamento",
        "processed_at",
        *[
            coalesce(score, lit(0.0)).alias(score_columns[reason])
            for reason, score in components.items()
        ],
    )
    total_score = sum(map(col, score_columns.values()))
    return scored.withColumns(
        {"anomaly_score": total_score, "main_reason": greatest(*reasons)["why"]}
    )


def _order_features(lines: DataFrame) -> DataFrame:
    """Compute each order's log value, log maximum unit price, hashed state code and time-of-day bucket."""
    orders = order_headers(
        lines,
        state=F.min(F.hash(normalize_state_code(col("uf")))),
        top_price=F.max(finite_or_null(col("valor_unitario"))),
    )
    return orders.select(
        "id_pedido",
        "id_cliente",
        "state",
        safe_log1p(col("order_value")).alias("value"),
        safe_log1p(col("top_price")).alias("top_price"),
        (utc_hour(col("created_at")) * _DAY_PARTS / 24).cast("int").alias("day_part"),
    )


def _population_stats(orders: DataFrame) -> Row:
    """Return the order count, each size feature's mean and stddev, and each time-of-day bucket's share."""
    shares = [avg((col("day_part") == part).cast("int")) for part in range(_DAY_PARTS)]
    return orders.agg(
        count("*").alias("orders"),
        *[avg(feature).alias(f"mean_{feature}") for feature in _SIZE_FEATURES],
        *[
            greatest(stddev_pop(feature), lit(_ORDINARY_GAP)).alias(f"spread_{feature}")
            for feature in _SIZE_FEATURES
        ],
        array(*shares).alias("part_shares"),
    ).first()


def _customer_profiles(orders: DataFrame) -> DataFrame:
    """Count orders per customer and state, and add totals over all of the customer's orders.

    Each window partition has one row per state code, regardless of the customer's order count.
    """
    aggregates = {
        "orders": count("*"),
        **{f"sum_{feature}": F.sum(feature) for feature in _SIZE_FEATURES},
        **{
            f"in_part_{part}": count_if(col("day_part") == part)
            for part in range(_DAY_PARTS)
        },
    }
    return (
        orders.groupBy("id_cliente", "state")
        .agg(
            count("*").alias("in_state"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .withColumns(
            {
                name: F.sum(name).over(Window.partitionBy("id_cliente"))
                for name in aggregates
            }
        )
    )


def _with_customer_baselines(orders: DataFrame, population_stats: Row) -> DataFrame:
    """Add smoothed leave-one-out customer baselines to each order."""

    def smooth(leave_one_out_sum: Column, prior: Column) -> Column:
        other_order_count = col("orders") - 1
        return coalesce(
            (leave_one_out_sum + _PRIOR_ORDERS * prior)
            / (other_order_count + _PRIOR_ORDERS),
            prior,
        )

    def compute_baseline(feature: str) -> Column:
        leave_one_out_sum = col(f"sum_{feature}") - col(feature)
        return smooth(
            leave_one_out_sum, lit(population_stats[f"mean_{feature}"])
        ).alias(f"usual_{feature}")

    state_shares = orders.groupBy("state").agg(
        (count("*") / population_stats["orders"]).alias("overall_share")
    )
    # Safe to broadcast: there are at most 676 two-letter state codes.
    with_state_shares = orders.join(broadcast(state_shares), "state")
    with_profiles = skew_join(
        with_state_shares, _customer_profiles(orders), ["id_cliente", "state"], "left"
    )
    day_part_count = get(
        array(*[f"in_part_{part}" for part in range(_DAY_PARTS)]), "day_part"
    )
    return with_profiles.select(
        *orders.columns,
        *map(compute_baseline, _SIZE_FEATURES),
        smooth(col("in_state") - 1, col("overall_share")).alias("state_share"),
        smooth(
            day_part_count - 1, get(lit(population_stats["part_shares"]), "day_part")
        ).alias("hour_share"),
    )
