"""Point-in-time customer features for each order, used by fraud rules and models."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillsift.functions.times import SECONDS_PER_DAY, add_seconds, seconds_between
from tillsift.functions.verdicts import is_declined, is_fraud
from tillsift.operators.hot_keys import HotKeys, tie_break_salt
from tillsift.operators.joins import skew_join
from tillsift.operators.ordered import cumulative_scan
from tillsift.operators.orders import customer_orders, find_hot_customers
from tillsift.operators.payments import order_attempts

_LOOKBACK_SECONDS = {"orders_24h": SECONDS_PER_DAY, "orders_30d": 30 * SECONDS_PER_DAY}
_BAD_PAYMENT_COLUMNS = ("declines", "frauds")


def order_risk_features(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """For each order, count the customer's recent orders and prior declines and frauds on other orders.

    Only events strictly before the order's creation count. Most customers use window functions; hot keys
    too large for one task use a time-sliced cumulative scan. Both are linear in a customer's order count.
    """
    events = _build_events(
        customer_orders(lines).select("id_pedido", "id_cliente", "created_at"), payments
    )
    hot_keys = find_hot_customers(lines)
    if hot_keys.overall is None:
        return _compute_window_counts(events)
    return _compute_window_counts(events.filter(~hot_keys.overall)).union(
        _compute_hot_key_counts(events.filter(hot_keys.overall), hot_keys)
    )


def _build_events(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Build one row per order, plus one per customer and second with declined or fraudulent payments.

    Payment rows have a null order ID. Order rows count the order's own payments that predate its creation,
    so they can be excluded from its features.
    """
    bad_payments = order_attempts(payments.filter(is_declined() | is_fraud())).select(
        "id_pedido",
        "processed_at",
        is_declined().alias("declined"),
        is_fraud().alias("fraud"),
    )
    processed_second = timestamp_seconds(unix_seconds("processed_at"))
    payment_key = struct(
        lit(None).cast("string").alias("id_pedido"), processed_second.alias("moment")
    )
    order_key = struct("id_pedido", col("created_at").alias("moment"))
    predates_order = col("processed_at") < col("created_at")
    event_keys = when(predates_order, array(payment_key, order_key)).otherwise(
        array(payment_key)
    )
    payment_events = skew_join(bad_payments, orders, "id_pedido").select(
        "id_cliente", inline(event_keys), "declined", "fraud"
    )
    is_order = isnotnull("id_pedido")
    return (
        payment_events.unionByName(
            orders.withColumnRenamed("created_at", "moment"), allowMissingColumns=True
        )
        .groupBy("id_cliente", "moment", "id_pedido")
        .agg(
            when(~is_order, count_if("declined")).alias("declines"),
            when(~is_order, count_if("fraud")).alias("frauds"),
            when(is_order, count_if("declined")).alias("own_declines"),
            when(is_order, count_if("fraud")).alias("own_frauds"),
        )
    )


def _compute_window_counts(events: DataFrame) -> DataFrame:
    """Compute rolling counts by subtracting expanding windows, as Spark recomputes sliding frames per row."""

    def expanding_window(offset_seconds: int = 0) -> WindowSpec:
        customer_window = Window.partitionBy("id_cliente").orderBy("second")
        return customer_window.rangeBetween(
            Window.unboundedPreceding, -offset_seconds - 1
        )

    placed_at = col("placed_at")
    rolling_counts = {
        name: count(placed_at).over(expanding_window())
        - count(placed_at).over(expanding_window(seconds))
        for name, seconds in _LOOKBACK_SECONDS.items()
    }
    running_totals = {
        name: coalesce(F.sum(name).over(expanding_window()), lit(0))
        for name in _BAD_PAYMENT_COLUMNS
    }
    timeline = events.withColumns(
        {
            "second": unix_seconds("moment"),
            "placed_at": when(isnotnull("id_pedido"), col("moment")),
        }
    )
    return _select_features(
        timeline.withColumns(
            {
                **rolling_counts,
                **running_totals,
                "previous_at": F.max(placed_at).over(expanding_window()),
            }
        )
    )


def _compute_hot_key_counts(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute rolling counts for hot keys as running totals, which can be carried across slices.

    Each order emits three deltas: +1 to both counts at creation, and -1 to each as its lookback expires
    (24 hours and 30 days). Each payment row emits one delta. Orders also emit a probe row that reads the
    totals before the deltas of the same second are applied.
    """

    def build_entry(is_delta: bool, delay_seconds: int = 0, **deltas: int) -> Column:
        return struct(
            when(lit(not is_delta), col("id_pedido")).alias("id_pedido"),
            add_seconds(col("moment"), delay_seconds).alias("moment"),
            lit(is_delta).alias("is_effect"),
            *[lit(deltas.get(name, 0)).alias(name) for name in _LOOKBACK_SECONDS],
        )

    probe = build_entry(is_delta=False)
    payment = build_entry(is_delta=True)
    increment = build_entry(is_delta=True, **dict.fromkeys(_LOOKBACK_SECONDS, 1))
    decrements = [
        build_entry(is_delta=True, delay_seconds=seconds, **{name: -1})
        for name, seconds in _LOOKBACK_SECONDS.items()
    ]
    entries = when(isnull("id_pedido"), array(payment)).otherwise(
        array(probe, increment, *decrements)
    )
    # Entries of the same type within a second are independent, so they can be salted arbitrarily.
    timeline = events.withColumn("part", tie_break_salt("id_pedido")).select(
        "id_cliente",
        "part",
        *_BAD_PAYMENT_COLUMNS,
        "own_declines",
        "own_frauds",
        inline(entries),
    )

    is_new_order = col("orders_24h") > 0
    return _select_features(
        cumulative_scan(
            timeline,
            ["id_cliente"],
            ["moment", "is_effect", "part"],
            hot_keys.slices("moment", col("is_effect"), col("part")),
            totals={
                name: col(name) for name in [*_LOOKBACK_SECONDS, *_BAD_PAYMENT_COLUMNS]
            },
            nearest={"previous_at": when(is_new_order, col("moment"))},
        )
    )


def _select_features(event_counts: DataFrame) -> DataFrame:
    return event_counts.filter(isnotnull("id_pedido")).select(
        "id_pedido",
        "id_cliente",
        col("moment").alias("created_at"),
        *_LOOKBACK_SECONDS,
        seconds_between(col("previous_at"), col("moment"))
        .cast("bigint")
        .alias("seconds_since_last"),
        (col("declines") - col("own_declines")).alias("prior_declines"),
        (col("frauds") - col("own_frauds")).alias("prior_frauds"),
    )
