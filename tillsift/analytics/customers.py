"""Impact of false declines (declined legitimate payments) on customers and their subsequent orders.

A single marketplace account can hold any share of all orders, so these analyses avoid shuffling all of a
large customer's orders to one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillsift.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    month_number,
    seconds_between,
    utc_month,
)
from tillsift.functions.verdicts import is_legitimate_decline
from tillsift.operators.hot_keys import tie_break_salt
from tillsift.operators.joins import skew_join
from tillsift.operators.ordered import cumulative_scan
from tillsift.operators.orders import creation_time, customer_orders, find_hot_customers
from tillsift.operators.payments import order_outcomes, with_outcome

_CUSTOMER_KEY = ["id_cliente"]


def top_affected_customers(
    lines: DataFrame, payments: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the customers with the most falsely declined orders. An order counts for every customer on it."""
    orders = lines.select("id_cliente", "id_pedido").dropna().distinct()
    customers = (
        skew_join(
            orders, order_outcomes(payments).filter("declined"), "id_pedido", "left"
        )
        .groupBy("id_cliente")
        .agg(
            count("*").alias("order_count"),
            count_if("declined").alias("declined_orders"),
            count_if("lost").alias("lost_orders"),
        )
    )
    sort_cols = [desc("declined_orders"), "id_cliente"]
    top_customers = (
        customers.filter(col("declined_orders") > 0).orderBy(*sort_cols).limit(top_n)
    )
    return top_customers.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def customer_decline_streaks(
    lines: DataFrame, payments: DataFrame, min_length: int = 2
) -> DataFrame:
    """Find each customer's streaks of at least `min_length` consecutive orders with a false decline."""
    orders = with_outcome(
        customer_orders(lines), payments.filter(is_legitimate_decline())
    )
    sort_cols = ["created_at", "id_pedido"]
    hot_keys = find_hot_customers(lines)
    slices = hot_keys.slices("created_at", hot_keys.ordered_part(lines, "id_pedido"))
    # Gaps and islands: orders in one streak have the same number of preceding unaffected orders.
    runs = cumulative_scan(
        orders,
        _CUSTOMER_KEY,
        sort_cols,
        slices,
        totals={"run": (~col("declined")).cast("int")},
    )
    return (
        runs.filter("declined")
        .groupBy("id_cliente", "run")
        .agg(
            F.min(struct(*sort_cols))["id_pedido"].alias("first_order"),
            count("*").alias("streak_length"),
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
        )
        .filter(col("streak_length") >= min_length)
        .drop("run")
    )


def return_after_decline(
    lines: DataFrame, payments: DataFrame, days: int = 90
) -> DataFrame:
    """Compute the rate at which customers order again within `days`, by the order's payment outcome.

    Orders too recent to have a full observation window are excluded.
    """
    horizon_seconds = days * SECONDS_PER_DAY
    outcome = (
        when(col("lost"), "lost")
        .when(col("declined"), "recovered")
        .when(col("paid"), "smooth")
        .otherwise("other")
    )
    outcomes = ["smooth", "recovered", "lost", "other"]
    orders = customer_orders(lines)
    outcome_counts = (
        with_outcome(orders, payments)
        .groupBy("id_cliente", "created_at")
        .agg(*[count_if(outcome == name).alias(name) for name in outcomes])
    )
    slices = find_hot_customers(lines).slices("created_at")
    lead_exprs = {"next_at": col("created_at")}
    with_next_order = cumulative_scan(
        outcome_counts,
        _CUSTOMER_KEY,
        ["created_at"],
        slices,
        nearest=lead_exprs,
        ahead=True,
    )

    max_created_at = orders.agg(F.max("created_at")).scalar()
    has_repeat_order = (
        seconds_between(col("created_at"), col("next_at")) <= horizon_seconds
    )
    return (
        with_next_order.filter(
            seconds_between(col("created_at"), max_created_at) >= horizon_seconds
        )
        .unpivot([has_repeat_order.alias("followed")], outcomes, "outcome", "orders")
        .filter(col("orders") > 0)
        .groupBy("outcome")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(when(col("followed"), col("orders")).otherwise(0)).alias(
                "followed_count"
            ),
        )
        .withColumn("return_rate", col("followed_count") / col("order_count"))
    )


def customer_cohort_retention(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, split by whether the customer's first order had a false decline."""
    orders = with_outcome(
        customer_orders(lines), payments.filter(is_legitimate_decline())
    )
    monthly_activity = orders.groupBy(
        "id_cliente", utc_month(col("created_at")).alias("month")
    ).agg(
        F.min(struct("created_at", "id_pedido", "declined"))["declined"].alias(
            "declined"
        )
    )
    # Each customer now has one row per month, so the window partitions stay small.
    by_customer = Window.partitionBy("id_cliente").orderBy("month")
    cohort_activity = monthly_activity.withColumns(
        {
            "cohort_month": first("month").over(by_customer),
            "first_declined": first("declined").over(by_customer),
        }
    )
    cohort_keys = ["cohort_month", "first_declined"]
    age = (month_number(col("month")) - month_number(col("cohort_month"))).alias(
        "months_since"
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = (
        F.max("active_customers")
        .over(Window.partitionBy(*cohort_keys))
        .alias("cohort_size")
    )
    return (
        cohort_activity.groupBy(*cohort_keys, age)
        .agg(count("*").alias("active_customers"))
        .select(*cohort_keys, "months_since", cohort_size, "active_customers")
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def reorders_after_decline(
    lines: DataFrame, payments: DataFrame, hours: int = 48
) -> DataFrame:
    """Match each lost order with its customer's next order of the same products, if within `hours`.

    This is a forward as-of join. Every order emits a candidate row. A lost order also emits a probe row,
    which sorts after all candidates with the same timestamp and matches the next candidate.
    """
    probe_flags = when(col("lost"), lit([False, True])).otherwise(lit([False]))
    events = with_outcome(_orders_with_baskets(lines), payments).withColumn(
        "seeking", explode(probe_flags)
    )
    sort_cols = ["created_at", "seeking"]
    slices = find_hot_customers(lines).slices(
        "created_at", col("seeking"), tie_break_salt("id_pedido")
    )
    candidate = when(~col("seeking"), struct("created_at", "id_pedido", "paid"))
    gap_seconds = seconds_between(col("created_at"), col("reorder.created_at")).cast(
        "bigint"
    )
    return (
        cumulative_scan(
            events,
            ["id_cliente", "basket"],
            sort_cols,
            slices,
            nearest={"reorder": candidate},
            ahead=True,
        )
        .filter(col("seeking") & (gap_seconds <= hours * SECONDS_PER_HOUR))
        .select(
            "id_pedido",
            "id_cliente",
            col("reorder.id_pedido").alias("reorder_id"),
            gap_seconds.alias("seconds_later"),
            col("reorder.paid").alias("reorder_paid"),
        )
    )


def _orders_with_baskets(lines: DataFrame) -> DataFrame:
    """Return orders that have a customer, timestamp and products, with a fingerprint of the product set."""
    return (
        lines.filter(isnotnull("id_pedido"))
        .groupBy("id_pedido", "produto")
        .agg(
            F.min("id_cliente").alias("id_cliente"),
            F.min(creation_time(lines)).alias("created_at"),
        )
        .groupBy("id_pedido")
        .agg(
            F.min("id_cliente").alias("id_cliente"),
            F.min("created_at").alias("created_at"),
            _set_fingerprint(col("produto")).alias("basket"),
        )
        .dropna()
    )


def _set_fingerprint(column: Column) -> Column:
    """Fingerprint already distinct values by XORing their 192-bit hashes, without collecting the set.

    Nulls are ignored, and an empty set returns null.
    """
    hashes = [
        bit_xor(when(column.isNotNull(), xxhash64(lit(seed), column)))
        for seed in range(3)
    ]
    return when(count(column) > 0, array(*hashes))
