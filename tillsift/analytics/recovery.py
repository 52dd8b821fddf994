"""Recovery metrics: how quickly orders are paid after a legitimate payment is declined."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    isnotnull,
    lit,
    product,
    struct,
    when,
)

from tillsift.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    as_utc,
    seconds_between,
    utc_date,
)
from tillsift.functions.verdicts import is_approved, is_legitimate_decline
from tillsift.operators.days import fill_missing_days
from tillsift.operators.ordered import cumulative_scan
from tillsift.operators.payments import find_hot_orders, order_attempts
from tillsift.operators.ranking import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)


def decline_recovery_by_method(payments: DataFrame) -> DataFrame:
    """Compute recovery counts and median wait by the method of each order's first legitimate decline."""
    first_declines = _get_first_declines(payments)
    wait_times = first_declines.withColumn(
        "wait", seconds_between(col("declined_at"), col("paid_at"))
    )
    median_ranks = {"lower": percentile_rank(50), "upper": upper_middle_rank}
    count_conditions = {
        "order_count": lit(True),
        "recovered": isnotnull("wait"),
        "recovered_1h": col("wait") <= SECONDS_PER_HOUR,
        "recovered_24h": col("wait") <= SECONDS_PER_DAY,
    }
    method_stats = values_at_ranks(
        wait_times, ["forma_pagamento"], "wait", median_ranks, count_conditions
    )
    median = (col("lower") + col("upper")) / 2
    return method_stats.select(
        "forma_pagamento", *count_conditions, median.alias("median_wait")
    )


def recovery_curve(payments: DataFrame) -> DataFrame:
    """Estimate the cumulative share of orders paid per declined method and hour, to help time reminders.

    Uses the Kaplan-Meier estimator, with a row for each hour in which an order was paid. Unpaid orders are
    right-censored at the end of the last delivery day, so recent declines do not bias the curve downward.
    """
    observation_end = payments.agg(as_utc(date_add(F.max("data_arquivo"), 1))).scalar()
    observed_seconds = seconds_between(
        col("declined_at"), coalesce("paid_at", observation_end)
    )
    hourly_counts = (
        _get_first_declines(payments)
        .withColumn("hours", ceil(observed_seconds / SECONDS_PER_HOUR))
        .groupBy("forma_pagamento", "hours")
        .agg(count("*").alias("leaving"), count("paid_at").alias("recovered"))
    )
    # The data is aggregated to one row per method and hour, so the time range bounds the window size.
    method_window = Window.partitionBy("forma_pagamento")
    survival = product(1 - col("recovered") / col("at_risk")).over(
        method_window.orderBy("hours")
    )
    return (
        hourly_counts.withColumn(
            "at_risk", F.sum("leaving").over(method_window.orderBy(desc("hours")))
        )
        .filter(col("recovered") > 0)
        .withColumn("recovered_share", 1 - survival)
        .select("forma_pagamento", "hours", "at_risk", "recovered", "recovered_share")
    )


def open_declines_by_day(payments: DataFrame) -> DataFrame:
    """Compute the daily backlog of orders awaiting approval after their first legitimate decline."""
    first_declines = _get_first_declines(payments, at_once=True)
    events = first_declines.unpivot(
        [], ["declined_at", "paid_at"], "change", "moment"
    ).filter(isnotnull("moment"))
    daily_counts = events.groupBy(utc_date(col("moment")).alias("calendar_day")).agg(
        count_if(col("change") == "declined_at").alias("opened"),
        count_if(col("change") == "paid_at").alias("closed"),
    )
    # The data is aggregated to one row per day, so the date range bounds this unpartitioned window.
    backlog = F.sum(col("opened") - col("closed")).over(Window.orderBy("calendar_day"))
    return fill_missing_days(
        daily_counts, "calendar_day", ["opened", "closed"]
    ).withColumn("open_at_end", backlog)


def _get_first_declines(payments: DataFrame, *, at_once: bool = False) -> DataFrame:
    """Return each order's first legitimate decline, with the next approval time as `paid_at`.

    If `at_once` is true, an approval with the same timestamp as the decline also counts.
    """
    hot_keys = find_hot_orders(payments)
    processed_at = col("processed_at")
    attempts = order_attempts(payments.filter(is_legitimate_decline() | is_approved()))
    events = (
        hot_keys.gather(attempts)
        .groupBy("id_pedido", "processed_at")
        .agg(
            F.min(when(~is_approved(), struct("forma_pagamento"))).alias("decline"),
            F.max(when(is_approved(), processed_at)).alias("approval"),
        )
    )
    lookahead = {"next_approval": col("approval")}
    scanned = cumulative_scan(
        events,
        ["id_pedido"],
        ["processed_at"],
        hot_keys.slices("processed_at"),
        nearest=lookahead,
        ahead=True,
    )
    paid_at = coalesce("approval", "next_approval") if at_once else col("next_approval")
    decline = struct(
        processed_at.alias("declined_at"),
        "decline.forma_pagamento",
        paid_at.alias("paid_at"),
    )
    first_declines = (
        scanned.filter(isnotnull("decline"))
        .groupBy("id_pedido")
        .agg(F.min(decline).alias("first"))
    )
    return first_declines.select("id_pedido", "first.*")
