"""Forecast the daily number of legitimate declines."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    lit,
    try_divide,
    weekday,
    when,
)

from tillsift.functions.times import utc_date
from tillsift.functions.verdicts import is_legitimate_decline
from tillsift.operators.days import fill_missing_days
from tillsift.operators.payments import timestamped_payments

_RECENCY_POWER = 6
_WEEKDAY_PRIOR_DECLINES = 20


def daily_declines_forecast(
    payments: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Return `forecast` and `actual` legitimate declines for `horizon_days` from `start`, fitted on earlier data.

    The model is a linear trend times a weekday factor, fitted to the full, uncapped daily history. Each day
    is weighted by a power of the cumulative share of declines. Recent days therefore dominate, and years of
    zeros after one misdated payment have negligible weight. Weekday factors shrink towards 1 when there are
    few declines, and the slope is damped when history is short relative to the horizon. Payments are first
    aggregated to one row per day, so every window is bounded by the date range.
    """
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(weekday("payment_day"))
    day_index = datediff("payment_day", lit(start))
    actual = col("actual")

    def weighted_sum(value: Column | int, window: WindowSpec = global_window) -> Column:
        return F.sum(col("weight") * value).over(window)

    history = when(day_index < 0, actual)
    cumulative_share = try_divide(
        F.sum(history).over(Window.orderBy("payment_day")),
        F.sum(history).over(global_window),
    )
    expected = weighted_sum(1, weekday_window) * weighted_sum(actual) / weighted_sum(1)
    weekday_factor = (
        weighted_sum(actual, weekday_window) + _WEEKDAY_PRIOR_DECLINES
    ) / (expected + _WEEKDAY_PRIOR_DECLINES)
    level = actual / col("factor")
    offset = col("offset")
    slope = weighted_sum(level * offset) / weighted_sum(offset**2 + horizon_days**2)
    forecast = greatest(
        (weighted_sum(level) / weighted_sum(1) + slope * offset) * col("factor"),
        lit(0.0),
    )
    return (
        _daily_declines(payments, start, start + timedelta(horizon_days - 1))
        .withColumn("weight", when(day_index < 0, cumulative_share**_RECENCY_POWER))
        .withColumns(
            {
                "factor": weekday_factor,
                "offset": day_index - weighted_sum(day_index) / weighted_sum(1),
            }
        )
        .select("payment_day", "actual", forecast.alias("forecast"))
        .filter(col("payment_day") >= start)
    )


def _daily_declines(payments: DataFrame, start: date, end: date) -> DataFrame:
    """Count legitimate declines per day as `actual`, from the earlier of the first one and `start` through `end`."""
    declines = timestamped_payments(payments.filter(is_legitimate_decline())).select(
        utc_date(col("processed_at")).alias("payment_day"), lit(1).alias("actual")
    )
    horizon_bounds = payments.sparkSession.range(1, numPartitions=1).select(
        explode(lit([start, end])), lit(0)
    )
    daily_counts = (
        declines.union(horizon_bounds)
        .filter(col("payment_day") <= end)
        .groupBy("payment_day")
        .agg(F.sum("actual").alias("actual"))
    )
    return fill_missing_days(daily_counts, "payment_day", ["actual"])
