"""Decline rates of legitimate payments by month, day and amount."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    greatest,
    isnotnull,
    lit,
    min_by,
    try_divide,
    unix_date,
    when,
)

from tillsift.functions.amounts import is_positive
from tillsift.functions.spellings import normalize_payment_method
from tillsift.functions.times import utc_date, utc_month
from tillsift.functions.verdicts import (
    is_approved,
    is_declined,
    is_fraud,
    is_legitimate,
)
from tillsift.operators.payments import processing_time, timestamped_payments
from tillsift.schemas import PAYMENT_METHODS

# Lower bounds of the payment amount bands, in BRL.
AMOUNT_BANDS = (0, 50, 100, 250, 500, 1_000, 2_500, 5_000, 10_000)


def payment_outcome_matrix(payments: DataFrame) -> DataFrame:
    """Compute the approval vs. fraud confusion matrix and the false decline rate per month and method."""
    outcome_counts = payments.groupBy(
        utc_month(processing_time()).alias("payment_month"), "forma_pagamento"
    ).agg(
        count_if(is_approved() & is_legitimate()).alias("approved_legit"),
        count_if(is_approved() & is_fraud()).alias("approved_fraud"),
        count_if(is_declined() & is_legitimate()).alias("declined_legit"),
        count_if(is_declined() & is_fraud()).alias("declined_fraud"),
        count_if(is_approved().isNull() | is_fraud().isNull()).alias("undecided"),
    )
    legit_count = col("declined_legit") + col("approved_legit")
    return outcome_counts.withColumn(
        "false_decline_rate", try_divide("declined_legit", legit_count)
    )


def decline_spike_days(
    payments: DataFrame,
    baseline_days: int = 28,
    spike_factor: float = 2.0,
    min_declines: int = 5,
) -> DataFrame:
    """Compute each method's daily decline rate for legitimate payments, flagging likely outages as `spike`.

    A spike has at least `min_declines` declines and a rate above `spike_factor` times the rate of the
    preceding `baseline_days` calendar days.
    """
    legit_payments = payments.filter(
        is_legitimate() & isnotnull("status") & isnotnull("forma_pagamento")
    )
    daily_counts = (
        timestamped_payments(legit_payments)
        .groupBy("forma_pagamento", utc_date(col("processed_at")).alias("payment_day"))
        .agg(
            count("*").alias("payment_count"), count_if(is_declined()).alias("declines")
        )
    )
    by_day = Window.partitionBy("forma_pagamento").orderBy(unix_date("payment_day"))
    baseline_window = by_day.rangeBetween(-baseline_days, -1)
    rates = daily_counts.withColumns(
        {
            "decline_rate": col("declines") / col("payment_count"),
            "baseline_rate": F.sum("declines").over(baseline_window)
            / F.sum("payment_count").over(baseline_window),
        }
    )
    is_spike = (col("declines") >= min_declines) & (
        col("decline_rate") > col("baseline_rate") * spike_factor
    )
    return rates.withColumn("spike", is_spike.eqNullSafe(True))


def decline_incidents(payments: DataFrame) -> DataFrame:
    """Group each method's consecutive spike days into incidents to report to the gateway.

    `excess_declines` is measured against the first day's baseline rate, which the incident has not yet
    inflated.
    """
    # Gaps and islands: the date minus the row number is constant across a method's consecutive spike days.
    row_number = F.row_number().over(
        Window.partitionBy("forma_pagamento").orderBy("payment_day")
    )
    return (
        decline_spike_days(payments)
        .filter("spike")
        .withColumn("incident", date_sub("payment_day", row_number))
        .groupBy("forma_pagamento", "incident")
        .agg(
            F.min("payment_day").alias("first_day"),
            F.max("payment_day").alias("last_day"),
            F.sum("payment_count").alias("payment_count"),
            F.sum("declines").alias("declines"),
            min_by("baseline_rate", "payment_day").alias("baseline_rate"),
        )
        .withColumn(
            "excess_declines",
            col("declines") - col("payment_count") * col("baseline_rate"),
        )
        .drop("incident")
    )


def decline_rate_by_amount(payments: DataFrame) -> DataFrame:
    """Compute the false decline rate by method and amount band, to guide method selection at checkout.

    Method names are normalized. `avoidable_declines` is how many fewer declines there would be at the
    lowest rate of any method in `PAYMENT_METHODS` for the same band.
    """
    amount = col("valor_pagamento")
    band = greatest(
        *[when(amount >= lower_bound, lower_bound) for lower_bound in AMOUNT_BANDS]
    )
    rate = col("decline_rate")
    method = col("method")
    best_rate = F.min(when(method.isin(*PAYMENT_METHODS), rate)).over(
        Window.partitionBy("amount_from")
    )
    return (
        payments.filter(is_legitimate() & isnotnull("status") & is_positive(amount))
        .groupBy(
            band.alias("amount_from"),
            normalize_payment_method(col("forma_pagamento")).alias("method"),
        )
        .agg(
            count("*").alias("payment_count"), count_if(is_declined()).alias("declines")
        )
        .withColumn("decline_rate", col("declines") / col("payment_count"))
        .withColumn(
            "avoidable_declines",
            col("payment_count") * greatest(rate - best_rate, lit(0.0)),
        )
    )
