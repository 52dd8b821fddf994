"""Fraud score evaluation: threshold tuning, quality metrics and drift."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    log,
    rint,
    struct,
    try_divide,
    when,
    year,
)

from tillsift.functions.spellings import normalize_payment_method
from tillsift.functions.times import utc_month
from tillsift.functions.verdicts import fraud_score, is_fraud, is_legitimate
from tillsift.operators.ordered import magnitude_bucket, cumulative_scan
from tillsift.operators.payments import timestamped_payments


def fraud_threshold_sweep(payments: DataFrame) -> DataFrame:
    """Count the fraudulent and legitimate payments that each cutoff from 0 to 100 percent would block."""
    counts = _count_fraud_verdicts(
        payments, _score_bucket(fraud_score(), 100).alias("cutoff_pct")
    )
    percents = payments.sparkSession.range(101, numPartitions=1)
    cutoffs = percents.select(col("id").cast("int").alias("cutoff_pct"))
    histogram = cutoffs.join(counts, "cutoff_pct", "left").fillna(0)

    # Unpartitioned windows are safe here because there are only 101 cutoffs.
    at_or_above = Window.orderBy(desc("cutoff_pct"))
    all_cutoffs = Window.partitionBy()
    count_exprs = {}
    for label in ("fraud", "legit"):
        count_exprs[f"{label}_blocked"] = F.sum(label).over(at_or_above)
        count_exprs[f"{label}_passed"] = (
            F.sum(label).over(all_cutoffs) - count_exprs[f"{label}_blocked"]
        )
    true_positives = col("fraud_blocked")
    return histogram.withColumns(count_exprs).select(
        "cutoff_pct",
        *count_exprs,
        try_divide(true_positives, true_positives + col("legit_blocked")).alias(
            "block_precision"
        ),
        try_divide(true_positives, true_positives + col("fraud_passed")).alias(
            "fraud_recall"
        ),
    )


def fraud_cutoff_costs(payments: DataFrame, margin_pct: int = 30) -> DataFrame:
    """Find the fraud score cutoff that would have minimized cost for each payment method.

    Missed fraud costs its full amount, and a blocked legitimate payment costs the shop's margin on it.
    `cutoff_pct` is null when blocking nothing is cheapest; ties go to the highest cutoff. Method names are
    normalized, and amounts are summed exactly, in cents.
    """
    cents = rint(col("valor_pagamento") * 100).try_cast("decimal(20, 0)")
    bucket_totals = (
        payments.filter(
            is_fraud().isNotNull() & fraud_score().between(0, 1) & (cents > 0)
        )
        .groupBy(
            normalize_payment_method(col("forma_pagamento")).alias("method"),
            _score_bucket(fraud_score(), 100).alias("step"),
        )
        .agg(
            F.sum(when(is_fraud(), cents).otherwise(0)).alias("fraud_cents"),
            F.sum(cents * when(is_fraud(), 100).otherwise(-margin_pct)).alias("gain"),
        )
    )
    # Each window partition holds at most 101 score buckets.
    cumulative_gain = F.sum("gain").over(
        Window.partitionBy("method").orderBy(desc("step"))
    )
    best_cutoff = F.max(when(col("gain") > 0, struct("gain", "step")))
    return (
        bucket_totals.withColumn("gain", cumulative_gain)
        .groupBy("method")
        .agg(
            best_cutoff["step"].alias("cutoff_pct"),
            (F.sum("fraud_cents").cast("double") / 100).alias("fraud_value"),
            coalesce(best_cutoff["gain"].cast("double") / (100 * 100), lit(0.0)).alias(
                "saved_value"
            ),
        )
    )


def fraud_score_quality(payments: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and Brier score against the fraud label for each payment method.

    AUC avoids a pairwise join by using a running count of legitimate payments below each distinct score.
    """
    scores = _count_fraud_verdicts(
        payments, col("forma_pagamento"), fraud_score().alias("score")
    )
    score = col("score")
    fraud = col("fraud")
    legit = col("legit")
    # A non-nullable slice key needs no filter, which Spark would turn into a second scan.
    slices = [coalesce(magnitude_bucket(score), lit(0))]
    ranked = cumulative_scan(
        scores, ["forma_pagamento"], ["score"], slices, totals={"legit_below": legit}
    )
    mann_whitney_u = F.sum(fraud * (col("legit_below") + legit / 2))
    squared_error = F.sum(fraud * (1 - score) ** 2 + legit * score**2)
    return ranked.groupBy("forma_pagamento").agg(
        F.sum(fraud).alias("fraud_count"),
        F.sum(legit).alias("legit_count"),
        try_divide(mann_whitney_u, F.sum(fraud).cast("double") * F.sum(legit)).alias(
            "roc_auc"
        ),
        (squared_error / F.sum(fraud + legit)).alias("brier"),
    )


def fraud_score_drift(
    payments: DataFrame, baseline_year: int, num_bins: int = 10
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of fraud scores against `baseline_year`.

    Add-one smoothing keeps the PSI defined for empty bins and an empty baseline.
    """
    scored_payments = timestamped_payments(payments.filter(fraud_score().between(0, 1)))
    bin_cols = [f"bin_{i}" for i in range(num_bins)]
    monthly_stats = (
        scored_payments.withColumn(
            "bin", least(_score_bucket(fraud_score(), num_bins), lit(num_bins - 1))
        )
        .groupBy(utc_month(col("processed_at")).alias("payment_month"))
        .agg(
            count("*").alias("payment_count"),
            avg(fraud_score()).alias("mean_score"),
            *[count_if(col("bin") == i).alias(name) for i, name in enumerate(bin_cols)],
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    in_baseline = (year("payment_month") == baseline_year).cast("int")
    all_months = Window.partitionBy()
    count_cols = [*bin_cols, "payment_count"]
    baseline = {
        f"base_{name}": F.sum(in_baseline * col(name)).over(all_months)
        for name in count_cols
    }

    def compute_psi_term(bin_col: str) -> Column:
        actual_share = (col(bin_col) + 1) / (col("payment_count") + num_bins)
        expected_share = (col(f"base_{bin_col}") + 1) / (
            col("base_payment_count") + num_bins
        )
        return (actual_share - expected_share) * log(actual_share / expected_share)

    psi = reduce(add, map(compute_psi_term, bin_cols)).alias("psi")
    return monthly_stats.withColumns(baseline).select(
        "payment_month", "payment_count", "mean_score", psi
    )


def _count_fraud_verdicts(payments: DataFrame, *group_keys: Column) -> DataFrame:
    labelled_payments = payments.filter(
        is_fraud().isNotNull() & fraud_score().between(0, 1)
    )
    return labelled_payments.groupBy(*group_keys).agg(
        count_if(is_fraud()).alias("fraud"), count_if(is_legitimate()).alias("legit")
    )


def _score_bucket(score: Column, num_buckets: int) -> Column:
    """Return the largest k such that `k / num_buckets <= score`.

    A plain floor fails on floating-point error: 0.29 * 100 gives 28.999...
    """
    nearest_bucket = rint(score * num_buckets).cast("int")
    return nearest_bucket - (score < nearest_bucket / num_buckets).cast("int")
