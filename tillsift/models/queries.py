"""Entry points that run each model on a folder of loaded tables.

Predictive models are trained on data before July of `year` and applied to the period that follows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsift.models import (
    anomalies,
    classifiers,
    effects,
    forecast,
    recommendations,
    segments,
)
from tillsift.schemas import DEFAULT_REPORT_YEAR
from tillsift.sources.scratch import scratch_path
from tillsift.sources.tables import read_feeds, read_table


def _midyear(year: int) -> date:
    return date(year, 7, 1)


def _predictions(
    spark: SparkSession,
    folder: str,
    task: str,
    year: int,
    model_path: str | None = None,
) -> DataFrame:
    lines, payments = read_feeds(spark, folder)
    labels = classifiers.LABELS[task](payments)
    scored = classifiers.train_and_score(lines, labels, _midyear(year), model_path)
    return scored.select("id_pedido", "label", "probability")


def fraud_model(
    spark: SparkSession,
    folder: str,
    year: int = DEFAULT_REPORT_YEAR,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the fraud probability of each holdout order.

    The classifier is saved to `model_path`, or to scratch storage by default.
    """
    path = model_path or scratch_path(spark, "fraud-model")
    return _predictions(spark, folder, "fraud", year, path)


def false_decline_model(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Predict the decline probability of each legitimate holdout order."""
    return _predictions(spark, folder, "false-decline", year)


def recovery_model(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Predict the probability that each holdout order with a legitimate decline is still paid."""
    return _predictions(spark, folder, "recovery", year)


def follow_up_queue(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return the holdout orders still unpaid after a legitimate decline, with their expected loss."""
    return classifiers.follow_up_queue(*read_feeds(spark, folder), _midyear(year))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(read_table(spark, folder, "pedidos"))


def daily_declines_forecast(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return forecast and actual daily legitimate declines for Q3, with the forecast fitted on earlier data."""
    start = _midyear(year)
    horizon_days = (date(year, 10, 1) - start).days
    return forecast.daily_declines_forecast(
        read_table(spark, folder, "pagamentos"), start, horizon_days
    )


def product_recommendations(
    spark: SparkSession, folder: str, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Recommend five previously unpurchased products to each customer."""
    return recommendations.product_recommendations(
        read_table(spark, folder, "pedidos"), _midyear(year)
    )


def payment_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each approved, unflagged payment for anomalies in amount, basket, state and hour."""
    return anomalies.payment_anomaly_scores(*read_feeds(spark, folder))


def decline_effect_on_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of a legitimate decline on subsequent spending, relative to matched controls."""
    return effects.decline_effect_on_spending(*read_feeds(spark, folder))
