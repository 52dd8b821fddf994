"""Predict order outcomes: fraud, a legitimate decline, or recovery from a legitimate decline.

The three tasks use different labels and share one feature set. To prevent data leakage, the only history used
is the time of the customer's first order. The only payment features are the first payment's method or, for
recovery, the first legitimate decline's method and amount.
"""

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tillsift.functions.amounts import finite_or_null, is_positive, safe_log1p
from tillsift.functions.spellings import normalize_payment_method
from tillsift.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    utc_date,
    utc_hour,
)
from tillsift.functions.verdicts import (
    is_declined,
    is_fraud,
    is_legitimate,
    is_legitimate_decline,
)
from tillsift.operators.joins import skew_join
from tillsift.operators.orders import creation_time, order_headers
from tillsift.operators.payments import (
    first_method,
    first_payment,
    order_outcomes,
    with_outcome,
)
from tillsift.schemas import PAYMENT_METHODS
from tillsift.sources.scratch import materialize

_HOUR_BANDS = (0, 2, 4, 6, 8, 12, 18, 23)
_PRIOR_WEIGHT = 0.01


def checkout_features(lines: DataFrame) -> DataFrame:
    """Return one row per timestamped order, with basket metrics and the customer's first order time."""
    orders = order_headers(
        lines,
        top_price=F.max(finite_or_null(col("valor_unitario"))),
        units=F.sum(col("quantidade").cast("double")),
    )
    first_order_times = (
        lines.dropna(subset=["id_pedido", "id_cliente"])
        .groupBy("id_cliente")
        .agg(F.min(creation_time(lines)).alias("customer_since"))
    )
    enriched = skew_join(
        orders.filter(isnotnull("created_at")), first_order_times, "id_cliente", "left"
    )
    # If the customer id appears only on this order's lines with no timestamp, a later order's time could leak in.
    return enriched.withColumn("customer_since", least("customer_since", "created_at"))


def fraud_labels(payments: DataFrame) -> DataFrame:
    """Return `(id_pedido, method, label)` for fraud-checked orders; `label` is true if any check found fraud."""
    return _labelled_at_checkout(payments, bool_or(is_fraud()))


def false_decline_labels(payments: DataFrame) -> DataFrame:
    """Return `(id_pedido, method, label)` for orders with a legitimate payment that was approved or declined.

    `label` is true if any such payment was declined.
    """
    return _labelled_at_checkout(
        payments, bool_or(when(is_legitimate(), is_declined()))
    )


def recovery_labels(payments: DataFrame) -> DataFrame:
    """Return `(id_pedido, method, amount, label)` for each order's first legitimate decline.

    `label` is true if the order was paid.
    """
    outcomes = order_outcomes(
        payments, decline=first_payment(among=is_legitimate_decline())
    )
    return outcomes.filter("declined").select(
        "id_pedido",
        col("decline.forma_pagamento").alias("method"),
        col("decline.valor_pagamento").alias("amount"),
        col("paid").alias("label"),
    )


LABELS = {
    "fraud": fraud_labels,
    "false-decline": false_decline_labels,
    "recovery": recovery_labels,
}


@dataclass(frozen=True)
class OrderClassifier:
    """Logistic regression over `checkout_features`, a `method` column and an optional `amount` column."""

    model: GeneralizedLinearRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame) -> "OrderClassifier":
        """Fit the classifier to the boolean `label` column.

        Training uses every example and the same features as scoring. Two low-weight, all-zero pseudo-examples,
        one per class, keep the fit well defined when the training set is empty or has only one class.
        """
        features = _feature_columns(examples)
        observed = examples.select(
            array(features), col("label").cast("double"), lit(1.0)
        )
        pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
            array_repeat(lit(0.0), len(features)),
            col("id").cast("double"),
            lit(_PRIOR_WEIGHT),
        )
        training = materialize(
            observed.union(pseudo_examples).toDF("x", "label", "weight")
        )
        estimator = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            predictionCol="probability",
            regParam=1e-3,
            tol=1e-3,
        )
        return cls(estimator.fit(training.withColumn("features", array_to_vector("x"))))

    @classmethod
    def load(cls, path: str) -> "OrderClassifier":
        """Load a classifier written by `save`."""
        return cls(GeneralizedLinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to a new directory."""
        self.model.save(path)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the positive-class `probability` to each order. Null and non-finite inputs are scored too."""
        features = array_to_vector(array(_feature_columns(orders)))
        return self.model.transform(orders.withColumn("features", features)).drop(
            "features"
        )


def train_classifier(
    lines: DataFrame, labels: DataFrame, end_date: date
) -> OrderClassifier:
    """Train a classifier on the labelled orders created on or before `end_date`."""
    examples = checkout_features(lines).join(labels, "id_pedido")
    return OrderClassifier.fit(examples.filter(utc_date(col("created_at")) <= end_date))


def score_orders(
    classifier: OrderClassifier, lines: DataFrame, payments: DataFrame, start_date: date
) -> DataFrame:
    """Return `(id_pedido, probability)` for orders created on or after `start_date`, with or without a payment."""
    orders = checkout_features(lines).filter(utc_date(col("created_at")) >= start_date)
    scored = classifier.score(with_outcome(orders, payments, method=first_method()))
    return scored.select("id_pedido", "probability")


def train_and_score(
    lines: DataFrame, labels: DataFrame, cutoff: date, model_path: str | None = None
) -> DataFrame:
    """Train on labelled orders created before `cutoff`; return the rest with their features and `probability`.

    If `model_path` is set, the classifier is also saved there for later scoring.
    """
    examples = materialize(checkout_features(lines).join(labels, "id_pedido"))
    is_training = utc_date(col("created_at")) < cutoff
    classifier = OrderClassifier.fit(examples.filter(is_training))
    if model_path:
        classifier.save(model_path)
    return classifier.score(examples.filter(~is_training))


def follow_up_queue(lines: DataFrame, payments: DataFrame, cutoff: date) -> DataFrame:
    """Return the orders created since `cutoff` that are still unpaid after a legitimate decline.

    `value_at_risk` is the order value times the predicted probability that it stays unpaid without follow-up.
    Prioritizing customer calls by it targets the largest expected losses.
    """
    unpaid = train_and_score(lines, recovery_labels(payments), cutoff).filter(
        ~col("label")
    )
    value_at_risk = greatest("order_value", lit(0.0)) * (1 - col("probability"))
    return unpaid.select(
        "id_pedido",
        "id_cliente",
        "created_at",
        col("method").alias("declined_method"),
        "order_value",
        col("probability").alias("recovery_probability"),
        value_at_risk.alias("value_at_risk"),
    )


def _labelled_at_checkout(payments: DataFrame, label: Column) -> DataFrame:
    outcomes = order_outcomes(payments, method=first_method(), label=label)
    return outcomes.filter(isnotnull("label")).select("id_pedido", "method", "label")


def _feature_columns(orders: DataFrame) -> list[Column]:
    value = col("order_value")
    if "amount" in orders.columns:
        # Prefer the payment amount, which is unaffected by duplicate lines and incorrect prices.
        value = when(is_positive(col("amount")), col("amount")).otherwise(value)
    hour = utc_hour(col("created_at"))
    method = normalize_payment_method(col("method"))
    tenure_days = (
        seconds_between(col("customer_since"), col("created_at")) / SECONDS_PER_DAY
    )
    numeric_features = [
        value,
        col("top_price"),
        col("line_count"),
        col("units"),
        tenure_days,
    ]
    flags = [
        value <= 0,
        col("line_count") == 1,
        isnull("id_cliente"),
        tenure_days <= 0,
        *[method == name for name in PAYMENT_METHODS],
        *[hour.between(start, end - 1) for start, end in pairwise(_HOUR_BANDS)],
    ]
    return [safe_log1p(feature) for feature in numeric_features] + [
        flag.eqNullSafe(True).cast("double") for flag in flags
    ]
