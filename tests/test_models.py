"""Tests for model quality on held-out data and synthetic ground truth, and for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from math import isfinite
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, struct

from tests.building import line, make_order_lines_df, payment, make_payments_df
from tests.comparing import collect_rows, run_sql
from tillsift.models import classifiers, queries
from tillsift.models.anomalies import payment_anomaly_scores
from tillsift.models.effects import decline_effect_on_spending
from tillsift.models.forecast import daily_declines_forecast
from tillsift.models.recommendations import product_recommendations
from tillsift.models.segments import customer_segments
from tillsift.operators.payments import processing_time
from tillsift.plain_sql import load_sql
from tillsift.sources.tables import read_feeds

CUTOFF = date(2025, 7, 1)
# Each classifier's label column in `later_order_labels.sql`, minimum ROC AUC and maximum calibration bias.
CLASSIFIERS = {
    "fraud_model": ("fraud", 0.72, 0.03),
    "false_decline_model": ("false_decline", 0.68, 0.05),
    "recovery_model": ("recovery", 0.70, 0.1),
}


def run_reference_sql(name: str, tables_dir: str):
    return run_sql(load_sql("models", name), tables_dir)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def get_scored_orders(spark, model_name: str, tables_dir: str) -> pd.DataFrame:
    scored_pdf = getattr(queries, model_name)(spark, tables_dir).toPandas()
    expected_labels = collect_rows(
        run_reference_sql("later_order_labels", tables_dir)
        .select(["id_pedido", CLASSIFIERS[model_name][0]])
        .drop_null()
    )
    assert sorted(zip(scored_pdf.id_pedido, scored_pdf.label)) == sorted(
        expected_labels
    )
    assert scored_pdf.probability.between(0, 1).all()
    return scored_pdf


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifiers_meet_auc_and_calibration_thresholds_on_holdout(spark, shop, name):
    _, min_auc, max_bias = CLASSIFIERS[name]
    scored_pdf = get_scored_orders(spark, name, shop)
    assert compute_roc_auc(scored_pdf.label, scored_pdf.probability) >= min_auc
    assert abs(scored_pdf.probability.mean() - scored_pdf.label.mean()) <= max_bias


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifiers_score_all_edge_case_orders(unfriendly_spark, mistimed_shop, name):
    assert len(get_scored_orders(unfriendly_spark, name, mistimed_shop)) > 0


def test_saved_classifier_reproduces_scores_without_label_leakage(
    spark, shop, tmp_path
):
    lines_df, payments_df = read_feeds(spark, shop)
    scored_df = queries.fraud_model(spark, shop, model_path=f"{tmp_path}/model")
    masked_payments_df = payments_df.withColumns(
        {
            "status": lit(True),
            "valor_pagamento": lit(0.0),
            "avaliacao_fraude": struct(lit(True).alias("fraude")),
        }
    )
    features_df = classifiers.checkout_features(lines_df).join(
        classifiers.fraud_labels(masked_payments_df).drop("label"), "id_pedido"
    )
    rescored_df = classifiers.OrderClassifier.load(f"{tmp_path}/model").score(
        features_df
    )
    assert set(collect_rows(scored_df.drop("label"))) <= set(
        collect_rows(rescored_df.select("id_pedido", "probability"))
    )


def test_classifier_handles_empty_or_single_class_training_set(spark):
    labels_df = classifiers.fraud_labels(
        make_payments_df(spark, payment("past"), payment("later"))
    )
    holdout_line = line("later", at="2025-08-01T12:00:00")
    assert (
        classifiers.train_and_score(
            make_order_lines_df(spark, holdout_line), labels_df, CUTOFF
        )
        .first()
        .probability
        == 0.5
    )
    with_history_df = make_order_lines_df(spark, holdout_line, line("past"))
    assert (
        classifiers.train_and_score(with_history_df, labels_df, CUTOFF)
        .first()
        .probability
        < 0.1
    )


def test_follow_up_queue_lists_unpaid_orders_with_value_at_risk(spark, mistimed_shop):
    queue_pdf = queries.follow_up_queue(spark, mistimed_shop).toPandas()
    labels = collect_rows(
        run_reference_sql("later_order_labels", mistimed_shop).select(
            ["id_pedido", "recovery"]
        )
    )
    assert len(queue_pdf) > 0 and sorted(queue_pdf.id_pedido) == sorted(
        order_id for order_id, is_paid in labels if is_paid is False
    )
    expected_value_at_risk = queue_pdf.order_value.clip(lower=0) * (
        1 - queue_pdf.recovery_probability
    )
    assert list(queue_pdf.value_at_risk) == pytest.approx(list(expected_value_at_risk))


@pytest.mark.parametrize("tables", ["shop", "mistimed_shop"])
def test_segments_match_reference_features_and_form_compact_clusters(
    spark, request, tables
):
    tables_dir = request.getfixturevalue(tables)
    segments_pdf = (
        queries.customer_segments(spark, tables_dir)
        .toPandas()
        .set_index("id_cliente")
        .sort_index()
    )
    expected_pdf = (
        run_reference_sql("customer_activity", tables_dir)
        .to_pandas()
        .set_index("id_cliente")
        .sort_index()
    )
    pd.testing.assert_frame_equal(segments_pdf[expected_pdf.columns], expected_pdf)

    log_features = np.log1p(expected_pdf.clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )


def test_identical_customers_share_a_segment(spark):
    lines_df = make_order_lines_df(
        spark, *[line(str(customer), customer=customer) for customer in range(3)]
    )
    assert {row[1:] for row in collect_rows(customer_segments(lines_df))} == {
        (0, 1, 10.0, 0)
    }


def test_each_customer_gets_own_segment_when_fewer_customers_than_segments(spark):
    lines = [
        line("a", 5.0),
        line("b"),
        line("c", 900.0, customer=2, at="2025-01-01T00:00:00"),
    ]
    assert {
        row[-1]
        for row in collect_rows(customer_segments(make_order_lines_df(spark, *lines)))
    } == {0, 1}


def test_forecast_beats_mean_baseline_and_ignores_post_cutoff_payments(
    spark, large_shop
):
    daily_counts = dict(collect_rows(run_reference_sql("daily_declines", large_shop)))
    historical_mean = (
        sum(count for day, count in daily_counts.items() if day < CUTOFF)
        / (CUTOFF - min(daily_counts)).days
    )
    days, actual, forecast = map(
        np.array,
        zip(*sorted(collect_rows(queries.daily_declines_forecast(spark, large_shop)))),
    )
    assert list(days) == [CUTOFF + timedelta(n) for n in range(92)]
    assert list(actual) == [daily_counts.get(day, 0) for day in days]
    assert ((forecast - actual) ** 2).mean() < ((historical_mean - actual) ** 2).mean()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.25)

    history_df = read_feeds(spark, large_shop)[1].where(processing_time() < CUTOFF)
    history_only_forecast = sorted(
        collect_rows(daily_declines_forecast(history_df, CUTOFF, 92))
    )
    assert [row[2] for row in history_only_forecast] == pytest.approx(forecast)


def test_forecast_is_robust_to_outlier_payment_date(spark):
    regular_payments = [
        payment("a", at=f"{CUTOFF - timedelta(n)}T12:00:00") for n in range(1, 101)
    ] * 3
    payments_df = make_payments_df(
        spark, *regular_payments, payment("a", at="1970-01-01T00:00:00")
    )
    assert [
        row[2] for row in collect_rows(daily_declines_forecast(payments_df, CUTOFF, 7))
    ] == pytest.approx([3] * 7)


def test_forecast_is_finite_on_sparse_history(unfriendly_spark, awkward_shop):
    rows = collect_rows(queries.daily_declines_forecast(unfriendly_spark, awkward_shop))
    assert len(rows) == 92 and all(
        isfinite(forecast) and forecast >= 0 for _, _, forecast in rows
    )


def get_purchases_and_recommendations(
    spark, tables_dir: str
) -> tuple[dict, dict, dict]:
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, in_history in collect_rows(
        run_reference_sql("purchases", tables_dir)
    ):
        (train_purchases if in_history else holdout_purchases)[customer].add(product)
    for customer, rank, product in sorted(
        collect_rows(queries.product_recommendations(spark, tables_dir))
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    catalogue = set().union(*train_purchases.values())
    assert recommendations.keys() <= train_purchases.keys()
    for customer, products in train_purchases.items():
        candidates = catalogue - products
        assert (
            len(recommendations[customer])
            == len(set(recommendations[customer]) & candidates)
            == min(5, len(candidates))
        )
    return train_purchases, holdout_purchases, recommendations


def test_recommendations_beat_popularity_baseline(spark, shop):
    train_purchases, holdout_purchases, recommendations = (
        get_purchases_and_recommendations(spark, shop)
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: [
            p for p in popular_products[: len(purchased) + 5] if p not in purchased
        ][:5]
        for customer, purchased in train_purchases.items()
    }
    hits, baseline_hits = (
        sum(
            not holdout_purchases[c].isdisjoint(predictions[c]) for c in train_purchases
        )
        for predictions in (recommendations, baseline)
    )
    assert hits >= 1.1 * baseline_hits


def test_recommends_fewer_products_only_when_candidates_are_exhausted(
    unfriendly_spark, mistimed_shop
):
    _, _, recommendations = get_purchases_and_recommendations(
        unfriendly_spark, mistimed_shop
    )
    assert min(map(len, recommendations.values())) < 5


def test_recommendations_ignore_post_cutoff_lines(spark, awkward_shop):
    lines_df, _ = read_feeds(spark, awkward_shop)
    history_df = lines_df.where(col("data_criacao") < CUTOFF.isoformat())
    assert set(collect_rows(product_recommendations(lines_df, CUTOFF))) == set(
        collect_rows(product_recommendations(history_df, CUTOFF))
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    home_states = {0: "AC", 1: "SP", 2: "SP", 3: "SP"}
    normal_lines = [
        line(f"{customer}-{n}", customer=customer, uf=uf)
        for customer, uf in home_states.items()
        for n in range(20)
    ]
    anomalous_lines = [
        line("coverage", quantity=50),
        line("state", uf="AC"),
        line("hour", at="2025-03-01T03:00:00"),
    ]
    payments = [payment("amount", True, amount=9000.0)] + [
        payment(row["id_pedido"], True) for row in normal_lines + anomalous_lines
    ]
    anomalous_lines.append(line("amount", quantity=900))
    payments += [payments[-1]] * 30 + [payment("1-1"), payment("1-1", True, fraud=True)]
    scored_pdf = payment_anomaly_scores(
        make_order_lines_df(spark, *normal_lines, *anomalous_lines),
        make_payments_df(spark, *payments),
    ).toPandas()
    assert len(scored_pdf) == len(payments) - 2
    top_anomalies_pdf = scored_pdf.drop_duplicates().nlargest(4, "anomaly_score")
    assert list(top_anomalies_pdf.id_pedido) == list(top_anomalies_pdf.main_reason)


def test_anomaly_scores_detect_unflagged_fraud(spark, shop):
    lines_df, payments_df = read_feeds(spark, shop)
    fraud_order_ids = {
        row[0]
        for row in payments_df.where("avaliacao_fraude.fraude")
        .select("id_pedido")
        .dropna()
        .collect()
    }
    masked_payments_df = payments_df.withColumns(
        {"status": lit(True), "avaliacao_fraude": struct(lit(False).alias("fraude"))}
    )
    scored_pdf = payment_anomaly_scores(lines_df, masked_payments_df).toPandas()
    assert (
        compute_roc_auc(
            scored_pdf.id_pedido.isin(fraud_order_ids), scored_pdf.anomaly_score
        )
        > 0.65
    )


def test_all_edge_case_approvals_get_finite_anomaly_scores(
    unfriendly_spark, mistimed_shop
):
    _, payments_df = read_feeds(unfriendly_spark, mistimed_shop)
    scored_df = queries.payment_anomaly_scores(unfriendly_spark, mistimed_shop)
    scores_pdf = scored_df.select("anomaly_score").toPandas()
    assert (
        len(scores_pdf)
        == payments_df.where("status AND avaliacao_fraude.fraude IS NOT TRUE").count()
    )
    assert np.isfinite(scores_pdf.anomaly_score).all()


def test_recovers_known_decline_effect_despite_confounding_by_spend(spark):
    rng = Random(5)
    lines, payments = [line("last", customer=-1, at="2026-01-01T00:00:00")], [
        payment("last")
    ]
    for customer in range(2000):
        order_value, decline_rate = rng.choice([(100.0, 0.1), (2000.0, 0.5)])
        is_declined = rng.random() < decline_rate
        subsequent_spend = order_value + rng.gauss(0, 10) - 40 * is_declined
        first_order_id = f"first-{customer}"
        second_order_id = f"second-{customer}"
        lines += [
            line(first_order_id, order_value, customer=customer),
            line(
                second_order_id,
                subsequent_spend,
                customer=customer,
                at="2025-04-01T00:00:00",
            ),
        ]
        payments += [
            payment(first_order_id, not is_declined),
            payment(second_order_id, True),
        ]
    effects_df = decline_effect_on_spending(
        make_order_lines_df(spark, *lines), make_payments_df(spark, *payments)
    )
    overall = effects_df.where("experience = 'any_decline'").first()
    assert (
        overall.customers
        == overall.matched_customers
        == sum(not row["status"] for row in payments) - 1
    )
    assert -43 < overall.effect_low < -40 < overall.effect_high < -37
