"""Test analysis rules on synthetic datasets small enough to verify by hand."""

from datetime import date, datetime

import pytest

from tests.building import (
    line,
    make_order_lines_df,
    payment,
    make_payments_df,
    settings,
)
from tests.comparing import assert_same_rows, collect_rows
from tillsift.analytics.baskets import frequent_product_sets
from tillsift.analytics.declines import decline_incidents
from tillsift.analytics.fraud_scores import fraud_cutoff_costs
from tillsift.analytics.recovery import recovery_curve
from tillsift.analytics.risk_features import order_risk_features
from tillsift.operators.hot_keys import HOT_KEY_ROWS
from tillsift.quality.cleaning import cleaned_report
from tillsift.quality.matching import orphan_payments
from tillsift.quality.orders import split_orders


@pytest.mark.parametrize(
    "hot_key_rows", ["20000", "4", "1"], ids=["window", "days", "seconds"]
)
def test_risk_features_are_independent_of_hot_key_threshold(spark, hot_key_rows):
    order_times = {
        "a": "03-01T12:00:00",
        "b": "03-02T12:00:00",
        "c": "03-02T12:00:00",
        "d": "03-31T12:00:01",
    }
    lines_df = make_order_lines_df(
        spark,
        *[line(order_id, at=f"2025-{time}") for order_id, time in order_times.items()],
    )
    payments_df = make_payments_df(
        spark,
        payment("a", at="2025-03-02T11:59:59.9"),
        payment("a", at="2025-03-02T12:00:00"),
        payment("b", fraud=True, at="2025-02-01T00:00:00"),
    )
    with settings(spark, {HOT_KEY_ROWS: hot_key_rows}):
        actual = collect_rows(
            order_risk_features(lines_df, payments_df).drop("id_cliente", "created_at")
        )
    assert sorted(actual) == [
        ("a", 0, 0, None, 1, 1),
        ("b", 1, 1, 86_400, 1, 0),
        ("c", 1, 1, 86_400, 2, 1),
        ("d", 0, 2, 29 * 86_400 + 1, 3, 1),
    ]


def test_duplicate_lines_do_not_inflate_product_support(spark):
    pair_lines = [
        line(str(order_id), product=product)
        for order_id in range(5)
        for product in ("LAMP", "MUG")
    ]
    lines_df = make_order_lines_df(
        spark, *pair_lines, *[line("0", product="FLOOD")] * 50, line("alone")
    )
    result_df = frequent_product_sets(
        lines_df, make_payments_df(spark, payment("0"), payment("0"), payment("alone"))
    )
    assert collect_rows(result_df) == [(["LAMP", "MUG"], 2, 5, 5 / 6, 1)]


def test_split_orders_distinguishes_same_value_in_different_columns(spark):
    lines_df = make_order_lines_df(
        spark,
        line("a", uf="x", at=None),
        line("a", uf=None, at="x"),
        line("b"),
        line("b"),
    )
    assert collect_rows(split_orders(lines_df)) == [("a", 2, 2, 2, 1, 2)]


def test_orphan_payment_matching_lowercases_only_ascii(spark):
    lines_df = make_order_lines_df(spark, line("é-b"), line("É-c"))
    result_df = orphan_payments(
        lines_df, make_payments_df(spark, payment("É B"), payment("É C"))
    )
    assert dict(collect_rows(result_df.select("id_pedido", "likely_order"))) == {
        "É B": None,
        "É C": "É-c",
    }


def test_cleaned_report_normalizes_ids_and_removes_duplicates(spark):
    order_id = "0123abcd-0000-4000-8000-00000000beef"
    lines_df = make_order_lines_df(
        spark,
        line(order_id),
        line(order_id.upper(), uf=" sp"),
        line(order_id, 5.0, product="MUG"),
    )
    payments_df = make_payments_df(
        spark,
        payment(order_id.replace("-", ""), method="Pix "),
        payment(f" {order_id}"),
    )
    actual = collect_rows(cleaned_report(lines_df, payments_df, 2025))
    assert actual == [(order_id, "SP", "PIX", 15.0, datetime(2025, 3, 1, 12))]


def test_consecutive_spike_days_are_one_incident(spark):
    def make_daily_payments(day: int, status: bool, count: int) -> list[dict]:
        return [payment("a", status, at=f"2025-03-0{day}T12:00:00")] * count

    baseline = make_daily_payments(1, True, 90) + make_daily_payments(1, False, 10)
    payments_df = make_payments_df(
        spark,
        *baseline,
        *make_daily_payments(2, False, 5),
        *make_daily_payments(3, False, 5),
        *make_daily_payments(5, False, 20),
    )
    expected = [
        ("PIX", date(2025, 3, 2), date(2025, 3, 3), 10, 10, 0.1, 9.0),
        ("PIX", date(2025, 3, 5), date(2025, 3, 5), 20, 20, 20 / 110, 20 - 400 / 110),
    ]
    assert_same_rows(collect_rows(decline_incidents(payments_df)), expected)


def test_recovery_curve_censors_recent_declines_at_end_of_data(spark):
    declines = [
        *map(payment, ["quick", "slow", "never"]),
        payment("recent", at="2025-03-01T22:00:00"),
    ]
    approvals = [
        payment("quick", True, at="2025-03-01T12:30:00"),
        payment("slow", True, at="2025-03-01T17:00:00"),
    ]
    actual = collect_rows(
        recovery_curve(make_payments_df(spark, *declines, *approvals))
    )
    assert_same_rows(actual, [("PIX", 1, 4, 1, 0.25), ("PIX", 5, 2, 1, 0.625)])


def test_selects_cutoff_only_when_fraud_loss_exceeds_lost_margin(spark):
    payments = [
        payment("f", fraud=True, method=method, amount=100.0, score=0.7)
        for method in ("PIX", "BOLETO")
    ]
    payments += [
        payment("l", amount=300.0, score=0.8),
        payment("l", method="BOLETO", amount=400.0, score=0.8),
    ]
    actual = collect_rows(fraud_cutoff_costs(make_payments_df(spark, *payments)))
    assert_same_rows(actual, [("PIX", 70, 100.0, 10.0), ("BOLETO", None, 100.0, 0.0)])
