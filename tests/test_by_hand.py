"""Test each query against hand-computed results on small synthetic datasets covering ties, nulls and boundaries."""

from datetime import date, datetime, timedelta
from hashlib import sha256
from math import inf, log, nan

import pyarrow.parquet as pq
import pytest

from tests.building import (
    DAY,
    NOON,
    to_arrow_table,
    line,
    make_order_lines_df,
    payment,
    make_payments_df,
)
from tests.comparing import assert_same_rows, collect_rows
from tillsift.analytics.baskets import frequent_product_sets
from tillsift.catalogue import get_table_queries
from tillsift.sources.tables import TABLE_SCHEMAS

T0 = datetime.fromisoformat(NOON)
MARCH = date(2025, 3, 1)
NEXT_YEAR = date(2026, 1, 1)
STATES = [{"uf": "SP", "regiao": "Sudeste"}, {"uf": "RJ", "regiao": "Sudeste"}]


def timestamp_at(**offset: float) -> datetime:
    return T0 + timedelta(**offset)


def iso_timestamp_at(**offset: float) -> str:
    return timestamp_at(**offset).isoformat()


def make_chargeback(
    chargeback_id, order_id, opened_at=NOON, amount=10.0, delivered=DAY
) -> dict:
    return dict(
        zip(
            TABLE_SCHEMAS["chargebacks"].names,
            (chargeback_id, order_id, opened_at, amount, "FRAUDE", delivered),
        )
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes each row to the table with a matching schema and runs the named query."""

    def run_query(name: str, *rows: dict) -> list[tuple]:
        for table, schema in TABLE_SCHEMAS.items():
            table_rows = [row for row in [*rows, *STATES] if list(row) == schema.names]
            pq.write_table(
                to_arrow_table(table_rows, schema), tmp_path / f"{table}.parquet"
            )
        return collect_rows(get_table_queries()[name](spark, str(tmp_path)))

    return run_query


def test_column_profile(run):
    lines = [
        line("a", 0.0, product="😀é"),
        line("A", -0.0, product=""),
        line(None, nan),
        line("a", inf, 7),
    ]
    actual = {
        row[:2]: row[2:]
        for row in run(
            "column_profile", *lines, payment("a") | {"avaliacao_fraude": None}
        )
    }
    assert len(actual) == 14
    assert actual["pedidos", "id_pedido"] == (4, 1, 2, None, None, 1)
    assert actual["pedidos", "produto"] == (4, 0, 3, None, None, 4)
    assert actual["pedidos", "valor_unitario"] == (4, 0, 3, 0.0, 0.0, None)
    assert actual["pedidos", "quantidade"] == (4, 0, 2, 1.0, 7.0, None)
    assert actual["pagamentos", "score"] == (1, 1, 0, None, None, None)


def test_input_rule_violations(run):
    uuid = "0123abcd-0000-0000-0000-0123456789AB"
    lines = [
        line(uuid),
        line(f"{uuid} ", 0.0, 0, NOON + ".5", "sp"),
        line(None, inf, None, uf="SP "),
    ]
    payments = [
        payment(uuid, at=NOON + ".123456", score=1.0),
        payment("x", None, None, "pix", at="", score=1.01),
    ]
    line_violations = {
        "order_id": 2,
        "order_time": 1,
        "state": 2,
        "price": 2,
        "quantity": 2,
    }
    payment_rules = [
        "payment_id",
        "payment_time",
        "method",
        "status",
        "fraud_flag",
        "score",
    ]
    assert_same_rows(
        run("input_rule_violations", *lines, *payments),
        [(rule, MARCH, 3, count) for rule, count in line_violations.items()]
        + [(rule, MARCH, 2, 1) for rule in payment_rules],
    )


def test_repeated_order_lines(run):
    lines = [
        line("a", 2.5, 2),
        line("a", 2.5, 2),
        line("a", 2.5, 2, delivered=NEXT_YEAR),
        line("A", 2.5, 2),
    ]
    assert_same_rows(
        run("repeated_order_lines", *lines, line(None, nan), line(None, nan)),
        [
            ("a", "LAMP", 2.5, 2, NOON, "SP", 1, 3, 2, DAY, NEXT_YEAR, 10.0),
            (None, "LAMP", nan, 1, NOON, "SP", 1, 2, 1, DAY, DAY, nan),
        ],
    )


def test_delivery_calendar(run):
    march_3 = date(2025, 3, 3)
    rows = [
        line("a", at=iso_timestamp_at(days=2)),
        line("b", delivered=march_3),
        line("c", at="soon", delivered=march_3),
    ]
    assert_same_rows(
        run("delivery_calendar", *rows, payment("a", at=None)),
        [
            ("pedidos", DAY, 1, 0, 0, -2),
            ("pedidos", date(2025, 3, 2), 0, 0, 0, None),
            ("pedidos", march_3, 2, 1, 1, 2),
            ("pagamentos", DAY, 1, 0, 1, None),
        ],
    )


def test_price_outliers_differ_from_lower_median_by_more_than_4x(run):
    prices = [2.49, 2.5, 10.0, 12.0, 40.0, 40.01, 0.0, nan, inf]
    assert_same_rows(
        run(
            "price_outliers",
            *(line(None, price) for price in prices),
            line("a", 900.0, product="lamp"),
        ),
        [(None, "LAMP", 2.49, 10.0, "low"), (None, "LAMP", 40.01, 10.0, "high")],
    )


def test_orders_without_payment(run):
    lines = [
        line("a"),
        line("b", 2.0, 3, "soon", customer=9),
        line("b", nan, customer=None),
        line(None),
    ]
    assert run(
        "orders_without_payment",
        *lines,
        payment("a", None),
        payment("B"),
        payment(None),
    ) == [("b", 9, T0, 2, 6.0)]


def test_payment_reconciliation_has_half_cent_tolerance(run):
    amounts = {"edge": 10.005, "over": 10.006, "under": 9.994, "stray": nan}
    payments = [
        payment(order_id, True, amount=amount) for order_id, amount in amounts.items()
    ] * 2
    assert_same_rows(
        run(
            "payment_reconciliation",
            *map(line, ["edge", "over", "under", "open"]),
            *payments,
            payment("open"),
        ),
        [
            ("edge", 10.0, 10.005, 1, "matched"),
            ("over", 10.0, 10.006, 1, "overpaid"),
            ("under", 10.0, 9.994, 1, "underpaid"),
            ("open", 10.0, 0.0, 0, "unpaid"),
            ("stray", None, 0.0, 1, "no_order"),
        ],
    )


def test_double_charges(run):
    charges = [
        payment("a", True, at=time)
        for time in (
            NOON,
            NOON + ".000",
            iso_timestamp_at(microseconds=1),
            iso_timestamp_at(days=9),
            None,
        )
    ]
    assert_same_rows(
        run(
            "double_charges",
            *charges,
            payment("a", at=iso_timestamp_at(days=1)),
            payment("a", True, amount=10.01, at=iso_timestamp_at(days=2)),
        ),
        [
            ("a", 10.0, timestamp_at(microseconds=1), T0),
            ("a", 10.0, timestamp_at(days=9), timestamp_at(microseconds=1)),
        ],
    )


def test_approved_fraud_report(run):
    lines = [
        line("a", uf=None),
        line("a", 2.0, 2, uf=None),
        line("old", at="2024-12-31T23:59:59"),
    ]
    fraud_payments = [
        payment(order_id, True, True, None, 3.0, score=0.9)
        for order_id in ("a", "a", "old")
    ]
    actual = run(
        "approved_fraud_report",
        *lines,
        *fraud_payments,
        payment("a", True, None),
        payment("a", False, True),
    )
    assert actual == [("a", None, None, 14.0, T0, 3.0, 0.9)] * 2


def test_report_restatement_diff(run):
    initial_rows = [
        make_row(order_id)
        for order_id in ("same", "moved", "spoiled", "again")
        for make_row in (line, payment)
    ]
    late_rows = [
        line(*row, delivered=NEXT_YEAR)
        for row in [("same", 0.005), ("moved", 0.006), ("spoiled", nan), ("new",)]
    ]
    assert_same_rows(
        run(
            "report_restatement_diff",
            *initial_rows,
            *late_rows,
            payment("new"),
            payment("again", delivered=NEXT_YEAR),
        ),
        [
            ("moved", "SP", "PIX", T0, 1, 1, 10.0, 10.006),
            ("spoiled", "SP", "PIX", T0, 1, 1, 10.0, nan),
            ("again", "SP", "PIX", T0, 1, 2, 10.0, 10.0),
            ("new", "SP", "PIX", T0, 0, 1, None, 10.0),
        ],
    )


def test_report_exclusion_reasons_use_first_matching_rule(run):
    lines = [
        line("a"),
        line("a", at=iso_timestamp_at(days=-90)),
        line("old", at=iso_timestamp_at(days=-90)),
        line("untimed", at="soon"),
    ]
    payments = {
        "no_id": payment(None, True),
        "no_order": payment("A", None),
        "status_unknown": payment("a", None, True),
        "approved": payment("a", True, None),
        "fraud_unknown": payment("old", fraud=None),
        "fraud": payment("untimed", fraud=True),
        "no_time": payment("untimed"),
        "other_year": payment("old"),
        "reported": payment("a"),
    }
    actual = run(
        "report_exclusion_reasons", *lines, *payments.values(), *payments.values()
    )
    assert_same_rows(
        actual, [(reason, "PIX", 2, int(reason != "no_id")) for reason in payments]
    )


def test_report_audit_sample(run):
    ids = sorted(
        (f"é{i}" for i in range(22)),
        key=lambda order_id: sha256(order_id.encode()).digest(),
    )
    actual = run(
        "report_audit_sample",
        *(line(order_id, uf=None) for order_id in ids),
        *map(payment, ids * 2),
    )
    assert_same_rows(
        actual,
        [(None, rank, order_id, 2, 22) for rank, order_id in enumerate(ids[:20], 1)],
    )


def test_report_settling_curve(run):
    lines = [line("a"), line("b"), line("b", delivered=date(2025, 3, 4))]
    payments = [
        payment("a"),
        payment("b"),
        payment("b"),
        payment("b", delivered=date(2025, 3, 11)),
    ]
    assert_same_rows(
        run("report_settling_curve", *lines, *payments),
        [(0, 1, 0.25), (3, 2, 0.75), (10, 1, 1.0)],
    )


def test_cleaned_report_normalizes_spellings_without_merging_distinct_methods(run):
    methods = [
        "CARTAO_DEBITO",
        "CARTEIRA_DIGITAL",
        "CARTAO_CREDITO",
        None,
        "TED",
        "PIX_PARCELADO",
    ]
    payments = [
        payment("a", method=method)
        for method in [*methods, "Cartão de crédito", " cartao_credito"]
    ]
    assert_same_rows(
        run("cleaned_report", line("a"), *payments),
        [("a", "SP", method, 10.0, T0) for method in methods],
    )


def test_declined_value_rollup_counts_each_total_once_per_group(run):
    lines = [line("a"), line("a", 5.0, uf="RJ"), line("b", nan, uf="sp")]
    assert_same_rows(
        run(
            "declined_value_rollup",
            *lines,
            payment("a"),
            payment("a"),
            payment("a", method=None),
            payment("b"),
        ),
        [
            ("method", "Sudeste", "SP", "PIX", 2, 1, 10.0),
            ("method", "Sudeste", "SP", None, 1, 1, 10.0),
            ("method", "Sudeste", "RJ", "PIX", 2, 1, 5.0),
            ("method", "Sudeste", "RJ", None, 1, 1, 5.0),
            ("method", None, "sp", "PIX", 1, 1, 0.0),
            ("state", "Sudeste", "SP", None, 3, 1, 10.0),
            ("state", "Sudeste", "RJ", None, 3, 1, 5.0),
            ("state", None, "sp", None, 1, 1, 0.0),
            ("region", "Sudeste", None, None, 6, 1, 15.0),
            ("region", None, None, None, 1, 1, 0.0),
            ("all", None, None, None, 7, 2, 15.0),
        ],
    )


def test_lost_orders(run):
    lines = [
        line("a", customer=None),
        line("a", inf, customer=None),
        line("paid"),
        line("old"),
    ]
    payments = [
        payment("a", at=iso_timestamp_at(days=1)),
        payment("a", at=None),
        payment("a", fraud=True, at=iso_timestamp_at(days=2)),
    ]
    excluded_rows = [
        line("old", at=iso_timestamp_at(days=-90)),
        payment("old"),
        payment("paid"),
        payment("paid", True, True, at=None),
    ]
    assert run("lost_orders", *lines, *payments, *excluded_rows) == [
        ("a", None, T0, 10.0, 2, timestamp_at(days=1))
    ]


def test_monthly_paid_revenue_resets_running_total_each_year(run):
    lines = [
        line("a", 1.0, at=iso_timestamp_at(days=-70)),
        line("a", 2.0, at=iso_timestamp_at(days=-40)),
        line("a", 4.0),
        line("b", 8.0),
    ]
    payments = [payment("a", True), payment("a", True), payment("a"), payment("b")]
    assert_same_rows(
        run(
            "monthly_paid_revenue", *lines, line(None, 16.0), line("b", nan), *payments
        ),
        [
            ("SP", date(2024, 12, 1), 1.0, 1.0, 0.0, 1.0),
            ("SP", date(2025, 1, 1), 2.0, 2.0, 0.0, 2.0),
            ("SP", MARCH, 28.0, 4.0, 8.0, 6.0),
        ],
    )


def test_declined_year_over_year_looks_back_exactly_twelve_months(run):
    lines = [
        line(order_id, at=iso_timestamp_at(days=days), uf=None)
        for order_id, days in [("a", -365), ("a", 0), ("b", 0), ("b", 31)]
    ]
    assert_same_rows(
        run(
            "declined_year_over_year",
            *lines,
            *lines,
            payment("a"),
            payment("b", fraud=None),
        ),
        [
            (None, date(2024, 3, 1), 1, 1, 1.0, None),
            (None, MARCH, 2, 1, 0.5, 1.0),
            (None, date(2025, 4, 1), 1, 0, 0.0, None),
        ],
    )


def test_top_declined_products_rounds_values_before_ranking(run):
    lines = [
        line("a", 1.005, product="B"),
        line("a", 1.014, product="a"),
        line("paid", 99.0),
    ]
    filler_lines = [line("a", 0.5, product=f"filler {i}") for i in range(9)]
    actual = sorted(
        run("top_declined_products", *lines, *filler_lines, payment("a"), payment("a"))
    )
    assert actual[:2] == [("SP", 1, "B", 1.01, 1), ("SP", 2, "a", 1.01, 1)]
    assert actual[9:] == [("SP", 10, "filler 7", 0.5, 1)]


def test_payment_status_history(run):
    attempts = [
        (False, 0),
        (False, 0),
        (False, 1),
        (False, 2),
        (True, 2),
        (None, 3),
        (False, 4),
    ]
    assert sorted(
        run(
            "payment_status_history",
            *(
                payment("a", status, at=iso_timestamp_at(hours=hour))
                for status, hour in attempts
            ),
        )
    ) == [
        ("a", 1, False, T0, timestamp_at(hours=2), 2),
        ("a", 2, True, timestamp_at(hours=2), timestamp_at(hours=4), 1),
        ("a", 3, False, timestamp_at(hours=4), None, 1),
    ]


def test_payment_outcome_matrix(run):
    outcomes = [(True, False)] * 3 + [
        (True, True),
        (False, False),
        (None, True),
        (False, None),
    ]
    rows = [payment(None, *outcome) for outcome in outcomes] + [
        payment("a", False, True, None, at="soon")
    ]
    assert_same_rows(
        run("payment_outcome_matrix", *rows),
        [(MARCH, "PIX", 3, 1, 1, 0, 2, 0.25), (None, None, 0, 0, 0, 1, 0, None)],
    )


def test_retry_method_transitions_break_timestamp_ties_by_status_then_method(run):
    attempts = [(True, "BOLETO"), (False, "PIX"), (False, "PIX"), (False, None)]
    rows = [payment("a", status, method=method) for status, method in attempts] + [
        payment("a", at=iso_timestamp_at(days=1))
    ]
    assert_same_rows(
        run("retry_method_transitions", *rows),
        [(None, "PIX", 1, 0, 0.0), ("PIX", "BOLETO", 1, 1, 1.0)],
    )


def test_decline_recovery_by_method(run):
    delays = {"a": 0, "b": 3600, "c": 3600.5, "d": 86_400, "e": 86_401}
    approvals = [
        payment(order_id, True, method="BOLETO", at=iso_timestamp_at(seconds=delay))
        for order_id, delay in delays.items()
    ]
    assert_same_rows(
        run(
            "decline_recovery_by_method",
            *map(payment, "abcdef"),
            *approvals,
            payment("f", method=None),
        ),
        [("PIX", 5, 4, 1, 3, 45_000.25), (None, 1, 0, 0, 0, None)],
    )


def test_open_declines_by_day(run):
    approvals = [
        payment("a", True),
        payment("b", True, at=iso_timestamp_at(days=2)),
        payment("c", True, at=iso_timestamp_at(seconds=-1)),
    ]
    assert sorted(
        run(
            "open_declines_by_day",
            *map(payment, "abc"),
            *approvals,
            payment("a", at=iso_timestamp_at(days=5)),
        )
    ) == [
        (DAY, 3, 1, 2),
        (date(2025, 3, 2), 0, 0, 2),
        (date(2025, 3, 3), 0, 1, 1),
    ]


def test_processing_delay_percentiles(run):
    payments = [
        payment("a", None, at=iso_timestamp_at(seconds=delay))
        for delay in (-1, 0, 2, 2, 4.5, 5, 6, 7, 8, 100)
    ]
    actual = run(
        "processing_delay_percentiles",
        line("a"),
        line("a", at=iso_timestamp_at(days=1)),
        *payments,
        payment("b", None),
    )
    assert actual == [("PIX", None, 10, 1, 4.5, 8.0, 100.0, 100.0)]


def test_decline_rate_by_amount(run):
    attempts = [
        (False, "pix"),
        (True, "PIX"),
        (False, "CARTAO_CREDITO"),
        (True, "CARTAO_DEBITO"),
    ]
    rows = [
        payment("a", status, method=method, amount=50.0) for status, method in attempts
    ] + [payment("a", amount=49.99)]
    assert_same_rows(
        run("decline_rate_by_amount", *rows),
        [
            (0, "PIX", 1, 1, 1.0, 0.0),
            (50, "PIX", 2, 1, 0.5, 0.0),
            (50, "CARTAO_CREDITO", 1, 1, 1.0, 0.5),
            (50, "CARTAO_DEBITO", 1, 0, 0.0, 0.0),
        ],
    )


def test_top_affected_customers(run):
    lines = [
        line(order_id, customer=customer_id)
        for order_id, customer_id in [
            ("a", 9),
            ("a", 9),
            ("a", 4),
            ("b", 9),
            ("b", 5),
            ("c", 5),
        ]
    ]
    actual = run(
        "top_affected_customers",
        *lines,
        line("c", customer=2),
        payment("a"),
        payment("b"),
        payment("b", True),
    )
    assert sorted(actual) == [(1, 9, 2, 2, 1), (2, 4, 1, 1, 1), (3, 5, 2, 1, 0)]


def test_reorders_must_be_strictly_later_and_within_48_hours(run):
    initial_lines = [
        line("a"),
        line("same second"),
        line("mug", at=iso_timestamp_at(hours=1), product="MUG"),
    ]
    tied_lines = [
        line("y", at=iso_timestamp_at(hours=48)),
        line("x", quantity=5, at=iso_timestamp_at(hours=48)),
    ]
    out_of_window_lines = [
        line("b", customer=2),
        line("z", customer=2, at=iso_timestamp_at(hours=48, seconds=1)),
    ]
    actual = run(
        "reorders_after_decline",
        *initial_lines,
        *tied_lines,
        *out_of_window_lines,
        payment("a"),
        payment("b"),
        payment("y", True),
    )
    assert actual == [("a", 1, "x", 172_800, False)]


def test_customer_decline_streaks(run):
    lines = [
        line(order_id, at=iso_timestamp_at(days=day))
        for order_id, day in zip("baczdef", (0, 0, 1, 2, 2, 3, 4))
    ]
    assert_same_rows(
        run(
            "customer_decline_streaks",
            *lines,
            *map(payment, "abcze"),
            payment("b", True),
        ),
        [
            (1, "a", 3, T0, timestamp_at(days=1)),
            (1, "z", 2, timestamp_at(days=2), timestamp_at(days=3)),
        ],
    )


def test_return_after_decline_includes_90_day_boundary(run):
    orders = [
        ("a", 1, 0, 0),
        ("b", 1, 90, 0),
        ("c", 2, 0, 0),
        ("d", 2, 90, 1),
        ("e", 3, 0, 1),
        ("f", 3, 0, 1),
    ]
    lines = [
        line(
            order_id,
            customer=customer_id,
            at=iso_timestamp_at(days=days, seconds=seconds),
        )
        for order_id, customer_id, days, seconds in orders
    ]
    payments = [
        payment("a"),
        payment("c"),
        payment("c", True),
        payment("e", True),
        payment("g"),
    ]
    assert_same_rows(
        run(
            "return_after_decline",
            *lines,
            line("g", customer=4, at=iso_timestamp_at(seconds=2)),
            *payments,
        ),
        [
            ("lost", 1, 1, 1.0),
            ("recovered", 1, 0, 0.0),
            ("smooth", 1, 0, 0.0),
            ("other", 1, 0, 0.0),
        ],
    )


def test_customer_cohort_retention(run):
    orders = [
        ("a", 1, 0),
        ("b", 1, 0),
        ("c", 2, 30),
        ("d", 2, 31),
        ("e", 2, 32),
        ("f", 3, 0),
        ("g", 3, 365),
    ]
    lines = [
        line(order_id, customer=customer_id, at=iso_timestamp_at(days=days))
        for order_id, customer_id, days in orders
    ]
    assert_same_rows(
        run("customer_cohort_retention", *lines, payment("b"), payment("f")),
        [
            (MARCH, False, 0, 2, 2, 1.0),
            (MARCH, False, 1, 2, 1, 0.5),
            (MARCH, True, 0, 1, 1, 1.0),
            (MARCH, True, 12, 1, 1, 1.0),
        ],
    )


def test_fraud_threshold_sweep_blocks_scores_equal_to_cutoff(run):
    scores = [(True, 0.29), (False, 0.57), (True, 1.5), (None, 0.5)]
    actual = sorted(
        run(
            "fraud_threshold_sweep",
            *(payment(None, fraud=fraud, score=score) for fraud, score in scores),
        )
    )
    assert len(actual) == 101 and [actual[cutoff] for cutoff in (29, 30, 57, 58)] == [
        (29, 1, 0, 1, 0, 0.5, 1.0),
        (30, 0, 1, 1, 0, 0.0, 0.0),
        (57, 0, 1, 1, 0, 0.0, 0.0),
        (58, 0, 1, 0, 1, None, 0.0),
    ]


def test_fraud_score_quality_counts_ties_as_half_in_auc(run):
    scores = [(True, 0.5), (True, 1.0), (False, 0.5), (False, 0.0), (False, -0.1)]
    rows = [payment("a", fraud=fraud, score=score) for fraud, score in scores] + [
        payment("a", method=None)
    ]
    assert_same_rows(
        run("fraud_score_quality", *rows),
        [("PIX", 2, 2, 0.875, 0.125), (None, 0, 1, None, 0.01)],
    )


def test_fraud_score_drift(run):
    scores = [(0.3, -365), (0.39, 0), (1.0, 31)]
    assert_same_rows(
        run(
            "fraud_score_drift",
            *(
                payment("a", score=score, at=iso_timestamp_at(days=days))
                for score, days in scores
            ),
        ),
        [
            (date(2024, 3, 1), 1, 0.3, 0.0),
            (MARCH, 1, 0.39, 0.0),
            (date(2025, 4, 1), 1, 1.0, 2 / 11 * log(2)),
        ],
    )


def test_fraud_rings_link_customers_transitively_within_hourly_buckets(run):
    orders = [(7, "A", 0), (5, "A", 3599), (5, "B", 0), (9, "B", 0), (2, "A", 3600)]
    lines = [
        line(
            "a",
            customer=customer_id,
            product=product,
            at=iso_timestamp_at(seconds=seconds),
        )
        for customer_id, product, seconds in orders
    ]
    actual = run(
        "fraud_ring_components",
        *lines,
        line("b", product="A"),
        payment("a", None, True),
        payment("b"),
    )
    assert sorted(actual) == [(5, 5, 3), (7, 5, 3), (9, 5, 3)]


def test_fraud_risk_propagation(run):
    # Two customers share one product. Their total risk s starts at 1 and becomes 0.15 + 0.85**2 * s every two
    # iterations. The flagged customer always scores 0.15 higher than the other.
    total_risk = 0.15 * (1 - 0.85**10) / (1 - 0.85**2) + 0.85**10
    lines = [
        line("a"),
        line("a"),
        line(None, customer=2),
        line("c", customer=3, product="MUG"),
    ]
    assert_same_rows(
        run(
            "fraud_risk_propagation",
            *lines,
            payment("a", fraud=True),
            payment(None, fraud=True),
        ),
        [
            (1, True, (total_risk + 0.15) / 2),
            (2, False, (total_risk - 0.15) / 2),
            (3, False, 0.0),
        ],
    )


def test_basket_with_3000_frequent_products_is_not_truncated(spark):
    names = [f"p{i}" for i in range(3000)]
    single_item_lines = [
        line(f"{name}-{i}", product=name) for name in names for i in range(4)
    ]
    three_item_lines = [
        line(f"trio-{i}", product=name)
        for i in range(4)
        for name in ("p0", "p1500", "p2999")
    ]
    lines_df = make_order_lines_df(
        spark,
        *single_item_lines,
        *three_item_lines,
        *(line("all", product=name) for name in names),
    )
    actual = collect_rows(
        frequent_product_sets(
            lines_df, make_payments_df(spark, payment("all")), least_support=0
        )
    )
    itemsets = [
        ["p0", "p1500"],
        ["p0", "p2999"],
        ["p1500", "p2999"],
        ["p0", "p1500", "p2999"],
    ]
    assert_same_rows(
        actual, [(products, len(products), 5, 5 / 12_005, 1) for products in itemsets]
    )


def test_chargeback_ledger(run):
    charges = [
        payment("a", True),
        payment("a", True, at=NOON + ".0"),
        payment("a", True, at=iso_timestamp_at(days=2, seconds=0.5)),
    ]
    chargebacks = [
        make_chargeback(1, "a", amount=99.0),
        make_chargeback(1, "a", amount=10.005, delivered=NEXT_YEAR),
        make_chargeback(2, "a", iso_timestamp_at(days=2), 0.001),
        make_chargeback(3, "a", iso_timestamp_at(days=3), nan),
        make_chargeback(4, "a", iso_timestamp_at(seconds=-1), 0.0),
        make_chargeback(5, "a", NOON + ".0"),
        make_chargeback(6, None),
    ]
    assert_same_rows(
        run("chargeback_ledger", *charges, *chargebacks),
        [
            (1, "a", "FRAUDE", 10.005, T0, T0, 10.0, 10.005, "matched"),
            (2, "a", "FRAUDE", 0.001, timestamp_at(days=2), T0, 10.0, 10.006, "excess"),
            (
                3,
                "a",
                "FRAUDE",
                nan,
                timestamp_at(days=3),
                timestamp_at(days=2, seconds=0.5),
                20.0,
                10.006,
                "matched",
            ),
            (
                4,
                "a",
                "FRAUDE",
                0.0,
                timestamp_at(seconds=-1),
                None,
                None,
                None,
                "no_charge",
            ),
            (5, "a", "FRAUDE", 10.0, None, None, None, None, "untimed"),
            (6, None, "FRAUDE", 10.0, T0, None, None, None, "no_charge"),
        ],
    )


def test_chargeback_vintages(run):
    payments = [payment(order_id, True) for order_id in "abcd"] + [
        payment("d", True, method=None),
        payment("e"),
    ]
    chargeback_offsets = [
        ("a", -1),
        ("a", 61),
        ("a", 200),
        ("b", 0),
        ("d", 31),
        ("e", 0),
    ]
    assert_same_rows(
        run(
            "chargeback_vintages",
            *payments,
            *(
                make_chargeback(1, order_id, iso_timestamp_at(days=days))
                for order_id, days in chargeback_offsets
            ),
        ),
        [
            (MARCH, "PIX", 0, 3, 1, 1, 1 / 3),
            (MARCH, "PIX", 2, 3, 1, 2, 2 / 3),
            (MARCH, None, 0, 1, 0, 0, 0.0),
            (MARCH, None, 1, 1, 1, 1, 1.0),
        ],
    )


def test_product_catalog(run):
    long_name = "cabo 10" + " x" * 50_000
    names = [
        "CABO 10",
        " cabo  10",
        "CABO 10; KIT",
        "CABO 10; KIT",
        "CABO 101",
        "CABO",
        "café",
        " ;",
        long_name,
        None,
    ]
    assert_same_rows(
        run("product_catalog", *(line("a", product=name) for name in names)),
        [
            ("CABO 10", "CABO 10", "CABO 10", 1, 5),
            (" cabo  10", "CABO 10", "CABO 10", 1, 5),
            ("CABO 10; KIT", "CABO 10 KIT", "CABO 10", 2, 5),
            (long_name, long_name.upper(), "CABO 10", 1, 5),
            ("CABO 101", "CABO 101", "CABO", 1, 2),
            ("CABO", "CABO", "CABO", 1, 2),
            ("café", "CAFÉ", "CAFÉ", 1, 1),
            (" ;", "", "", 1, 1),
        ],
    )
