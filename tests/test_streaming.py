"""Each streaming job must match its reference SQL regardless of batching, arrival order and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.building import (
    HEADER,
    NOON,
    csv_text,
    json_text,
    line,
    payment,
    get_total_input_rows,
    write_file,
)
from tests.comparing import assert_matches_sql, collect_rows
from tests.stopping import stop_at_commit
from tillsift.plain_sql import load_sql
from tillsift.sources.feeds import stream_order_lines, stream_payments
from tillsift.sources.tables import TABLE_SCHEMAS, read_table
from tillsift.streaming.bursts import DeclineBursts
from tillsift.streaming.payments import OrderPaymentState, PaymentIngest
from tillsift.streaming.rates import DeclineRateMonitor
from tillsift.streaming.reports import BothFeedsReport, NewPaymentsReport
from tillsift.streaming.timeouts import PaymentTimeouts

REPORT_SQL = load_sql("plans", "declined_legitimate_report")
PAYMENTS = ["pagamentos"]
BOTH = ["pedidos", "pagamentos"]
JOBS = {
    "ingest": (PaymentIngest, PAYMENTS, load_sql("streaming", "distinct_payments")),
    "state": (
        OrderPaymentState,
        PAYMENTS,
        load_sql("streaming", "order_payment_state"),
    ),
    "rates": (
        DeclineRateMonitor,
        PAYMENTS,
        load_sql("streaming", "decline_rate_windows"),
    ),
    "bursts": (DeclineBursts, PAYMENTS, load_sql("streaming", "decline_bursts")),
    "timeouts": (PaymentTimeouts, BOTH, load_sql("streaming", "payment_timeouts")),
    "both_feeds": (partial(BothFeedsReport, year=2025), BOTH, REPORT_SQL),
    "new_payments": (partial(NewPaymentsReport, year=2025), PAYMENTS, REPORT_SQL),
}


class StreamingJobHarness:
    """Feeds the tables to a job in three hash partitions, restarting the job on every run."""

    def __init__(self, spark, tables, folder, name):
        self.spark = spark
        self.tables = tables
        self.folder = folder
        self.make, self.feeds, self.statement = JOBS[name]
        self.fixed = (
            [read_table(spark, tables, "pedidos")] if name == "new_payments" else []
        )

    def deliver(self, partition):
        for feed in self.feeds:
            batch_df = read_table(self.spark, self.tables, feed).filter(
                pmod(F.hash("*"), lit(3)) == partition
            )
            batch_df.write.parquet(f"{self.folder}/{feed}", mode="append")

    def run(self):
        reader = self.spark.readStream.option("maxFilesPerTrigger", 1)
        streams = [
            reader.schema(TABLE_SCHEMAS[feed]).parquet(f"{self.folder}/{feed}")
            for feed in self.feeds
        ]
        self.make(self.spark, f"{self.folder}/job").run(*self.fixed, *streams)

    def check(self):
        assert_matches_sql(
            self.make(self.spark, f"{self.folder}/job").read(),
            self.statement,
            self.tables,
        )


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_across_batches_and_restart(spark, shop, tmp_path, name):
    harness = StreamingJobHarness(spark, shop, tmp_path, name)
    for partitions in ([2], [0, 1]):
        for partition in partitions:
            harness.deliver(partition)
        harness.run()
    harness.check()


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(unfriendly_spark, awkward_shop, tmp_path, name):
    harness = StreamingJobHarness(unfriendly_spark, awkward_shop, tmp_path, name)
    for partition in (0, 1):
        harness.deliver(partition)
    harness.run()
    # Deleting the second batch's commit file makes Spark treat it as incomplete and replay it.
    commit_files = [
        *tmp_path.glob("job/checkpoints/*/commits/1"),
        *tmp_path.glob("job/checkpoints/*/commits/.1.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    harness.run()
    harness.deliver(2)
    harness.run()
    harness.check()


@pytest.mark.parametrize(
    ("name", "commit"),
    [("ingest", 1), ("bursts", 2), ("timeouts", 2), ("timeouts", 3), ("both_feeds", 2)],
)
def test_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    spark, awkward_shop, tmp_path, name, commit
):
    harness = StreamingJobHarness(spark, awkward_shop, tmp_path, name)
    harness.deliver(0)
    harness.run()
    for partition in (1, 2):
        harness.deliver(partition)
    with stop_at_commit(commit), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        harness.run()
    harness.run()
    harness.check()


def test_alerts_fire_on_event_time_and_late_rows_update_or_retract_them(
    spark, tmp_path
):
    job = PaymentTimeouts(spark, f"{tmp_path}/job")

    def run_and_get_alerts(name, lines=(), payments=()):
        write_file(tmp_path / "lines" / f"{name}.csv.gz", HEADER, *map(csv_text, lines))
        write_file(tmp_path / "payments" / f"{name}.json.gz", *map(json_text, payments))
        job.run(
            stream_order_lines(spark, f"{tmp_path}/lines"),
            stream_payments(spark, f"{tmp_path}/payments"),
        )
        return sorted(
            (order_id, deadline.isoformat())
            for order_id, _, deadline in collect_rows(job.read())
        )

    deadline = "2025-03-04T12:00:00"
    assert (
        run_and_get_alerts("0", payments=[payment("b", True, at=deadline + ".000001")])
        == []
    )
    assert (
        run_and_get_alerts(
            "1", [line("a"), line("b"), line("c"), line(None, at="2025-03-04T11:59:59")]
        )
        == []
    )
    assert run_and_get_alerts("2", [line(None, at=deadline)], [payment("c", True)]) == [
        ("a", deadline),
        ("b", deadline),
    ]
    late_rows = [line("b", at="2025-02-01T00:00:00")], [payment("a", True, at=deadline)]
    assert run_and_get_alerts("3", *late_rows) == [("b", "2025-02-04T00:00:00")]


def alerted_orders(spark, folder, delivery, lines=(), payments=()) -> list[str]:
    """Write the input rows, restart the job, and return the IDs of orders with an alert."""
    write_file(folder / "lines" / f"{delivery}.csv.gz", HEADER, *map(csv_text, lines))
    write_file(folder / "payments" / f"{delivery}.json.gz", *map(json_text, payments))
    job = PaymentTimeouts(spark, f"{folder}/job")
    job.run(
        stream_order_lines(spark, f"{folder}/lines"),
        stream_payments(spark, f"{folder}/payments"),
    )
    return sorted(order_id for order_id, *_ in collect_rows(job.read()))


def test_orders_paid_on_arrival_are_not_rescanned(spark, tmp_path):
    paid_ids = [str(i) for i in range(1000)]
    lines = [
        *map(line, paid_ids),
        line("overdue", at="2025-02-01T00:00:00"),
        line("waiting"),
    ]
    payments = [payment(order_id, True) for order_id in paid_ids]
    input_rows_before = get_total_input_rows(spark)
    assert alerted_orders(spark, tmp_path, 0, lines, payments) == ["overdue"]
    assert (
        0
        < get_total_input_rows(spark) - input_rows_before - len(lines) - len(payments)
        < len(paid_ids)
    )


def test_late_rows_update_paid_overdue_and_pending_orders(spark, tmp_path):
    run_and_get_alerts = partial(alerted_orders, spark, tmp_path)
    old_timestamp = "2025-02-01T00:00:00"
    invalid_lines = [
        line(None, at=old_timestamp),
        line("untimed", at=None),
        line("untimed", at="soon"),
    ]
    lines = [
        line("paid"),
        line("overdue", at=old_timestamp),
        line("waiting"),
        line("never paid"),
        *invalid_lines,
    ]
    assert run_and_get_alerts(
        0, lines * 2, [payment("paid", True), payment(None, True)] * 2
    ) == ["overdue"]
    assert run_and_get_alerts(1) == ["overdue"]

    approvals = [
        payment("overdue", True, at=old_timestamp),
        payment("waiting", True),
        payment("never paid", True, at=None),
    ]
    assert run_and_get_alerts(2, [line("paid", at=old_timestamp)], approvals) == [
        "paid"
    ]
    later_lines = [line("untimed", at=NOON), line(None, at="2025-04-01T00:00:00")]
    assert run_and_get_alerts(3, later_lines) == ["never paid", "paid", "untimed"]


def test_late_decline_merges_two_bursts(spark, tmp_path):
    job = DeclineBursts(spark, f"{tmp_path}/job")

    def run_and_get_bursts(*minutes):
        declines = [
            json_text(payment("a", at=f"2025-03-01T12:{minute:02d}:00"))
            for minute in minutes
        ]
        write_file(tmp_path / "in" / f"{minutes[0]}.json", *declines)
        job.run(stream_payments(spark, f"{tmp_path}/in"))
        return sorted(
            (start.minute, end.minute, attempts)
            for _, start, end, attempts, _ in collect_rows(job.read())
        )

    assert run_and_get_bursts(0, 1, 2, 12, 13, 14) == [(0, 2, 3), (12, 14, 3)]
    assert run_and_get_bursts(7, 2) == [(0, 14, 7)]


def test_continuous_monitor_quarantines_late_and_untimestamped_payments(
    spark, tmp_path
):
    event_times = {
        "future": "2030-06-01T00:00:00",
        "week": "2025-03-02T00:00:00",
        "late": "2025-03-01T23:59:59",
        "untimed": "",
    }
    (tmp_path / "in").mkdir()
    job = DeclineRateMonitor(spark, f"{tmp_path}/job", every="200 milliseconds")
    queries = job.start(stream_payments(spark, f"{tmp_path}/in", dated=True))
    try:
        for order_id, event_time in event_times.items():
            staging_file = tmp_path / "draft.json"
            write_file(staging_file, json_text(payment(order_id, at=event_time)))
            staging_file.rename(
                tmp_path / "in" / f"pagamentos-2025-03-09-{order_id}.json"
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert sorted(collect_rows(job.set_aside().select("id_pedido", "reason"))) == [
        ("late", "late"),
        ("untimed", "untimed"),
    ]
    assert sorted(row[0].year for row in collect_rows(job.read())) == [
        2025,
        2025,
        2030,
        2030,
    ]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert any(
        key.startswith("rocksdb")
        for key in queries[0].recentProgress[-1].stateOperators[0].customMetrics
    )
