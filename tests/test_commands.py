"""End-to-end tests of the CLI commands, from input files to exported results.

All records, including the malformed ones, are synthetic.
"""

from datetime import date
from pathlib import Path

import pytest

from tests.building import HEADER, csv_text, json_text, line, payment, write_file
from tests.comparing import collect_rows
from tillsift import cli, commands

# In the second delivery, order `a` gets a late-arriving line and is paid, and `b` arrives after its payment.
DELIVERIES = {
    "2025-03-01": ([line("a", 4.0)], [payment("a"), payment("b")]),
    "2025-03-09": (
        [line("a", 1.0), line("b", 7.0), line("c", at="2025-03-09T00:00:00")],
        [payment("a", True, at="2025-03-02T00:00:00")],
    ),
}
EXPECTED_REPORT_ROWS = [("a", 5.0), ("b", 7.0)]


class Terminal:
    """Runs CLI commands, expanding `@` to the test's temporary directory."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark, self.folder = spark, base_dir

    def status(self, command: str) -> int:
        return cli.main(
            [arg.replace("@", f"{self.folder}/") for arg in command.split()],
            {},
            self.spark,
        )

    def run(self, *command_lines: str) -> None:
        assert [self.status(command) for command in command_lines] == [0] * len(
            command_lines
        )

    def rows(self, name: str, *columns: str) -> list[tuple]:
        return sorted(
            collect_rows(
                self.spark.read.parquet(f"{self.folder}/{name}").select(*columns)
            )
        )

    def report(self, name: str) -> list[tuple]:
        return self.rows(name, "id_pedido", "valor_total_pedido")


@pytest.fixture
def terminal(spark, tmp_path) -> Terminal:
    for day, (lines, payments) in DELIVERIES.items():
        write_file(
            tmp_path / f"orders/pedidos-{day}.csv.gz", HEADER, *map(csv_text, lines)
        )
        write_file(
            tmp_path / f"payments/pagamentos-{day}.json.gz", *map(json_text, payments)
        )
    return Terminal(spark, tmp_path)


@pytest.fixture
def loaded(terminal) -> Terminal:
    terminal.run("load pedidos @orders @tables", "load pagamentos @payments @tables")
    return terminal


@pytest.mark.parametrize("command", commands.COMMANDS)
def test_help_includes_command_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert " ".join(command.__doc__.split()) in " ".join(
        capsys.readouterr().out.split()
    )


def test_reload_overwrites_only_matching_date_partition(loaded, tmp_path):
    write_file(
        tmp_path / "orders/pedidos-2025-03-09.csv.gz",
        HEADER,
        csv_text(line("corrected")),
    )
    loaded.run("load pedidos @orders/*-03-09* @tables")
    stored_rows = loaded.rows("tables/pedidos.parquet", "id_pedido", "data_arquivo")
    assert stored_rows == [("a", date(2025, 3, 1)), ("corrected", date(2025, 3, 9))]


def test_load_fails_on_file_without_delivery_date(loaded, tmp_path):
    write_file(tmp_path / "orders/undated.csv", HEADER, csv_text(line("x")))
    assert loaded.status("load pedidos @orders @tables") == cli.RUN_FAILED
    assert len(loaded.rows("tables/pedidos.parquet", "id_pedido")) == 4


def test_raw_lines_can_be_loaded_and_audited(terminal):
    terminal.run(
        "load pedidos_csv @orders @tables",
        "query order_header_audit @tables --output @audit",
    )
    assert terminal.rows("audit", "verdict", "record_count") == [("ok", 1), ("ok", 3)]


def test_screen_ingest_and_tolerant_report_handle_malformed_records(terminal, tmp_path):
    write_file(
        tmp_path / "orders/pedidos-2025-03-10.csv.gz",
        HEADER,
        "a;b",
        csv_text(line("d")),
    )
    terminal.run("screen orders @orders @kept @rejects")
    assert len(terminal.rows("kept", "id_pedido")) == 4
    assert terminal.rows("rejects", "malformed_records") == [(1,)]

    terminal.run(
        *["ingest orders @orders @typed"] * 2,
        "export ingest-orders @typed --output @records",
    )
    faults = collect_rows(
        terminal.spark.read.parquet(f"{tmp_path}/records").select("fault", "texto")
    )
    assert len(faults) == 6 and set(faults) == {(None, None), ("fields", "a;b")}

    terminal.run("tolerant-report @orders @payments @store @report")
    assert terminal.report("report") == EXPECTED_REPORT_ROWS


def test_merge_catches_up_with_repeated_and_out_of_order_dates(loaded):
    loaded.run("merge @tables @store 2025-03-05", "export merge @store --output @early")
    assert loaded.report("early") == [("a", 4.0)]
    loaded.run(
        *[f"merge @tables @store 2025-03-{day}" for day in ("09", "09", "01", "20")]
    )
    loaded.run("export merge @store --output @late")
    assert loaded.report("late") == EXPECTED_REPORT_ROWS


def test_reports_can_be_published_and_backfilled(loaded):
    loaded.run(
        "publish @tables @published", "export publish @published --output @edition"
    )
    loaded.run("backfill @tables @years", "backfill @tables @years --year 2025")
    assert loaded.report("edition") == loaded.report("years") == EXPECTED_REPORT_ROWS


def test_report_can_be_published_from_history(loaded):
    loaded.run("history @tables @history 2025-03-01 2025-03-09")
    loaded.run(
        "publish @tables @store --from-history @history",
        "export publish @store --output @edition",
    )
    assert loaded.report("edition") == EXPECTED_REPORT_ROWS


def test_export_fails_on_missing_store(terminal, tmp_path):
    assert terminal.status("export merge @nowhere --output @report") == cli.BAD_SETTINGS
    assert not (tmp_path / "report").exists()


def test_history_and_latest_accept_date_range(loaded):
    loaded.run("history @tables @history 2025-03-02 2025-03-09")
    assert loaded.rows("history", "id_pedido") == [("a",), ("b",), ("c",)]
    loaded.run(
        "latest @tables @store 2025-03-01 2025-03-09",
        "export latest @store --output @latest",
    )
    assert loaded.rows("latest", "id_pedido", "status") == [("a", True), ("b", False)]


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("payment-ingest", 3),
        ("order-state", 2),
        ("decline-rates", 4),
        ("decline-bursts", 0),
        ("payment-timeouts", 1),
        ("new-payments-report", 2),
        ("both-feeds-report", 2),
    ],
)
def test_streaming_jobs_process_input_files(terminal, job, rows):
    terminal.run(f"stream {job} @payments @store --orders @orders --batch-bytes 100000")
    terminal.run(f"export {job} @store --output @result")
    assert len(terminal.rows("result", "*")) == rows


def test_both_feeds_stream_requires_orders_path(terminal):
    assert (
        terminal.status("stream both-feeds-report @payments @store") == cli.BAD_SETTINGS
    )


def test_trained_classifier_scores_orders_without_payments(loaded):
    loaded.run(
        "train fraud @tables @model 2025-03-08",
        "score @tables @model 2025-03-09 @scores",
    )
    ((order_id, probability),) = loaded.rows("scores", "*")
    assert order_id == "c" and 0 < probability < 1
