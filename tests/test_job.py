"""Tests for the batch report job, its save modes and the CLI."""

import os
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.building import (
    HEADER,
    csv_text,
    get_parquet_mtimes,
    json_text,
    line,
    payment,
    get_total_input_rows,
    write_file,
)
from tests.comparing import assert_same_rows, collect_rows
from tillsift import (
    ReportJob,
    cli,
    declined_legitimate_report,
    read_report,
    write_report,
)
from tillsift.schemas import REPORT_SCHEMA
from tillsift.sources.tables import read_feeds


@pytest.fixture
def environment(tmp_path) -> dict[str, str]:
    lines = [line("new", 4.0), line("old", at="2024-12-31T23:30:00")]
    write_file(tmp_path / "pedidos-2025-03-01.csv.gz", HEADER, *map(csv_text, lines))
    write_file(
        tmp_path / "pedidos-2025-03-02.csv.gz", HEADER, csv_text(line("new", 1.5))
    )
    write_file(
        tmp_path / "pagamentos-2025-03-01.json.gz",
        json_text(payment("new")),
        json_text(payment("old")),
    )
    return {
        "PEDIDOS_INPUT_PATH": f"{tmp_path}/*.csv.gz",
        "PAGAMENTOS_INPUT_PATH": f"{tmp_path}/*.json.gz",
        "OUTPUT_PATH": f"{tmp_path}/report",
    }


def read_output_ids(spark, environment) -> list[str]:
    return sorted(
        row[0] for row in collect_rows(read_report(spark, environment["OUTPUT_PATH"]))
    )


def test_default_run_overwrites_2025_report(spark, environment):
    assert [cli.main([], environment, spark) for _ in range(2)] == [0, 0]
    assert collect_rows(read_report(spark, environment["OUTPUT_PATH"])) == [
        ("new", "SP", "PIX", 5.5, datetime(2025, 3, 1, 12))
    ]


@pytest.mark.parametrize(
    ("mode", "kept"),
    [("overwrite", ["new"]), ("Append", ["new", "old"]), ("ignore", ["old"])],
)
def test_save_modes(spark, environment, mode, kept):
    ReportJob.from_settings(environment | {"REPORT_YEAR": "2024"}).run(spark)
    ReportJob.from_settings(environment | {"WRITE_MODE": mode}).run(spark)
    assert read_output_ids(spark, environment) == kept


@pytest.mark.parametrize("mode", ["error", "errorifexists"])
def test_error_mode_leaves_existing_output_unchanged(
    spark, environment, tmp_path, mode
):
    ReportJob.from_settings(environment).run(spark)
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ReportJob.from_settings(environment | {"WRITE_MODE": mode}).run(spark)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_empty_report_preserves_schema(spark, environment):
    ReportJob.from_settings(environment | {"REPORT_YEAR": "1999"}).run(spark)
    report_df = spark.read.parquet(environment["OUTPUT_PATH"])
    assert report_df.schema == REPORT_SCHEMA and report_df.count() == 0


@pytest.mark.parametrize(
    "wrong",
    [
        {"REPORT_YEAR": "2025.0"},
        {"REPORT_YEAR": ""},
        {"WRITE_MODE": "merge"},
        {"OUTPUT_PATH": ""},
    ],
)
def test_invalid_settings_are_rejected_before_writing(
    spark, environment, tmp_path, wrong
):
    assert cli.main(["report"], environment | wrong, spark) == cli.BAD_SETTINGS
    assert not (tmp_path / "report").exists()


def test_failed_run_returns_error_code_and_preserves_previous_report(
    spark, environment, tmp_path
):
    assert cli.main([], environment, spark) == 0
    assert (
        cli.main([], environment | {"PEDIDOS_INPUT_PATH": f"{tmp_path}/none-*"}, spark)
        == cli.RUN_FAILED
    )
    # Synthetic record with a malformed field that the report does not use.
    write_file(
        tmp_path / "pagamentos-2025-03-02.json.gz",
        '{"status": true, "valor_pagamento": "much"}',
    )
    assert cli.main([], environment, spark) == cli.RUN_FAILED
    assert read_output_ids(spark, environment) == ["new"]


# Synthetic malformed records that Spark's built-in parsers would accept.
@pytest.mark.parametrize(
    ("name", "record"),
    [
        ("more.json.gz", json_text(payment("old")) + json_text(payment("new"))),
        ("more.json.gz", json_text(payment("new")) + '{"id_pedido": "cut'),
        ("more.json.gz", json_text(payment("new", amount="NaN"))),
        ("more.csv.gz", f"{HEADER}\n{csv_text(line('new', '1.5d'))}"),
        ("more.csv.gz", f"{HEADER}\n{csv_text(line('new', 'Inf'))}"),
    ],
)
def test_run_fails_on_malformed_records_that_spark_accepts(
    spark, environment, tmp_path, name, record
):
    write_file(tmp_path / name, record)
    with pytest.raises(Exception, match=f"MALFORMED_RECORD_IN_PARSING.*{name}"):
        ReportJob.from_settings(environment).run(spark)
    assert not (tmp_path / "report").exists()


@pytest.mark.parametrize("last", ["a;b", csv_text(line("a", at="soon"))])
def test_all_order_lines_are_validated_even_without_declines(
    spark, environment, tmp_path, last
):
    ReportJob.from_settings(environment).run(spark)
    write_file(
        tmp_path / "pagamentos-2025-03-01.json.gz", json_text(payment("new", True))
    )
    write_file(tmp_path / "long.csv.gz", HEADER, *[csv_text(line("a"))] * 400_000, last)
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING|Not a yyyy"):
        ReportJob.from_settings(environment).run(spark)
    assert read_output_ids(spark, environment) == ["new"]


def test_run_logs_input_counts_and_writes_manifest(
    spark, environment, tmp_path, caplog
):
    write_file(tmp_path / "only header+1.csv.gz", HEADER)
    with caplog.at_level("INFO", "tillsift"):
        ReportJob.from_settings(
            environment | {"MANIFEST_PATH": f"{tmp_path}/manifest"}
        ).run(spark)
    assert (
        "*.csv.gz matches 3 files" in caplog.text
        and "Read 3 order lines and 2 payments" in caplog.text
    )
    assert sorted(collect_rows(spark.read.parquet(f"{tmp_path}/manifest"))) == [
        ("pagamentos", "pagamentos-2025-03-01.json.gz", 2, 1),
        ("pedidos", "only header+1.csv.gz", 0, 0),
        ("pedidos", "pedidos-2025-03-01.csv.gz", 2, 1),
        ("pedidos", "pedidos-2025-03-02.csv.gz", 1, 1),
        ("report", None, 1, None),
    ]


def test_manifest_does_not_rescan_input(spark, environment, tmp_path):
    lines = [line(str(i), at="2024-05-01T00:00:00") for i in range(1000)] + [
        line("new")
    ] * 1000
    approvals = [payment(str(i), True) for i in range(1000)]
    write_file(tmp_path / "more.csv.gz", HEADER, *map(csv_text, lines))
    write_file(tmp_path / "more.json.gz", *map(json_text, approvals))
    input_rows_before = get_total_input_rows(spark)
    ReportJob.from_settings(
        environment | {"MANIFEST_PATH": f"{tmp_path}/manifest"}
    ).run(spark)
    assert (
        0
        < get_total_input_rows(spark) - input_rows_before - len(lines) - len(approvals)
        < 100
    )


def test_manifest_counts_edge_case_and_duplicate_records_without_changing_report(
    spark, environment, tmp_path
):
    lines = [
        line(None),
        line("new", at=None),
        line("new", 2.0, 3),
        line("new", None, uf=None),
        line("x", float("nan")),
    ]
    payments = [
        payment(None),
        payment("new", None),
        payment("new", fraud=None),
        payment("x", method=None),
    ]
    write_file(tmp_path / "odd.csv.gz", HEADER, *map(csv_text, lines * 2))
    write_file(tmp_path / "odd.json.gz", *map(json_text, payments * 3), "{}")
    ReportJob.from_settings(environment).run(spark)
    expected = collect_rows(read_report(spark, environment["OUTPUT_PATH"]))

    ReportJob.from_settings(
        environment | {"MANIFEST_PATH": f"{tmp_path}/manifest"}
    ).run(spark)
    assert_same_rows(
        collect_rows(read_report(spark, environment["OUTPUT_PATH"])), expected
    )
    assert set(collect_rows(spark.read.parquet(f"{tmp_path}/manifest"))) >= {
        ("pagamentos", "odd.json.gz", 13, 3),
        ("pedidos", "odd.csv.gz", 10, 6),
        ("report", None, 5, None),
    }


def test_manifest_counts_and_validates_all_lines_when_payments_are_empty(
    spark, environment, tmp_path
):
    job = ReportJob.from_settings(
        environment | {"MANIFEST_PATH": f"{tmp_path}/manifest"}
    )
    write_file(tmp_path / "pagamentos-2025-03-01.json.gz")
    job.run(spark)
    assert [
        row[2:] for row in sorted(collect_rows(spark.read.parquet(job.manifest)))
    ] == [(0, 0), (2, 0), (1, 0), (0, None)]

    mtimes_before = get_parquet_mtimes(tmp_path)
    # Synthetic line with a malformed timestamp and a null join key, so no payment can match it.
    write_file(tmp_path / "more.csv.gz", HEADER, csv_text(line(None, at="soon")))
    with pytest.raises(Exception, match="Not a yyyy"):
        job.run(spark)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_report_is_globally_sorted_across_part_files(unfriendly_spark, shop, tmp_path):
    write_report(
        declined_legitimate_report(*read_feeds(unfriendly_spark, shop), 2025),
        str(tmp_path),
    )
    parts = [
        collect_rows(pq.read_table(path))
        for path in sorted(get_parquet_mtimes(tmp_path))
    ]
    sort_keys = [
        (uf is not None, uf or "", method is not None, method or "", created_at)
        for part in parts
        for _, uf, method, _, created_at in part
    ]
    assert len(parts) > 1 and sort_keys == sorted(sort_keys)


def test_queries_can_be_listed_and_run(spark, shop, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "lost_orders" in capsys.readouterr().out
    arguments = [
        "query",
        "lost_orders",
        shop,
        "--year",
        "2024",
        "--output",
        f"{tmp_path}/lost",
    ]
    assert cli.main(arguments, {}, spark) == 0
    assert {
        row[2].year for row in collect_rows(spark.read.parquet(f"{tmp_path}/lost"))
    } == {2024}
    assert cli.main(arguments, {}, spark) == cli.RUN_FAILED
    assert cli.main(["query", "no_such_query", shop], {}, spark) == cli.BAD_SETTINGS
    assert (
        cli.main(["query", "split_orders", shop, "--year", "2024"], {}, spark)
        == cli.BAD_SETTINGS
    )


def test_module_entry_point_is_independent_of_system_time_zone(spark, environment):
    env_overrides = {
        "REPORT_YEAR": "2024",
        "TZ": "Asia/Tokyo",
        "SPARK_MASTER": "local[2]",
        "SPARK_UI_ENABLED": "false",
    }
    command = [sys.executable, "-m", "tillsift"]
    subprocess.run(
        command,
        env=os.environ | environment | env_overrides,
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=180,
    )
    assert collect_rows(read_report(spark, environment["OUTPUT_PATH"])) == [
        ("old", "SP", "PIX", 10.0, datetime(2024, 12, 31, 23, 30))
    ]
