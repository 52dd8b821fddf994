"""Tests for the strict file readers. The malformed records are synthetic."""

from datetime import date
from math import nan

import pytest
from pyspark.errors import AnalysisException

from tests.building import (
    HEADER,
    NOON,
    csv_text,
    json_text,
    line,
    payment,
    settings,
    write_file,
)
from tests.comparing import assert_same_rows, collect_rows
from tillsift import read_order_lines, read_payments
from tillsift.sources.raw_lines import read_raw_lines


def test_order_reader_maps_fields_by_position_and_preserves_text(spark, tmp_path):
    records = [f'a;"TV 32\\"; KIT";12;2;{NOON}; sp;{2**40}', ';"";NaN;;;;', ""]
    actual = collect_rows(
        read_order_lines(
            spark,
            write_file(
                tmp_path / "a.csv.gz", "any;names;at;all;will;do;here", *records
            ),
        )
    )
    assert_same_rows(
        actual,
        [
            ("a", 'TV 32"; KIT', 12.0, 2, NOON, " sp", 2**40),
            (None, None, nan, None, None, None, None),
        ],
    )


def test_payment_keys_are_case_sensitive_and_optional(spark, tmp_path):
    records = [
        '{"id_pedido": 5, "valor_pagamento": 3, "STATUS": true, "extra": [1]}',
        '[{"avaliacao_fraude": {"fraude": true}}, {}]',
    ]
    assert collect_rows(
        read_payments(spark, write_file(tmp_path / "a.json", *records))
    ) == [
        ("5", None, 3.0, None, None, None),
        (None, None, None, None, None, {"fraude": True, "score": None}),
        (None,) * 6,
    ]


@pytest.mark.parametrize(
    "record",
    [
        "a;p;1,5;1;t;SP;1",
        "a;p;1;2.0;t;SP;1",
        "a;p;1;1;t;SP;nobody",
        "a;p;1;1;t;SP",
        "a;p;1;1;t;SP;1;x",
    ],
)
def test_malformed_order_fails_despite_filter_and_column_pruning(
    spark, tmp_path, record
):
    lines_df = read_order_lines(spark, write_file(tmp_path / "a.csv", HEADER, record))
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        lines_df.filter("id_pedido = 'other'").count()


@pytest.mark.parametrize(
    "record",
    [
        '{"status": true, "valor_pagamento": "49,90"}',
        '{"status": "false"}',
        '{"status": tr',
        "oops",
    ],
)
def test_malformed_payment_fails_despite_filter_and_column_pruning(
    spark, tmp_path, record
):
    payments_df = read_payments(spark, write_file(tmp_path / "a.json", record))
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        payments_df.filter("NOT status").count()


def test_header_validation_is_opt_in(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv",
        HEADER.replace("id_pedido;produto", "produto;id_pedido"),
        csv_text(line("a")),
    )
    assert read_order_lines(spark, path).count() == 1
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_order_lines(spark, path, enforceSchema=False).count()


def test_reader_accepts_file_directory_uri_glob_or_multiple_paths(spark, tmp_path):
    first_path = write_file(
        tmp_path / "in" / "pagamentos-2025-10-01.json.gz", json_text(payment("a"))
    )
    second_path = write_file(
        tmp_path / "in" / "pagamentos-2025-11-02.json", *[json_text(payment("b"))] * 2
    )
    expected_counts = {
        first_path: 1,
        str(tmp_path / "in"): 3,
        (tmp_path / "in").as_uri(): 3,
        f"{tmp_path}/*/pagamentos-2025-1[12]-*": 2,
    }
    assert {
        path: read_payments(spark, path).count() for path in expected_counts
    } == expected_counts
    assert read_payments(spark, (first_path, second_path)).count() == 3


def test_reader_skips_files_outside_glob_and_parses_date_from_path(spark, tmp_path):
    input_dir = tmp_path / "pagamentos-1999-01-01"
    write_file(input_dir / "pagamentos-2025-10-01.json.gz", json_text(payment("a")))
    write_file(input_dir / "pagamentos-2025-09-30.json.gz", "oops")
    payments_df = read_payments(
        spark, f"{input_dir}/pagamentos-2025-1[0-2]-*", dated=True
    )
    assert collect_rows(payments_df.select("id_pedido", "data_arquivo")) == [
        ("a", date(2025, 10, 1))
    ]


@pytest.mark.parametrize("read", [read_order_lines, read_payments, read_raw_lines])
def test_reader_raises_when_path_matches_no_files(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, f"{tmp_path}/*.gz")
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path))


def test_raw_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    raw_lines = [
        "" if line_number % 10 == 0 else f"text {line_number}"
        for line_number in range(1, 501)
    ]
    for name in ("plain.txt", "packed.txt.gz"):
        write_file(tmp_path / name, *raw_lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = collect_rows(read_raw_lines(spark, str(tmp_path)))
    expected = [
        (name, line_number, text)
        for name in ("plain.txt", "packed.txt.gz")
        for line_number, text in enumerate(raw_lines, 1)
    ]
    assert_same_rows(
        [
            (path.rsplit("/", 1)[1], line_number, text)
            for path, line_number, text in actual
        ],
        expected,
    )
