"""Tests for raw record and file validation. The malformed lines are synthetic."""

import json
import time

from tests.building import (
    HEADER,
    NOON,
    csv_text,
    get_parquet_mtimes,
    json_text,
    line,
    payment,
    make_raw_lines_df,
    write_file,
)
from tests.comparing import assert_same_rows, collect_rows
from tillsift.plans.ingestion import (
    IngestedOrderLines,
    IngestedPayments,
    write_tolerant_report,
)
from tillsift.quality.files import order_header_audit, payment_key_drift
from tillsift.sources.feeds import read_order_lines, read_payments
from tillsift.sources.order_records import parse_order_records
from tillsift.sources.payment_records import parse_payment_records
from tillsift.sources.raw_lines import read_raw_lines
from tillsift.sources.screening import screen_order_files, screen_payment_files
from tillsift.sources.sinks import read_report

ORDER_VALIDATION_CASES = {
    f'"a";"x;\\"y";"1.5";"2";"{NOON}";"";"{2**63 - 1}"': None,
    f"a;;NaN;-1;{NOON};;": None,
    f"#a;p;1.0E7;+1;{NOON};SP;1": None,
    f"a;p;1;1;{NOON};SP": "fields",
    f"a;p;x;1;{NOON};SP;1;": "fields",
    f'a;"p;1;1;{NOON};SP;1': "fields",
    ";p;1,5;1;;SP;1": "number",
    f"a;p;1.5d;1;{NOON};SP;1": "number",
    f"a;p;Infinity;1;{NOON};SP;1": "number",
    f"a;p;1;2.0;{NOON};SP;1": "number",
    f"a;p;1; 2;{NOON};SP;1": "number",
    f"a;p;1;1;{NOON};SP;{2**63}": "number",
    f"a;p;.5;{-(2**63)};{NOON};SP;000{2**63 - 8}": None,
    f"a;p;1;{-(2**63) - 1};{NOON};SP;0": "number",
    f"a;p;1;-;{NOON};SP;0": "number",
    f'a;p;1;1";{NOON};SP;0': "number",
    HEADER: "number",
    '"";p;1;1;soon;SP;1': "missing",
    ";;;;;;": "missing",
    f"a;p;1;1;{NOON}.5;SP;1": "time",
    "a;p;1;1;2025-02-29T00:00:00;SP;1": "time",
}
PAYMENT_VALIDATION_CASES = {
    ' {"id_pedido": {"a": 1}, "valor_pagamento": 1e2, "avaliacao_fraude": null, "unparsed": 1} ': None,
    '{"STATUS": "yes", "avaliacao_fraude": {"model": []}}': None,
    '{"status": "false"}': "type",
    '{"status": 0}': "type",
    '{"valor_pagamento": "12"}': "type",
    '{"valor_pagamento": "NaN"}': "type",
    '{"avaliacao_fraude": []}': "type",
    '{"avaliacao_fraude": ""}': "type",
    '[{"id_pedido": "a"}, {"avaliacao_fraude": {"score": true}}]': "type",
    '{"status": "false"': "syntax",
    '{"id_pedido": "a"} tail': "syntax",
    '{"id_pedido": "a"}{"id_pedido": "b"}': "syntax",
    '{"id_pedido": "a"}}': "syntax",
    '{"id_pedido": "a"}, "more": {}': "syntax",
    '[{"id_pedido": "a"}], "more": []': "syntax",
    '{"id_pedido": "a"}, {"id_pedido": "b"}': "syntax",
    '{"id_pedido": "a"}], "more": [{}': "syntax",
    '{"valor_pagamento": NaN}': "syntax",
    "{'id_pedido': 'a'}": "syntax",
    '[{"status": "x"}, null]': "syntax",
    "[[{}]]": "syntax",
    "[{},]": "syntax",
    '"id_pedido": "a",': "syntax",
    "null": "syntax",
    "12": "syntax",
}


def test_order_parser_reports_first_validation_error(spark):
    parsed_df = parse_order_records(
        make_raw_lines_df(spark, file=ORDER_VALIDATION_CASES)
    )
    assert (
        dict(collect_rows(parsed_df.select("texto", "fault"))) == ORDER_VALIDATION_CASES
    )


def test_order_parser_flags_concatenated_records_and_preserves_large_quoted_field(
    spark,
):
    concatenated_records = csv_text(line("a")) * 50_000
    product = 'x";' * 300_000
    parsed_df = parse_order_records(
        make_raw_lines_df(
            spark, file=[concatenated_records, csv_text(line("b", product=product))]
        )
    )
    assert collect_rows(parsed_df.select("fault", "produto")) == [
        ("fields", None),
        (None, product),
    ]


def test_payment_parser_reports_validation_error_per_line(spark):
    parsed_df = parse_payment_records(
        make_raw_lines_df(spark, file=PAYMENT_VALIDATION_CASES)
    )
    assert_same_rows(
        collect_rows(parsed_df.select("texto", "fault")),
        list(PAYMENT_VALIDATION_CASES.items()),
    )


def test_order_ingestion_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    first_file_lines = [
        "",
        HEADER,
        csv_text(line("a")),
        " \t",
        "a;b",
        csv_text(line("a")),
    ]
    IngestedOrderLines(spark, str(tmp_path)).load(
        make_raw_lines_df(spark, first=first_file_lines, blank=[""])
    )
    mtimes_before = get_parquet_mtimes(tmp_path)

    store = IngestedOrderLines(spark, str(tmp_path))
    store.load(make_raw_lines_df(spark, first=first_file_lines, blank=[""]))
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    store.load(
        make_raw_lines_df(
            spark,
            first=first_file_lines,
            second=[csv_text(line("taken as header")), csv_text(line("b"))],
        )
    )
    assert_same_rows(
        [row[:3] for row in collect_rows(store.accepted())],
        [("first", 3, "a"), ("first", 6, "a"), ("second", 2, "b")],
    )
    assert collect_rows(store.quarantine()) == [("first", 5, "fields", "a;b")]
    assert sorted(collect_rows(store.files())) == [("blank",), ("first",), ("second",)]


def test_payment_array_elements_are_indexed_and_validated_individually(spark, tmp_path):
    json_array = json.dumps(
        [{"status": True}, {"id_pedido": 12, "forma_pagamento": "Cartão"}]
    )
    store = IngestedPayments(spark, str(tmp_path))
    for _ in range(2):
        store.load(make_raw_lines_df(spark, file=[json_array, "[]", "oops"]))
    assert [row[:5] for row in collect_rows(store.accepted())] == [
        ("file", 1, 2, "12", "Cartão")
    ]
    assert_same_rows(
        collect_rows(store.quarantine()),
        [("file", 1, 1, "missing", json_array), ("file", 3, 1, "syntax", "oops")],
    )


def test_tolerant_report_quarantines_malformed_records_instead_of_failing(
    spark, tmp_path
):
    orders_path = write_file(
        tmp_path / "o.csv.gz",
        HEADER,
        csv_text(line("a", 3.0)),
        csv_text(line("a", customer="nobody")),
    )
    payments_path = write_file(
        tmp_path / "p.json.gz",
        "{",
        json_text(payment("a")),
        json_text(payment("a", amount="ten")),
    )
    store_path = f"{tmp_path}/store"
    output_path = f"{tmp_path}/report"
    write_tolerant_report(
        read_raw_lines(spark, orders_path),
        read_raw_lines(spark, payments_path),
        store_path,
        output_path,
        2025,
    )
    assert [row[:4] for row in collect_rows(read_report(spark, output_path))] == [
        ("a", "SP", "PIX", 3.0)
    ]
    assert IngestedOrderLines(spark, f"{store_path}/pedidos").quarantine().count() == 1
    assert IngestedPayments(spark, f"{store_path}/pagamentos").quarantine().count() == 2


def strip_directories(rows: list[tuple]) -> list[tuple]:
    return sorted((path.rsplit("/", 1)[1], *rest) for path, *rest in rows)


def test_screening_rejects_only_order_files_with_malformed_records(spark, tmp_path):
    valid_record = csv_text(line("a"))
    write_file(
        tmp_path / "in/good.csv.gz",
        " ",
        HEADER,
        valid_record,
        "",
        valid_record,
        csv_text(line(None, at="soon")),
    )
    write_file(tmp_path / "in/long.csv.gz", HEADER, valid_record, valid_record + ";x")
    write_file(
        tmp_path / "in/both.csv",
        HEADER,
        "a;b",
        valid_record,
        csv_text(line("a", customer="nobody")),
    )
    accepted_df = screen_order_files(spark, f"{tmp_path}/in", f"{tmp_path}/rejects")
    assert strip_directories(
        collect_rows(accepted_df.select("arquivo", "data_criacao"))
    ) == [("good.csv.gz", created_at) for created_at in (NOON, NOON, "soon")]
    rejected_files = strip_directories(
        collect_rows(spark.read.parquet(f"{tmp_path}/rejects"))
    )
    assert rejected_files == [
        ("both.csv", 2, ["fields", "number"]),
        ("long.csv.gz", 1, ["fields"]),
    ]


def test_screening_rejects_only_payment_files_with_malformed_lines(spark, tmp_path):
    write_file(tmp_path / "in/good.json.gz", json_text(payment("a")), "", "{}")
    write_file(
        tmp_path / "in/bad.json.gz",
        json_text(payment("b")),
        json_text(payment("c", score="low")),
    )
    accepted_df = screen_payment_files(
        spark, f"{tmp_path}/in/*.gz", f"{tmp_path}/rejects"
    )
    assert_same_rows(
        collect_rows(accepted_df.select("id_pedido", "score")),
        [("a", 0.1), (None, None)],
    )
    assert strip_directories(
        collect_rows(spark.read.parquet(f"{tmp_path}/rejects"))
    ) == [("bad.json.gz", 1, ["type"])]


def test_screening_rejects_only_file_with_missing_newlines(spark, tmp_path):
    write_file(tmp_path / "in/good.csv.gz", HEADER, csv_text(line("a")))
    write_file(tmp_path / "in/runaway.csv.gz", HEADER, csv_text(line("b")) * 50_000)
    assert [
        row[1]
        for row in collect_rows(
            screen_order_files(spark, f"{tmp_path}/in", f"{tmp_path}/rejects")
        )
    ] == ["a"]
    assert strip_directories(
        collect_rows(spark.read.parquet(f"{tmp_path}/rejects"))
    ) == [("runaway.csv.gz", 1, ["fields"])]


def test_all_order_readers_preserve_special_characters(spark, tmp_path):
    products = [
        "a\uffffb",
        "\0x\0",
        " padded ",
        'say "hi"; \\ bye',
        "back\\",
        "a,b",
        "x\u2028;",
        "#",
        "😀",
    ]
    raw_lines = [
        HEADER,
        *(csv_text(line(product, product=product)) for product in products),
    ]
    path = write_file(tmp_path / "in.csv.gz", *raw_lines)
    parsed_df = parse_order_records(make_raw_lines_df(spark, file=raw_lines[1:]))
    for df in (
        read_order_lines(spark, path),
        screen_order_files(spark, path, f"{tmp_path}/rejects"),
        parsed_df,
    ):
        assert_same_rows(
            collect_rows(df.select("id_pedido", "produto")),
            list(zip(products, products)),
        )


def test_all_payment_readers_preserve_order_id_text(spark, tmp_path):
    id_by_token = {
        token: token
        for token in ("1.50", "1e2", "-0", "12345678901234567890.5", "true", "[1]")
    }
    id_by_token |= {
        '"\\u00e9"': "é",
        json.dumps('"id_pedido": 1.0,'): '"id_pedido": 1.0,',
    }
    raw_lines = [
        f'{{"id_pedido" : {token} , "valor_pagamento": 1.50}}' for token in id_by_token
    ]
    path = write_file(tmp_path / "in.json.gz", *raw_lines)
    parsed_df = parse_payment_records(make_raw_lines_df(spark, file=raw_lines))
    for df in (
        read_payments(spark, path),
        screen_payment_files(spark, path, f"{tmp_path}/rejects"),
        parsed_df,
    ):
        assert_same_rows(
            collect_rows(df.select("id_pedido", "valor_pagamento")),
            [(id_, 1.5) for id_ in id_by_token.values()],
        )


def test_ingested_files_are_not_reread(spark, tmp_path):
    store = IngestedOrderLines(spark, f"{tmp_path}/store")
    for name in ("first one", "second"):
        path = tmp_path / f"in/{name}.csv.gz"
        write_file(path, HEADER, csv_text(line(name)))
        store.load(store.unread_lines(f"{tmp_path}/in"))
        path.write_bytes(b"no longer gzip")
    assert sorted(row[2] for row in collect_rows(store.accepted())) == [
        "first one",
        "second",
    ]


def test_header_audit_classifies_headers(spark):
    files = {
        "ok": ["", "\N{BOM}" + HEADER.upper().replace("UF", ' "UF" '), "x"],
        "reordered": [";".join(reversed(HEADER.split(";")))],
        "different": [HEADER + ";"],
        "missing": [csv_text(line("a"))],
    }
    audit_df = order_header_audit(make_raw_lines_df(spark, **files))
    assert_same_rows(
        collect_rows(audit_df.drop("header_text")),
        [(name, name, int(name == "ok")) for name in files],
    )


def test_key_drift_skips_long_truncated_string_in_linear_time(spark):
    valid_json = json.dumps({"note": 'said "no" ' * 100_000})
    start_time = time.monotonic()
    actual = collect_rows(
        payment_key_drift(make_raw_lines_df(spark, file=[valid_json, valid_json[:-2]]))
    )
    assert (
        actual == [("note", "string", 1, 1, False)]
        and time.monotonic() - start_time < 60
    )


def test_key_drift_distinguishes_types_and_keeps_last_duplicate_key(spark):
    raw_lines = [
        '{"status": "false", "a": {"x": 1}, "a": {"b": 1, "b": {"deep": 1}}, "q\\"": "{\\\\", "": ""}',
        '[{"status": false, "n": -1e999}, {"status": null, "status": []}]',
        '{"avaliacao_fraude.score": 1, "avaliacao_fraude": {"score": 0.5}}',
        '{"ignored": 1',
    ]
    drift_df = payment_key_drift(
        make_raw_lines_df(spark, one=raw_lines, two=raw_lines[:1])
    )
    keys_seen_twice = [
        ("status", "string"),
        ("a", "object"),
        ("a.b", "object"),
        ('q"', "string"),
        ("", "string"),
    ]
    keys_seen_once = [
        ("status", "boolean"),
        ("status", "array"),
        ("n", "number"),
        ("avaliacao_fraude", "object"),
        ("avaliacao_fraude.score", "number"),
    ]
    expected = [(*key, 2, 2) for key in keys_seen_twice] + [
        (*key, 1, 1) for key in keys_seen_once
    ]
    assert_same_rows(
        collect_rows(drift_df),
        [(*row, row[0].startswith(("status", "avaliacao"))) for row in expected],
    )
