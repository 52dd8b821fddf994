"""Generate small synthetic tables with many ties, boundary values, nulls, duplicates and malformed records."""

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.building import (
    HEADER,
    to_arrow_table,
    csv_text,
    json_text,
    line,
    to_raw_line_records,
    payment,
)
from tillsift.sources.tables import TABLE_SCHEMAS

# Year boundaries, a leap day, and hours that daylight saving time skips or repeats in Newfoundland.
BASE_TIMESTAMPS = [
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 9, 2, 30),
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 1, 1),
]
ORDER_TIME_OFFSETS = [timedelta(days=days) for days in (0, 0, 0, 1, 2, 3, 28, 30, 90)]
PAYMENT_DELAYS = [
    timedelta(minutes=minutes)
    for minutes in (-1440, 0, 0, 5, 5, 10, 15, 60, 1440, 4320)
]
DELIVERY_LAGS = [timedelta(days=days) for days in (0, 0, 0, 0, 1, 7, 8, 400, -2)]
BAD_TIMES = [
    "",
    "2025-02-30T10:00:00",
    "2025-03-01",
    "2025-03-01T24:00:00",
    "2025-3-01T10:00:00",
    "2025-03-01T10:00:00Z",
]

# The last two values sort differently in byte order than in UTF-16 code unit order.
PRODUCTS = [
    "LAMP",
    "LAMP",
    "MUG",
    "MUG",
    "lamp",
    " MUG",
    'TV 32"; KIT',
    "CAFÉ",
    "CAFE\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{WRAPPED PRESENT}",
]
STATES = ["SP", "SP", "SP", "RJ", "BA", "sp", "ZZ", None]
METHODS = ["PIX", "PIX", "BOLETO", "CARTAO_CREDITO", "pix", "", None]
CUSTOMERS = [7] * 12 + list(range(20, 44)) + [-1, 2**53, 2**53 + 1]
PRICES = [10.0, 10.0, 10.0, 12.25, 2.5, 2.25, 40.0, 40.25, 0.0, -3.5, nan, inf, None]
SCORES = [0.0, 0.07, 0.1, 0.29, 0.3, 0.3, 0.57, 0.7, 0.999, 1.0, 1e-9, -0.1, 1.5, None]

HEADERS = [
    HEADER,
    HEADER.upper(),
    "\N{BOM}" + HEADER,
    HEADER.replace("uf;id_cliente", '"id_cliente"; uf'),
    "id_pedido;x",
]
BAD_CSV = [
    HEADER,
    "a;b",
    "a;b;1;1;t;SP;1;extra",
    "a;b;1,5;1;t;SP;1",
    "a;b;1;2.0;t;SP;1",
    f"a;b;1;1;t;SP;{2**63}",
]
BAD_JSON = [
    "{",
    "oops",
    "[1]",
    "null",
    '{"id_pedido": "a"} tail',
    '{"status": "false"}',
    '[{}, {"avaliacao_fraude": 1}]',
]
EDGE_CASE_JSON = [
    "{}",
    "[]",
    '{"id_pedido": 17, "STATUS": true, "more": {"a": [1], "b": {"c": null}}}',
]


def write_tables(
    output_dir: Path, seed: int, orders: int = 500, bad_creation_times: bool = False
) -> str:
    rng = Random(seed)
    order_lines, payments = [], []
    for index in range(orders):
        order_id = rng.choice(
            [f"o-{index}"] * 8
            + [
                f"{index:08X}-aaaa-bbbb-cccc-dddddddddddd",
                f"\N{WRAPPED PRESENT}{index}",
            ]
        )
        created_at = (
            rng.choice(BASE_TIMESTAMPS)
            + rng.choice(ORDER_TIME_OFFSETS)
            + timedelta(seconds=rng.choice([0, 0, 0, -1, 1]))
        )
        order_lines += _generate_order_lines(
            rng, "hot" if index % 25 == 0 else order_id, created_at, bad_creation_times
        )
        payments += _payments(rng, "hot" if index % 5 == 0 else order_id, created_at)
    tables = {
        "pedidos": order_lines,
        "pagamentos": payments,
        "pedidos_csv": to_raw_line_records(_build_order_files(rng, order_lines)),
        "pagamentos_json": to_raw_line_records(_build_payment_files(rng, payments)),
        "estados": [
            {"uf": uf, "regiao": region}
            for uf, region in [("SP", "Sudeste"), ("RJ", "Sudeste"), ("BA", "Nordeste")]
        ],
    }
    tables["chargebacks"] = _generate_chargebacks(Random(seed), payments)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rng.sample(rows, len(rows)), TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _biased_choice(rng: Random, default: object, alternatives: list) -> object:
    return default if rng.random() < 0.9 else rng.choice(alternatives)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    duplicates = [row for row in rows if rng.random() < 0.15]
    return rows + [
        row | {"data_arquivo": row["data_arquivo"] + rng.choice(DELIVERY_LAGS)}
        for row in duplicates
    ]


def _generate_order_lines(
    rng: Random, order_id: str, created_at: datetime, include_bad_times: bool
) -> list[dict]:
    state = rng.choice(STATES)
    customer_id = rng.choice(CUSTOMERS)
    alternative_times = [
        None,
        (created_at + timedelta(seconds=1)).isoformat(),
        *(BAD_TIMES if include_bad_times else []),
    ]
    rows = [
        line(
            _biased_choice(rng, order_id, [None, order_id.upper()]),
            price=rng.choice(PRICES),
            quantity=_biased_choice(rng, rng.choice([1, 1, 2]), [0, -1, None]),
            at=_biased_choice(rng, created_at.isoformat(), alternative_times),
            uf=_biased_choice(rng, state, STATES),
            customer=_biased_choice(rng, customer_id, [None, None, 7, 21]),
            product=_biased_choice(rng, rng.choice(PRODUCTS), [None, "LAMP"]),
            delivered=(created_at + rng.choice(DELIVERY_LAGS)).date(),
        )
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3, 6]))
    ]
    return _with_duplicates(rng, rows)


def _payments(rng: Random, order_id: str, created_at: datetime) -> list[dict]:
    rows = []
    for _ in range(rng.choice([0, 1, 1, 2, 3, 9])):
        processed_at = (
            created_at
            + rng.choice(PAYMENT_DELAYS)
            + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 500_000]))
        )
        timestamp_str = processed_at.isoformat(
            timespec=rng.choice(["auto", "microseconds"])
        ).replace(".500000", ".5")
        row = payment(
            _biased_choice(
                rng, order_id, [None, f" {order_id.upper()}", order_id.replace("-", "")]
            ),
            status=rng.choice([False, False, False, False, True, True, None]),
            fraud=rng.choice([False, False, False, False, True, None]),
            method=rng.choice(METHODS),
            amount=rng.choice(PRICES),
            at=_biased_choice(
                rng, timestamp_str, [None, "2025-03-01T10:00:00.1234567", *BAD_TIMES]
            ),
            score=rng.choice(SCORES),
            delivered=(processed_at + rng.choice(DELIVERY_LAGS)).date(),
        )
        rows.append(
            row
            | {"avaliacao_fraude": _biased_choice(rng, row["avaliacao_fraude"], [None])}
        )
    return _with_duplicates(rng, rows)


def _generate_chargebacks(rng: Random, payments: list[dict]) -> list[dict]:
    rows = []
    for index, payment_row in enumerate(payments[::3]):
        payment_timestamp = (payment_row["data_processamento"] or "")[:19]
        random_timestamp = (
            rng.choice(BASE_TIMESTAMPS) + rng.choice(ORDER_TIME_OFFSETS)
        ).isoformat()
        rows.append(
            {
                "id_chargeback": 2**40 + index - rng.choice([0, 0, 0, 1]),
                "id_pedido": payment_row["id_pedido"],
                "data_abertura": _biased_choice(
                    rng,
                    rng.choice([payment_timestamp, random_timestamp]),
                    [None, *BAD_TIMES],
                ),
                "valor_estornado": rng.choice(PRICES),
                "motivo": rng.choice(["FRAUDE", "DESACORDO", "", None]),
                "data_arquivo": rng.choice(BASE_TIMESTAMPS[-2:]).date(),
            }
        )
    return _with_duplicates(rng, rows)


def _build_order_files(rng: Random, order_lines: list[dict]) -> dict[str, list[str]]:
    records = [
        csv_text(
            row | {"data_criacao": _biased_choice(rng, row["data_criacao"], BAD_TIMES)}
        )
        for row in order_lines
    ]
    files = {}
    for start in range(0, len(records), 8):
        header_lines = rng.choice([[], [], ["", " \t"]]) + _biased_choice(
            rng, [rng.choice(HEADERS)], [[]]
        )
        files[f"loja {start}/pedidos.csv.gz"] = [
            *header_lines,
            *records[start : start + 8],
            _biased_choice(rng, " ", BAD_CSV),
        ]
    return files | (
        {"blank.csv.gz": [" "], "header-only.csv.gz": [HEADER]} if order_lines else {}
    )


def _build_payment_files(rng: Random, payments: list[dict]) -> dict[str, list[str]]:
    json_safe_rows = [
        row
        for row in payments
        if json.dumps(row["valor_pagamento"]) not in ("NaN", "Infinity")
    ]
    records = [json_text(row) for row in json_safe_rows]
    return {
        f"loja {start}/pagamentos.json.gz": [
            *records[start : start + 6],
            f" [{', '.join(records[start + 6 : start + 8])}] ",
            rng.choice(["", "\t", *EDGE_CASE_JSON, *BAD_JSON]),
        ]
        for start in range(0, len(records), 8)
    }
