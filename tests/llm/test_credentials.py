"""Tests for secret detection and redaction. All credentials, names and addresses are fake."""

import random
import re

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df
from tillsift.llm.credentials import STRONG_KINDS, find_secrets, redact_secrets

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123abcd" * 4
OPAQUE = "MadeUp42/" * 4
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_strong_spans(text: str | None) -> list[tuple]:
    rules = [
        (ASSIGNMENT_PATTERN, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (start, end, STRONG_KINDS[rule_index])
        for start, rule_index, end in sorted(matches)
    ]


def test_strong_spans_match_python_regex(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "abcdef123456",
        "x",
        "AKIA",
    ]
    texts = ["".join(rng.choices([*fragments, ACCESS, HEX], k=25)) for _ in range(300)]
    texts += [
        "token: secret: abcdefghijklm",
        "token=" + "x" * 11,
        "a" * 15,
        "a" * 16,
        ACCESS[:17],
        ACCESS[:18],
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, HEX),
        (5, HEX),
        (5, HEX),
        (-1, f"é {HEX} " * 5000 + "f" * 100_000),
    ]
    results = find_secrets(make_documents_df(spark, rows)).collect()
    strong_spans = [
        (doc_id, [span for span in spans if span.kind in STRONG_KINDS])
        for doc_id, spans in results
    ]
    assert to_multiset(strong_spans) == to_multiset(
        (doc_id, find_strong_spans(text)) for doc_id, text in rows
    )


def test_strong_assignment_span_starts_at_keyword(spark):
    cases = {
        f'😀 Token = "{HEX}"': [(2, 43, "assign"), (11, 43, "hex")],
        f"my_api_key':{ACCESS}": [(3, 32, "assign"), (12, 32, "access")],
        f"{HEX}apikey={'x' * 12}": [(0, 33, "hex"), (32, 51, "assign")],
    }
    assert to_multiset(
        find_secrets(make_documents_df(spark, enumerate(cases)))
    ) == to_multiset(enumerate(cases.values()))


def test_weak_matches_require_nearby_complement_in_same_scope(spark):
    cases = {
        "user=robin": [],
        "password=hunter2": [],
        f"{OPAQUE} password=hunter2": [],
        "user=robin at https://db.example/x": [],
        "user=robin\npassword=hunter2": [
            ("account", "robin"),
            ("short_assign", "hunter2"),
        ],
        "user=robin\n \npassword=hunter2": [],
        "user=robin\n[other]\npassword=hunter2": [],
        f"user=robin{' ' * 34}token=abcd": [
            ("account", "robin"),
            ("short_assign", "abcd"),
        ],
        f"user=robin{' ' * 35}token=abcd": [],
        f"😀 {ACCESS} {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
        f"{ACCESS} {'Long' * 9}": [("access", ACCESS)],
        f"host: db.example, {HEX}": [("host", "db.example"), ("hex", HEX)],
        "pg://robin:pw@db.example": [
            ("url", "pg://robin:pw@db.example"),
            ("url_login", "://robin:pw@"),
        ],
    }
    texts = list(cases)
    results = find_secrets(
        make_documents_df(spark, enumerate(texts)), reach=40
    ).collect()
    assert {
        texts[i]: [(kind, texts[i][start:end]) for start, end, kind in spans]
        for i, spans in results
    } == cases


def test_linking_matches_pairwise_comparison(spark):
    rng = random.Random(3)
    text = "".join(
        rng.choice(["user=robin", "token=abcd"]) + " " * rng.randint(1, 45)
        for _ in range(400)
    )
    spans = [
        (match.start(), match.end(), match[0])
        for match in re.finditer("robin|abcd", text)
    ]
    expected = [
        a[:2]
        for a in spans
        if any(a[2] != b[2] and max(a[0] - b[1], b[0] - a[1]) <= 30 for b in spans)
    ]
    (row,) = find_secrets(make_documents_df(spark, [(1, text)]), reach=30).collect()
    assert [(start, end) for start, end, _ in row.spans] == expected


def test_redaction_replaces_only_secret_spans(spark):
    cases = {
        f'😀 token = "{HEX}" and\ufeff {ACCESS}\ufeff.': '😀 token = "[SECRET]" and\ufeff [SECRET]\ufeff.',
        HEX: "[SECRET]",
        f"{HEX}{ACCESS}": "[SECRET]",
        f"x {HEX} " * 3000: "x [SECRET] " * 3000,
    }
    input_rows, expected_rows = (
        [*((1, text) for text in texts), *EDGE_CASE_ROWS] * 2
        for texts in (cases, cases.values())
    )
    input_df, expected_df = (
        make_documents_df(spark, rows).drop("n_chars")
        for rows in (input_rows, expected_rows)
    )
    assert to_multiset(redact_secrets(input_df)) == to_multiset(expected_df)


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    result_df = find_secrets(make_documents_df(spark, []))
    assert result_df.collect() == []
    assert not re.search(
        "Python|Arrow|Pandas",
        result_df._jdf.queryExecution().optimizedPlan().toString(),
    )
