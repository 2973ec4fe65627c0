"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import random
import re

from tests.llm.support import documents, prose
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from tillworks.llm.queries import document_secrets
from tillworks.llm.secret_scan import SecretScan

SCHEMA = "doc_id long, text string, repo string, source string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
OWN = "qT7mZp2LxW9vKc4RbN8sHd3F"
COPIED = "aB3dE6gH9jK2mN5pQ8sT1vW4"


def run_secret_scan(spark, rows):
    return SecretScan(documents(spark, rows, SCHEMA), repository="repo", owner="source")


def reference_secret_scan(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            BASE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    )
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_base_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "SeCret",
        "api_key",
        "=",
        ":",
        " = '",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
        "QW12ER",
        "0a1b2c3d" * 2,
        "to\u212aen",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        "token:secret:abcdefghij",
        "AKIA" + "B" * 12,
        prose(1, 100_000) + " passwd=" + "f" * 40,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    documents(spark, [(*row, None, None) for row in rows], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = document_secrets(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, *result_df.columns[:5]) == sort_rows(
        reference_secret_scan(*row) for row in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        f'😀 token = "{"0a1b2c3d" * 4}"': "assign:2:43,hex:11:43",
        "password = 1234567 Secret:1234abcd": "assign:19:34",
        f"Bearer {OWN.lower()}": "bearer:7:31",
        f"db://app:token={OWN.lower()}@host": "assign:9:39,url_password:9:39",
        f"token={OWN}": "assign:0:30,opaque:6:30",
    }
    rows = [(i, text, "r", "o") for i, text in enumerate(expected)]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        document_secrets(spark, str(tmp_path)), "doc_id", "spans"
    ) == list(enumerate(expected.values()))


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [(i, f"use {COPIED} here", f"repo{i}", f"owner{i % 5}") for i in range(10)]
    rows += [(100 + i, f"use {OWN} here", f"fork{i}", "owner0") for i in range(30)]
    rows += [
        (200, "password = changeme123", None, None),
        (201, f"token={COPIED}", "repo0", "owner0"),
    ]
    scan = run_secret_scan(spark, rows)
    verdicts = collect_sorted_rows(
        scan.findings().where("doc_id IN (0, 100, 200)"),
        "doc_id",
        "repositories",
        "owners",
        "verdict",
    )
    assert verdicts == [
        (0, 10, 5, "example"),
        (100, 30, 1, "live"),
        (200, 1, 1, "placeholder"),
    ]
    secrets_by_doc = {
        row.doc_id: [(s.kind, s.start, s.end) for s in row.secrets]
        for row in scan.per_document().collect()
    }
    assert [secrets_by_doc[i] for i in (0, 100, 200, 201)] == [
        [],
        [("opaque", 4, 28)],
        [("assign", 11, 22)],
        [("assign", 6, 30)],
    ]


def test_extended_pattern_spans_cover_only_secret_value(spark):
    cases = {
        "url_password": ("postgres://app:", "k8!fzq-91x", "@db.invalid/shop"),
        "bearer": ("Authorization: Bearer ", "k29dj-38fh_s83mz.x7", "\n"),
        "web_token": ("😀 ", "eyJhbgcioijiuz.eyjzdwiioiixm.sflkxwrjsmekk", " "),
        "private_key": (
            "-----BEGIN PRIVATE KEY-----\n",
            "miievqibadanbgkq\nhkig9w0baqefaascbkc\n",
            "-----END",
        ),
    }
    texts = ["".join(case) for case in cases.values()]
    findings = (
        run_secret_scan(spark, [(i, text, "r", "o") for i, text in enumerate(texts)])
        .findings()
        .collect()
    )
    assert {row.kind: texts[row.doc_id][row.start : row.end] for row in findings} == {
        k: v[1] for k, v in cases.items()
    }


def test_empty_input(spark):
    assert run_secret_scan(spark, []).per_document().collect() == []
