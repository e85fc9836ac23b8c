"""All credentials in this file are fake test data."""

import hashlib
import re

from pyspark.sql import functions as F

from tests.llm.building import EDGE_CASE_ROWS, documents, normalize_row_order
from tickstone.llm import queries
from tickstone.llm.secret_scan import scan_secrets

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
HEX = "0123456789abcdef" * 2
EDGE_CASE_TEXTS = [
    f'😀 é token = "{HEX}" and 𝒳 {HEX}{HEX} but {HEX[1:]}',
    "token=secret: abcdefghij, then API_KEY': 'abcdefgh and passwd=1234567",
    "AKIA0123456789A AKIAAKIA01234567 xAKIA0123456789ABCDx",
    "\u017fecret=abcdefghij to\u212aen=abcdefghij password\t=abcdefghij",
    f"{HEX}password:{HEX}",
    f"{EDGE_CASE_ROWS[-1][1]} secret=at-the-very-end",
    f"{HEX} " * 3000,
]


def reference_secret_scan(doc_id, text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for *_, span in findings)
    counts = (
        sum(rule_index == target_index for _, rule_index, _ in findings)
        for target_index in range(len(BASE_RULES))
    )
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def run_secret_findings_query(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return queries.secret_findings(spark, data_dir).collect()


def test_corpus_matches_reference(spark, corpus_dir, corpus):
    actual = queries.secret_findings(spark, corpus_dir).collect()
    assert normalize_row_order(row[:6] for row in actual) == normalize_row_order(
        reference_secret_scan(*item) for item in corpus.items()
    )


def test_edge_case_rows_match_reference(spark, tmp_path, scattered):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS, 100),
        (100, EDGE_CASE_TEXTS[0]),
        (None, EDGE_CASE_TEXTS[1], None),
    ]
    assert normalize_row_order(
        row[:6] for row in run_secret_findings_query(spark, tmp_path, rows)
    ) == normalize_row_order(reference_secret_scan(*r[:2]) for r in rows)


def test_ownership_separates_examples_from_live_credentials(spark):
    sources_by_secret = {
        "tutorial9key": ["ann/a", "bo/a", "cy/a"],
        "leaked7value": ["ann/a", "ann/a", "ann/b"] * 20,
        "forked5value": ["ann/a", "bo/a"],
        "vendored3key": ["bo/a", *(f"ann/{i}" for i in range(9))],
        "your_key_here": ["ann/a"],
        "orphan1value": [None, None],
    }
    rows = [
        (doc_id, f"token={secret}", source)
        for doc_id, secret in enumerate(sources_by_secret)
        for source in sources_by_secret[secret]
    ]
    scanned = scan_secrets(
        documents(spark, rows), F.col("source"), F.substring_index("source", "/", 1)
    )
    verdicts = scanned.select("doc_id", F.inline("findings")).select(
        "doc_id", "owners", "repositories", "verdict"
    )
    assert normalize_row_order(set(verdicts.collect())) == [
        (0, 3, 3, "example"),
        (1, 1, 2, "live"),
        (2, 2, 2, "shared"),
        (3, 2, 10, "example"),
        (4, 1, 1, "placeholder"),
        (5, 1, 1, "live"),
    ]


def test_additional_secret_types_are_reported_unless_widely_copied(spark, tmp_path):
    fake_secret = "madeUpForThisTest0123456789"
    rows = [
        (1, f"é ghp_{fake_secret}", "ann"),
        (2, f"Bearer {fake_secret}", "ann"),
        (3, "db://user:made-up-word@host", "ann"),
        (4, f"-----BEGIN RSA PRIVATE KEY-----\n{fake_secret * 2}\n-----END", "ann"),
        *((5, "db://user:from-a-manual@host", owner) for owner in ("ann", "bo", "cy")),
    ]
    spans = {
        row.doc_id: (row.spans, row.example_spans)
        for row in run_secret_findings_query(spark, tmp_path, rows)
    }
    assert spans == {
        1: ("provider:2:33", ""),
        2: ("bearer:0:34", ""),
        3: ("url:2:23", ""),
        4: ("pem:0:95", ""),
        5: ("", "url:2:24"),
    }


def test_empty_input(spark, tmp_path):
    assert run_secret_findings_query(spark, tmp_path, []) == []
