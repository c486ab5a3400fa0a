"""Test secret scanning against a Python regex reference. All credentials here are fake."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql.functions import col

from barsmith.llm.queries import read_table, secret_spans
from barsmith.llm.secret_scan import BASE_RULES, Rule, SecretLedger
from barsmith.operators.small_tables import create_local_table
from tests.building import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    make_documents,
)

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
DIGEST = "0123456789abcdef" * 2
TEXTS = [
    f'🙂é token = "{DIGEST}" and {ACCESS_KEY}, not AKIA1234 or {DIGEST[:23]}',
    "PassWord':  'hunter2!' API_KEY=short apikey:abcde secret\t= tabbed",
    "token=token: abcdefgh",
    f"x{ACCESS_KEY}{'1' * 30}z\n" * 300,
]


def reference_scan(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def history(spark, rows):
    return create_local_table(spark, rows, "path string, revision int, text string")


def count_scans(ledger: SecretLedger) -> int:
    return ledger.table.read().where(col("start").isNull()).count()


def test_spans_match_reference_scan_for_every_row(spark, tmp_path, nothing_broadcast):
    rows = (
        EDGE_CASE_DOCUMENTS
        + make_documents(TEXTS + TEXTS[:1] * 40)
        + [(None, TEXTS[0])]
    )
    scanned_df = SecretLedger(spark, str(tmp_path), BASE_RULES).scan(
        documents(spark, rows)
    )
    actual = Counter(
        (row.doc_id, row.text, *map(tuple, row.secrets)) for row in scanned_df.collect()
    )
    assert actual == Counter(
        (doc_id, text, *reference_scan(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(scanned_df))


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    initial_rows = [
        ("a.env", 1, TEXTS[0]),
        ("copy.env", 1, TEXTS[0]),
        ("a.env", 2, "pin 1234"),
    ]
    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES)
    ledger.update(history(spark, initial_rows))
    ledger.update(history(spark, initial_rows))
    assert (count_scans(ledger), ledger.table.current().number) == (2 * 3, 1)

    extended_df = history(
        spark, [*initial_rows, ("a.env", 3, TEXTS[0]), ("b.env", 1, "nothing")]
    )
    ledger.update(extended_df)
    assert count_scans(ledger) == 3 * 3

    new_rules_ledger = SecretLedger(
        spark, str(tmp_path), [BASE_RULES[1], Rule("hex", r"pin (\d+)", 1)]
    )
    kinds = {
        (row.path, row.revision): [secret.kind for secret in row.secrets]
        for row in new_rules_ledger.scan(extended_df).collect()
    }
    assert count_scans(new_rules_ledger) == 3 * 3 + 3
    assert kinds == {
        ("a.env", 1): ["access"],
        ("copy.env", 1): ["access"],
        ("a.env", 2): ["hex"],
        ("a.env", 3): ["access"],
        ("b.env", 1): [],
    }


def test_redaction_replaces_only_secrets(spark, tmp_path):
    pem_marker = "-----{} RSA PRIVATE KEY-----"
    redactions = {
        f'🙂é token = "{DIGEST}" é {ACCESS_KEY}': '🙂é token = "<SECRET>" é <SECRET>',
        f"{DIGEST} see ftp://ann:made-up@example.com": "<SECRET> see ftp://ann:<SECRET>@example.com",
        f"a {pem_marker.format('BEGIN')}\nbWFkZSB1cA==\n{pem_marker.format('END')} b": "a <SECRET> b",
        f"ghp_{'X' * 36} eyJ{'X' * 9}.eyJ{'Y' * 9}.{'Z' * 9}!": "<SECRET> <SECRET>!",
    }
    rows = EDGE_CASE_DOCUMENTS[:-1] + make_documents(list(redactions))
    docs_df = documents(spark, rows)
    redacted_df = SecretLedger(spark, str(tmp_path)).redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_row_counts(redacted_df.select("doc_id", "text")) == Counter(
        (doc_id, redactions.get(text, text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert SecretLedger(spark, str(tmp_path)).scan(documents(spark, [])).count() == 0


def test_query_counts_and_hashes_base_rule_spans(spark, medium_dir):
    expected = Counter()
    for doc_id, text in (
        read_table(spark, medium_dir).select("doc_id", "text").collect()
    ):
        kind_counts = Counter(kind for kind, _, _ in reference_scan(text))
        spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_scan(text)
        )
        digest = hashlib.sha256(spans.encode()).hexdigest()
        expected[
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            spans,
        ] += 1
    assert any(row[1] for row in expected)
    assert collect_row_counts(secret_spans(spark, medium_dir)) == expected
