"""Tests for incremental secret scanning across file versions. All credentials here are fake."""

import hashlib

from highwater.llm.secret_rules import BASE_RULES, RULES, SecretRule
from highwater.llm.secret_scan import ScanLedger, scan_history
from highwater.runtime import create_small_df
from tests.llm.corpora import documents, collect_sorted

ACCESS = "AKIA" + "X" * 12
HEX = "0123456789abcdef" * 2

CASES = {
    None: [],
    "": [],
    "😀 PassWord = 'abcdefgh'": [("assign", 2, 22)],
    "token=abcdefg ſecret=abcdefgh": [],
    "token=token: abcdefgh": [],
    f"{ACCESS} {ACCESS[:-1]}": [("access", 0, 16)],
    f"{HEX[1:]} {HEX}": [("hex", 32, 64)],
    f'"apikey":"{HEX}"': [("assign", 1, 42), ("hex", 10, 42)],
    "x " * 500_000 + ACCESS: [("access", 1_000_000, 1_000_016)],
    "-----BEGIN PRIVATE KEY-----\nQUJD\n-----END PRIVATE KEY-----": [
        ("private_key", 0, 58)
    ],
    "ftp://anna:madeup@host.example": [("url_password", 3, 18)],
    f"ghp_{'x' * 36} xoxb-{'y' * 10}": [
        ("github_token", 0, 40),
        ("slack_token", 41, 56),
    ],
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx": [("web_token", 0, 32)],
}


def history(spark, *rows):
    return create_small_df(spark, rows, "path string, commit int, text string")


def collect_finding_kinds(scanned_df):
    return {
        (row.path, row.commit): [finding.kind for finding in row.findings]
        for row in scanned_df.collect()
    }


def count_scans(ledger):
    """Return the number of (blob, rule version) pairs scanned so far."""
    return ledger.entries().selectExpr("explode(versions)").count()


def test_reports_spans_for_every_row(spark):
    rows = [(None, text) for text in CASES] * 2
    actual = collect_sorted(scan_history(documents(spark, rows), ScanLedger(spark)))
    assert [
        [tuple(finding.values()) for finding in row["findings"]] for row in actual
    ] == [*CASES.values()] * 2
    assert [row["blob"] for row in actual] == [
        hashlib.sha256((text or "").encode()).hexdigest() for _, text in rows
    ]


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger_dir = str(tmp_path / "ledger")
    initial_rows = [
        ("a", 1, ACCESS),
        ("b", 1, ACCESS),
        ("b", 1, ACCESS),
        ("a", 2, "cleaned"),
    ]
    assert collect_finding_kinds(
        scan_history(history(spark, *initial_rows), ScanLedger(spark, ledger_dir))
    ) == {
        ("a", 1): ["access"],
        ("b", 1): ["access"],
        ("a", 2): [],
    }
    ledger = ScanLedger(spark, ledger_dir)
    assert count_scans(ledger) == 2 * len(RULES)

    updated_df = history(spark, *initial_rows, ("c", 3, ACCESS), ("d", 3, HEX))
    assert collect_finding_kinds(scan_history(updated_df, ledger))["c", 3] == ["access"]
    assert collect_finding_kinds(scan_history(updated_df, ledger))["d", 3] == ["hex"]
    assert count_scans(ledger) == 3 * len(RULES)

    stricter_rules = [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{40,}")]
    assert (
        collect_finding_kinds(scan_history(updated_df, ledger, stricter_rules))["d", 3]
        == []
    )
    assert count_scans(ledger) == 3 * len(RULES) + 3


def test_ignores_results_of_interrupted_scan(spark, tmp_path):
    ledger = ScanLedger(spark, str(tmp_path))
    uncommitted_rows = [
        (hashlib.sha256(ACCESS.encode()).digest(), [rule.version for rule in RULES], [])
    ]
    create_small_df(spark, uncommitted_rows, ledger.entries().schema).write.parquet(
        str(tmp_path / "scan-unfinished")
    )
    assert collect_finding_kinds(
        scan_history(history(spark, ("a", 1, ACCESS)), ledger)
    ) == {("a", 1): ["access"]}
