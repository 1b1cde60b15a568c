"""All credentials in this file are fake test data."""

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, size

from nightledger.llm import queries
from nightledger.llm.secret_rules import BASE_RULES, FORMAT_RULES, SecretRule
from nightledger.llm.secret_scan import SCAN_LEDGER_TABLE, scan_secrets
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    create_edge_case_documents,
    read_parquet_table,
)
from tests.support import assert_rows_equal, collect_dicts, get_final_plan, frame

HEX = "0123456789abcdef" * 2
BASE = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def expected_row(doc_id: int, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (sum(rule_index == i for _, rule_index, _ in findings) for i in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in findings).encode()).hexdigest(),
    )


def spans(row: dict) -> list[tuple]:
    return [
        (finding["kind"], finding["start"], finding["end"])
        for finding in row["findings"]
    ]


def test_secret_findings_match_python_regex_reference(spark, sample, tmp_path):
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "é",
    ]
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices([*fragments, "AKIA", "ABCDEF", HEX, HEX[:16], "short"], k=30)
        )
        for _ in range(400)
    ]
    texts += [
        None,
        f"{LONG_TEXT} {HEX}",
        f"{HEX} " * 5000,
        *read_parquet_table(sample, "documents")["text"].to_pylist(),
    ]
    pq.write_table(
        documents(spark, texts).withColumn("n_chars", lit(0)).toArrow(),
        tmp_path / "documents.parquet",
    )
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert_rows_equal(
        findings_df.drop("spans", "blob"),
        [expected_row(*doc) for doc in enumerate(texts)],
    )
    assert not re.search("Python|Pandas|Arrow", get_final_plan(findings_df))


def test_each_format_rule_detects_its_secret_type(spark, store):
    examples = {
        "private_key": "-----BEGIN " + "EXAMPLE PRIVATE KEY-----\nAAAA",
        "web_token": "eyJexample00.eyJexample00.example00",
        "url_password": "://reader:example@",
        "bearer": "Bearer " + "x" * 24,
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "stripe_key": "sk_live_" + "x" * 24,
        "google_key": "AIza" + "x" * 35,
    }
    assert list(examples) == [rule.kind for rule in FORMAT_RULES]
    rows_by_id = collect_by_id(
        scan_secrets(
            documents(spark, (f"🙂 {text} ok" for text in examples.values())), store
        )
    )
    assert [spans(rows_by_id[i]) for i in range(8)] == [
        [(kind, 2, 2 + len(text))] for kind, text in examples.items()
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, store, as_if_large):
    def scan(history: list[tuple], rules: tuple[SecretRule, ...]) -> tuple[dict, int]:
        versions_df = frame(spark, "path string, revision int, text string", history)
        rows = collect_dicts(
            scan_secrets(versions_df, store, ["path", "revision"], rules)
        )
        pair_count = store.read(SCAN_LEDGER_TABLE).agg(F.sum(size("rules"))).first()[0]
        return {(row["path"], row["revision"]): spans(row) for row in rows}, pair_count

    history = [
        ("a.cfg", 1, HEX),
        ("a.cfg", 2, "cleaned 0123"),
        *((f"copy{i}", 2, HEX) for i in range(40)),
    ]
    findings, pair_count = scan(history, BASE_RULES)
    assert (
        pair_count == 2 * 3
        and findings["copy7", 2] == findings["a.cfg", 1] == [("hex", 0, 32)]
        and not findings["a.cfg", 2]
    )
    assert scan(history, BASE_RULES) == (findings, pair_count)

    history += [("a.cfg", 3, HEX), ("b.cfg", 3, "token=example123")]
    findings, pair_count = scan(history, BASE_RULES)
    assert (
        pair_count == 3 * 3
        and findings["a.cfg", 3] == [("hex", 0, 32)]
        and findings["b.cfg", 3] == [("assign", 0, 16)]
    )

    findings, pair_count = scan(
        history, (*BASE_RULES[:2], SecretRule("hex", "[0-9]{4}$"))
    )
    assert (
        pair_count == 3 * 4
        and findings["a.cfg", 2] == [("hex", 8, 12)]
        and not findings["a.cfg", 1]
    )


def test_handles_edge_case_rows(spark, store):
    findings_df = scan_secrets(
        create_edge_case_documents(spark).withColumn(
            "text", concat("text", lit(f" {HEX}"))
        ),
        store,
    )
    assert_rows_equal(
        findings_df.select("doc_id", size("findings")),
        [(row[0], int(row[1] is not None)) for row in EDGE_CASE_ROWS],
    )


def test_handles_empty_input(spark, store):
    assert_rows_equal(scan_secrets(documents(spark, []), store), [])
