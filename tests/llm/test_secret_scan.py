"""All keys, tokens and passwords in these tests are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from moodring.llm.queries import secret_findings
from moodring.llm.secret_scan import BlobLedger, SecretRule, scan_secrets
from tests.llm.building import (
    sort_rows,
    collect_dicts,
    documents,
    make_df,
    make_edge_case_documents,
    read_rows,
    write_tables,
)

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def expected_generic_findings(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[3] == kind for span in spans) for kind, *_ in PATTERNS]
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_generic_findings_match_regex_reference(spark, tmp_path, sample_dir):
    parts = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        ":",
        "=",
        " ",
        '"',
        "'",
        "\n",
        "\U0001f600é",
    ]
    parts += ["abc", "AKIA", "Z" * 8, "0a" * 6, "token: ", "secret="]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        "token: token: abcdefg",
        "a" * 23,
        "a" * 24,
        "AKIA" + "B" * 15,
        "AKIA" + "B" * 16,
    ]
    texts += [("f" * 24 + "é") * 20_000]
    rows = [*documents(texts), *make_edge_case_documents(), *read_rows(sample_dir)]
    report = secret_findings(spark, write_tables(tmp_path, documents=rows))
    assert sort_rows(report.drop("spans")) == sort_rows(
        [(row["doc_id"], *expected_generic_findings(row["text"])) for row in rows]
    )


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    cases = {
        "token=abcdef": (1, 0, 0, "assign:0:12"),
        "password = abcde": (0, 0, 0, ""),
        "\U0001f600 secret=abc {'API_Key' : 'abcdef'} passwd:123456": (
            2,
            0,
            0,
            "assign:15:33,assign:36:49",
        ),
        "token=" + "a" * 24: (1, 0, 1, "assign:0:30,hex:6:30"),
        "secret: AKIA" + "B" * 16: (1, 1, 0, "assign:0:28,access:8:28"),
    }
    report = secret_findings(
        spark, write_tables(tmp_path, documents=documents(list(cases)))
    )
    assert sort_rows(report) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]


def test_detects_known_secret_formats(spark, tmp_path):
    key = "Q" * 64 + "\n" + "R" * 10 + "=="
    secrets = {
        "private_key": key,
        "github_token": "ghp_" + "Z" * 36,
        "slack_token": "xoxb-" + "Z" * 12,
    }
    secrets["url_password"] = "pw"
    text = "é -----BEGIN RSA PRIVATE KEY-----\n{}\n-----END {} {} db://me:{}@example.org".format(
        *secrets.values()
    )
    [row] = collect_dicts(
        scan_secrets(
            make_df(spark, documents([text])), BlobLedger(spark, f"{tmp_path}/ledger")
        )
    )
    assert {
        finding["kind"]: text[finding["start"] : finding["end"]]
        for finding in row["findings"]
    } == secrets


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger = BlobLedger(spark, f"{tmp_path}/ledger")
    pin_rule = SecretRule("pin", r"pin (\d+)")
    code_rule = SecretRule("code", r"code (\d+)")
    history = [
        ("c1", "a.txt", "pin 12 code 3"),
        ("c1", "copy.txt", "pin 12 code 3"),
        ("c1", None, "nothing"),
    ]

    def scan(rules):
        versions = spark.createDataFrame(
            history, "commit STRING, path STRING, text STRING"
        )
        rows = collect_dicts(scan_secrets(versions, ledger, ["commit", "path"], rules))
        n_pairs = ledger.read().agg(F.sum(F.size("rule_versions"))).first()[0]
        return {
            (row["commit"], row["path"]): sort_rows(row["findings"]) for row in rows
        }, n_pairs

    both_findings = [("code", 12, 13), ("pin", 4, 6)]
    expected = {
        ("c1", "a.txt"): both_findings,
        ("c1", "copy.txt"): both_findings,
        ("c1", None): [],
    }
    assert scan([pin_rule, code_rule]) == (expected, 4)

    history += [("c2", "a.txt", "pin 9876"), ("c3", "a.txt", "pin 12 code 3")]
    assert scan([pin_rule, code_rule]) == (
        expected | {("c2", "a.txt"): [("pin", 4, 8)], ("c3", "a.txt"): both_findings},
        6,
    )

    findings, n_pairs = scan([SecretRule("pin", r"pin (\d+)", min_length=4), code_rule])
    assert (findings["c1", "a.txt"], findings["c2", "a.txt"], n_pairs) == (
        [("code", 12, 13)],
        [("pin", 4, 8)],
        9,
    )


def test_changing_whole_match_invalidates_cached_spans(spark, tmp_path):
    ledger = BlobLedger(spark, f"{tmp_path}/ledger")
    docs = make_df(spark, documents(["my pin 12"]))
    for whole_match, start in [(False, 7), (True, 3)]:
        [row] = collect_dicts(
            scan_secrets(
                docs,
                ledger,
                rules=[SecretRule("pin", r"pin (\d+)", whole_match=whole_match)],
            )
        )
        assert sort_rows(row["findings"]) == [("pin", start, 9)]
