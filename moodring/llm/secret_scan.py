"""Incremental secret scanning across all file versions. Each distinct blob is scanned once per rule.

Blobs are content-addressed by SHA-256. A ledger records which rule versions have scanned which blobs
and where they matched. It stores only offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.folders import Folder
from moodring.llm.arrays import prefix_sums
from moodring.llm.words import or_empty
from moodring.operators.joins import lookup_join
from moodring.workspace import materialize, snapshot


@dataclass(frozen=True)
class SecretRule:
    """A Java regex with a single capture group, which holds the secret and must end the match.

    Secrets shorter than ``min_length`` are dropped. A finding spans only the secret, or the full match
    if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Return a content hash of the rule, so that editing it triggers a rescan of all blobs."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{16,})"),
    SecretRule("hex", r"([0123456789abcdef]{24,})"),
)

# Documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])", 40
    ),
    SecretRule("github_token", r"(gh[opsur]_[A-Za-z0-9]{36,})"),
    SecretRule("slack_token", r"(xox[abprs]-[A-Za-z0-9-]{10,})"),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)"),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class BlobLedger:
    """An append-only Parquet table with one row per blob and scan.

    Each row holds both the rule versions that were run and their findings, so an interrupted scan
    leaves only valid rows and the next scan completes the remaining work. Duplicate rows are harmless.
    """

    SCHEMA = "blob BINARY, rule_versions ARRAY<STRING>, spans ARRAY<STRUCT<rule_version: STRING, start: INT, end: INT>>"

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._folder.create()

    def read(self) -> DataFrame:
        return self._folder.spark.read.schema(self.SCHEMA).parquet(self._folder.path)

    def append(self, scans: DataFrame) -> None:
        scans.write.mode("append").parquet(self._folder.path)


def scan_secrets(
    file_versions: DataFrame,
    ledger: BlobLedger,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan the ``text`` of each row in ``file_versions`` and return its ``path_columns`` and ``findings``.

    The path columns identify where a text came from, such as repository, commit and file. Findings are
    ``(kind, start, end)`` in code points, end exclusive, sorted by start and then by rule order.
    Each rule reports its leftmost non-overlapping matches. Only (blob, rule) pairs missing from the
    ledger are scanned, and the results are appended to it.

    Null and empty texts have no findings. Duplicate rows and rows with null paths are preserved.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    rule_versions = F.lit([rule.version for rule in rules])
    texts = file_versions.select(
        F.struct(*path_columns).alias("path"), or_empty("text").alias("text")
    )
    hashed_texts = texts.withColumn("blob", F.unhex(F.sha2("text", 256)))
    paths = materialize(hashed_texts.drop("text"), columnar=True)

    pending = hashed_texts.join(
        _find_pending_scans(paths, ledger.read(), rule_versions), ["blob", "path"]
    )
    ledger.append(
        pending.select(
            "blob",
            "rule_versions",
            F.concat(*map(_find_secret_spans, rules)).alias("spans"),
        )
    )

    findings = lookup_join(
        paths,
        snapshot(_aggregate_findings(ledger.read(), rules), columnar=True),
        ["blob"],
    )
    return findings.select(
        "path.*", F.coalesce("findings", F.array()).alias("findings")
    )


def _find_pending_scans(
    paths: DataFrame, scans: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return the blobs with pending ``rule_versions``, each with one ``path`` to read it from.

    The result is materialized so Spark knows its size and can avoid shuffling texts when it is small.
    """
    blobs = paths.groupBy("blob").agg(F.min("path").alias("path"))
    scanned = scans.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    missing_versions = F.array_except(rule_versions, F.coalesce("seen", F.array()))
    pending = blobs.join(scanned, "blob", "left").select(
        "blob", "path", missing_versions.alias("rule_versions")
    )
    return materialize(pending.filter(F.size("rule_versions") > 0), columnar=True)


def _find_secret_spans(rule: SecretRule) -> Column:
    """Find a rule's spans if it is pending. Spark returns no match offsets, so use prefix sums of lengths."""
    pattern = F.lit(rule.pattern)
    gaps = F.split("text", rule.pattern)
    matches = F.regexp_extract_all("text", pattern, 0)
    secrets = F.regexp_extract_all("text", pattern, 1)
    segment_lengths = F.array_compact(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
    )

    def build_span(end: Column, matched_text: Column) -> Column:
        start = end - F.length(matched_text)
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            start.alias("start"),
            end.alias("end"),
        )

    spans = F.zip_with(
        prefix_sums(segment_lengths),
        matches if rule.whole_match else secrets,
        build_span,
    )
    valid_spans = F.zip_with(
        spans,
        secrets,
        lambda span, secret: F.when(F.length(secret) >= rule.min_length, span),
    )
    should_scan = F.array_contains("rule_versions", rule.version) & F.col("text").rlike(
        rule.pattern
    )
    return F.when(should_scan, F.array_compact(valid_spans)).otherwise(F.array())


def _aggregate_findings(scans: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Aggregate findings per blob across all scans, ignoring rule versions that are not in ``rules``."""
    spans = scans.select("blob", F.inline("spans"))
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    ).cast("int")
    active_spans = spans.withColumn("rule", rule_position).filter(F.col("rule") > 0)
    kinds = F.lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        return F.struct(
            F.element_at(kinds, span.rule).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
    return active_spans.groupBy("blob").agg(
        F.transform(sorted_spans, to_finding).alias("findings")
    )
