"""Ingestion, backfill and compaction jobs for the raw JSON archive."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.json_values import (
    MAX_DEPTH,
    nesting_depth,
    allow_duplicate_keys,
)
from moodring.functions.text import safe_folder_name, contains_any
from moodring.operators.lexicon import Lexicon, read_lexicon
from moodring.operators.posts import TRACKED_TERMS, UNKNOWN_LANGUAGE
from moodring.operators.rows import get_earliest_rows
from moodring.operators.scoring import scored_tags
from moodring.operators.windows import SLIDING_MINUTE, window_report
from moodring.sinks.versions import PartitionedTable, VersionedOutput, read_paths
from moodring.sources.archive import parse_archive
from moodring.sources.tables import read_table
from moodring.workspace import Snapshot, new_scratch_path, snapshot

log = logging.getLogger(__name__)


class IngestedArchive:
    """Stores valid archive lines in a typed posts table and invalid lines in a quarantine table."""

    POSTS = (
        "line_id BIGINT, status STRING, post_id BIGINT, created_at TIMESTAMP_NTZ, user_id BIGINT, lang STRING, "
        "text STRING, repost_of_id BIGINT, country_code STRING, file_name STRING"
    )
    QUARANTINE = "line_id BIGINT, status STRING, file_name STRING, payload STRING"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._loads = VersionedOutput(spark, path, label="load")

    def ingest(self, lines: DataFrame) -> None:
        """Append lines that have not been ingested yet, writing and committing both tables in one pass.

        Lines are keyed by ``file_name`` and ``line_id``. For lines read from files, the per-file line number
        is stored as ``line_id``, so keys stay stable when other files are added or removed between loads.
        """
        if "line_no" in lines.columns:
            lines = lines.drop("line_id").withColumnRenamed("line_no", "line_id")
        existing_keys = self._read(
            "file_name STRING, line_id BIGINT", "posts", "quarantine"
        )
        is_ok = F.col("status") == "ok"
        routing = {
            "table": F.when(is_ok, "posts").otherwise("quarantine"),
            "payload": F.when(~is_ok, F.col("payload")),
        }
        with allow_duplicate_keys(self._spark):
            parsed = parse_archive(
                lines.join(existing_keys, existing_keys.columns, "left_anti")
            )
            load_path = self._loads.publish(
                parsed.withColumns(routing).write.partitionBy("table").parquet
            )
        loaded = read_paths(
            self._spark, f"{self.QUARANTINE}, table STRING", [load_path]
        )
        n_deep = loaded.filter(
            (F.col("table") == "quarantine")
            & (nesting_depth(F.col("payload")) > MAX_DEPTH)
        ).count()
        if n_deep:
            log.warning(
                "%d lines nest deeper than %d levels and were quarantined as malformed",
                n_deep,
                MAX_DEPTH,
            )

    def posts(self) -> DataFrame:
        return self._read(self.POSTS, "posts")

    def quarantine(self) -> DataFrame:
        return self._read(self.QUARANTINE, "quarantine")

    def _read(self, schema: str, *tables: str) -> DataFrame:
        loads = self._loads.folders()
        paths = [
            f"{load.path}/table={name}"
            for load in loads
            for name in load.names("table=")
            if name in tables
        ]
        return read_paths(self._spark, schema, paths)


def ingest_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive and return each line as a typed post or with its quarantine reason."""
    archive = IngestedArchive(spark, new_scratch_path(spark, "ingested"))
    archive.ingest(read_table(spark, data_dir, "archive_lines"))
    quarantined = archive.quarantine().select("line_id", "status")
    return (
        archive.posts()
        .drop("file_name")
        .unionByName(quarantined, allowMissingColumns=True)
    )


def open_report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the backfilled report table, partitioned by the date of ``window_end``."""
    schema = "window_end TIMESTAMP_NTZ, n_pairs BIGINT, score_sum BIGINT, day DATE, lang STRING"
    return PartitionedTable(spark, path, schema, "day")


def backfill_report(
    lines: DataFrame,
    lexicon: Lexicon,
    output_path: str,
    date_range: tuple[date, date] | None = None,
    terms: Sequence[str] = TRACKED_TERMS,
) -> int:
    """Rebuild the report by event time from each post's first valid line; return the invalid line count.

    ``date_range`` is the inclusive range of day partitions to overwrite. If omitted, every day on which a
    window ends is overwritten, so pass it when ``lines`` is only part of the archive. If it is given and
    the archive has no valid lines, ``ValueError`` is raised and the partitions are left unchanged.
    """
    is_ok = F.col("status") == "ok"
    in_scope = (
        F.col("lang").isin(*lexicon.languages)
        & _in_window_for_days(date_range)
        & contains_any("text", terms)
    )
    # An out-of-scope line may still be its post's first, so keep it for deduplication but null out its text.
    columns = [
        "line_id",
        "status",
        "post_id",
        "created_at",
        "lang",
        F.when(in_scope, F.col("text")).alias("text"),
    ]
    with allow_duplicate_keys(lines.sparkSession):
        parsed = snapshot(
            parse_archive(lines).select(*columns),
            columnar=True,
            n_skipped=F.count_if(~is_ok),
        )
    if date_range is not None and parsed.totals["n_skipped"] == parsed.n_rows:
        raise ValueError(f"none of the archive's {parsed.n_rows} lines is valid")
    posts = get_earliest_rows(parsed.rows.filter(is_ok), "post_id", "line_id")
    report = window_report(scored_tags(posts, lexicon), "created_at").withColumn(
        "day", F.to_date("window_end")
    )
    target_days = []
    if date_range is not None:
        start_date, end_date = date_range
        target_days = [
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        ]
        report = report.filter(F.col("day").between(start_date, end_date))
    # Write one file per day and language; each has at most one row per tick.
    open_report_table(lines.sparkSession, output_path).replace(
        report.repartition("day", "lang"), target_days, ["lang"]
    )
    log.info(
        "skipped %d invalid lines of %d", parsed.totals["n_skipped"], parsed.n_rows
    )
    return parsed.totals["n_skipped"]


def _in_window_for_days(date_range: tuple[date, date] | None) -> Column:
    """Check whether ``created_at`` falls in a window that may end within ``date_range``."""
    if date_range is None:
        return F.lit(True)
    max_window_end = F.timestamp_add(
        "SECOND", F.lit(SLIDING_MINUTE.length_seconds), "created_at"
    )
    return (F.to_date(max_window_end) >= date_range[0]) & (
        F.to_date("created_at") <= date_range[1]
    )


def backfill_report_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the historical sentiment report from the raw archive and return it."""
    output_path = new_scratch_path(spark, "backfill")
    backfill_report(
        read_table(spark, data_dir, "archive_lines"),
        read_lexicon(spark, data_dir),
        output_path,
    )
    return (
        open_report_table(spark, output_path)
        .read()
        .select("lang", "window_end", "n_pairs", "score_sum")
    )


def compact_archive(lines: DataFrame, output_path: str) -> DataFrame:
    """Publish each post's first valid line as gzipped JSON partitioned by day and language; return the counts.

    The new version of ``output_path`` contains ``posts`` and ``invalid`` directories. It is published only
    if their row counts reconcile with the input. A version with no posts never replaces an existing one.
    """
    is_ok = F.col("status") == "ok"
    versions = VersionedOutput(lines.sparkSession, output_path)
    deduplicated = _deduplicate_lines(lines)
    if not deduplicated.totals["n_kept"] and versions.folders():
        raise ValueError("none of the archive's lines is valid")
    valid_lines = deduplicated.rows.filter(is_ok)

    def write(path: str) -> None:
        # A raw newline in valid JSON can only be whitespace, so it is safe to replace.
        single_line_json = F.replace("payload", F.lit("\n"), F.lit(" "))
        records = valid_lines.select(
            "day",
            safe_folder_name(F.col("lang"), "other").alias("lang"),
            single_line_json,
        )
        rebalanced = records.hint("rebalance", "day", "lang")
        rebalanced.write.partitionBy("day", "lang").text(
            f"{path}/posts", compression="gzip"
        )
        deduplicated.rows.filter(~is_ok).select(*lines.columns, "status").write.parquet(
            f"{path}/invalid"
        )
        _check_compaction(path, deduplicated, lines.count())

    versions.publish(write)
    return valid_lines.groupBy("day", "lang").agg(
        F.count("*").alias("n_posts"),
        F.sum("n_dropped").alias("n_dropped"),
        F.count_distinct("file_name").alias("n_source_files"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
    )


def _deduplicate_lines(lines: DataFrame) -> Snapshot:
    """Snapshot each post's first valid line with its count of dropped duplicates, plus all invalid lines."""
    is_ok = F.col("status") == "ok"
    with allow_duplicate_keys(lines.sparkSession):
        keyed = parse_archive(lines).select(
            # Give each invalid line a unique key so that all lines are parsed and deduplicated in one pass.
            F.struct("post_id", F.when(~is_ok, F.col("line_id"))).alias("key"),
            *lines.columns,
            "status",
            F.to_date("created_at").alias("day"),
            F.coalesce(F.nullif("lang", F.lit("")), F.lit(UNKNOWN_LANGUAGE)).alias(
                "lang"
            ),
        )
        deduplicated = get_earliest_rows(
            keyed, "key", "line_id", (F.count("*") - 1).alias("n_dropped")
        ).drop("key")
        return snapshot(
            deduplicated,
            columnar=True,
            n_kept=F.count_if(is_ok),
            n_dropped=F.sum("n_dropped"),
        )


def _check_compaction(path: str, deduplicated: Snapshot, n_input: int) -> None:
    spark = deduplicated.rows.sparkSession
    n_posts = spark.read.text(
        f"{path}/posts", lineSep="\n", recursiveFileLookup=True
    ).count()
    n_invalid = spark.read.schema("line_id BIGINT").parquet(f"{path}/invalid").count()
    n_dropped = deduplicated.totals["n_dropped"] or 0
    if (
        n_posts != deduplicated.totals["n_kept"]
        or n_posts + n_dropped + n_invalid != n_input
    ):
        raise RuntimeError(
            f"{n_posts} written, {n_dropped} repeated and {n_invalid} invalid lines do not account for {n_input}"
        )


def compact_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the archive, returning counts by day and language."""
    return compact_archive(
        read_table(spark, data_dir, "archive_lines"),
        new_scratch_path(spark, "compacted"),
    )
