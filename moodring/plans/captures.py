"""Recover reports from the captured console output of previous runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import HOUR, floor_div, time_bucket, tick_start
from moodring.functions.text import safe_folder_name
from moodring.operators.joins import lookup_join
from moodring.operators.ordering import with_lag
from moodring.operators.windows import SLIDING_MINUTE
from moodring.sinks.versions import VersionedOutput
from moodring.sources.captures import parse_report_lines
from moodring.sources.tables import read_tables
from moodring.workspace import materialize, new_scratch_path, snapshot

UNKNOWN_SITE = "unknown"
LINES_PER_CHUNK = 100_000


def extract_reports(
    console_lines: DataFrame, capture_runs: DataFrame, output_path: str
) -> DataFrame:
    """Parse lines containing the report marker, publish them as files and return the typed rows.

    The new version of ``output_path`` stores valid lines in their original order under
    ``reports/site=<site>/lang=<lang>`` and malformed lines under ``damaged``.
    """
    sites = snapshot(capture_runs.select("run_id", "site"))
    parsed = materialize(
        lookup_join(parse_report_lines(console_lines), sites, ["run_id"])
    )

    def write(path: str) -> None:
        valid_lines = parsed.filter("is_valid").withColumn(
            "site", safe_folder_name(F.col("site"), UNKNOWN_SITE)
        )
        sorted_lines = valid_lines.orderBy("site", "lang", "run_id", "line_no").select(
            "site", "lang", "line"
        )
        sorted_lines.write.partitionBy("site", "lang").text(f"{path}/reports")
        parsed.filter(~F.col("is_valid")).select(
            "run_id", "line_no", "site", "line"
        ).write.parquet(f"{path}/damaged")

    VersionedOutput(console_lines.sparkSession, output_path).publish(write)
    return parsed.select(
        "run_id",
        "line_no",
        "site",
        "is_valid",
        "lang",
        "printed_time",
        "n_pairs",
        "score_sum",
    )


def extract_report_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract report lines from captured console output as typed rows."""
    captures = read_tables(spark, data_dir, "console_lines", "capture_runs")
    return extract_reports(*captures, new_scratch_path(spark, "captured-reports"))


def repair_timestamps(console_lines: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """Resolve AM/PM for the logged 12-hour timestamps and count skipped reports between consecutive lines.

    For each run, language and date, PM starts at the first line whose timestamp, parsed as AM, is earlier
    than the previous line's or the run's start time. Long runs are processed in chunks.
    """
    run_starts = snapshot(capture_runs.select("run_id", "started_at"))
    reports = parse_report_lines(console_lines).filter("is_valid")
    chunk = floor_div(F.col("line_no"), LINES_PER_CHUNK).alias("piece")
    chunked = reports.select(
        "run_id",
        "lang",
        F.to_date("morning_time").alias("day"),
        chunk,
        "line_no",
        "morning_time",
    )
    lines = materialize(chunked)

    day_keys = ["run_id", "lang", "day"]
    am_time = F.col("morning_time")
    lagged = lookup_join(
        with_lag(lines, day_keys, "line_no", "morning_time", "previous"),
        run_starts,
        ["run_id"],
    )
    rollovers = lagged.filter(am_time < F.greatest("previous", "started_at"))
    pm_starts = snapshot(
        rollovers.groupBy(*day_keys).agg(F.min("line_no").alias("afternoon_from"))
    )
    pm_offset = F.when(
        F.col("line_no") >= F.col("afternoon_from"), 12 * HOUR
    ).otherwise(0)
    corrected = lookup_join(lines, pm_starts, day_keys).withColumn(
        "second", time_bucket(am_time, 1) + pm_offset
    )

    gap = F.col("second") - F.col("previous")
    return with_lag(
        corrected, ["run_id", "lang"], "line_no", "second", "previous"
    ).select(
        "run_id",
        "line_no",
        "lang",
        tick_start(F.col("second"), 1).alias("reported_at"),
        gap.alias("gap_seconds"),
        F.greatest(
            F.floor(gap / SLIDING_MINUTE.slide_seconds + 0.5) - 1, F.lit(0)
        ).alias("n_skipped"),
    )


def repair_capture_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected timestamps for captured report lines and the number of reports skipped between them."""
    return repair_timestamps(
        *read_tables(spark, data_dir, "console_lines", "capture_runs")
    )


def summarise_runs(console_lines: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """Compute report statistics per run and language, with site-level means. Duplicate lines count once."""
    metrics = {"pairs": "n_pairs", "score": "score_sum"}
    valid_lines = parse_report_lines(console_lines).filter("is_valid")
    reports = valid_lines.select("run_id", "line", "lang", *metrics.values()).distinct()
    agg_exprs = [F.count("*").alias("n_reports")]
    for name, column in metrics.items():
        total = F.sum(F.col(column).cast("decimal(28,0)"))
        agg_exprs += [
            F.min(column).alias(f"min_{name}"),
            F.max(column).alias(f"max_{name}"),
            total.alias(name),
        ]
    by_run = reports.groupBy("run_id", "lang").agg(*agg_exprs)
    with_site = by_run.join(capture_runs.select("run_id", "site"), "run_id", "left")
    run_stats = materialize(with_site.fillna({"site": UNKNOWN_SITE}))

    site_means = [
        (F.sum(name).cast("double") / F.sum("n_reports")).alias(f"site_mean_{name}")
        for name in metrics
    ]
    site_stats = snapshot(run_stats.groupBy("site", "lang").agg(*site_means))
    run_means = {
        f"mean_{name}": F.col(name).cast("double") / F.col("n_reports")
        for name in metrics
    }
    joined = lookup_join(run_stats.withColumns(run_means), site_stats, ["site", "lang"])
    stat_cols = [
        f"{stat}_{name}" for name in metrics for stat in ("min", "mean", "max")
    ]
    return joined.select(
        "run_id",
        "lang",
        "site",
        "n_reports",
        *stat_cols,
        "site_mean_pairs",
        "site_mean_score",
    )


def capture_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics per captured run and language, compared with all runs from the same site."""
    return summarise_runs(
        *read_tables(spark, data_dir, "console_lines", "capture_runs")
    )
