"""CLI subcommands. Each parameter after ``spark`` maps to a command-line argument of the same name."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from moodring.catalog import named_queries
from moodring.cli.live_jobs import LIVE_JOBS, LiveOptions
from moodring.cli.stored_tables import LIVE_TABLES, STORED_TABLES
from moodring.functions.clock import MINUTE
from moodring.learning.classifiers import train_on_labels
from moodring.learning.naive_bayes import save_model
from moodring.learning.sentence_model import compare_with_word_lists
from moodring.operators.lexicon import load_lexicon
from moodring.operators.posts import TRACKED_TERMS
from moodring.operators.windows import SlidingWindow
from moodring.plans.archive import IngestedArchive, backfill_report, compact_archive
from moodring.plans.captures import extract_reports
from moodring.plans.corrections import PostStore, PublishedReport
from moodring.plans.posts import export_one_line_texts
from moodring.plans.reports import publish_report_lines, build_tracked_report
from moodring.plans.word_lists import ScoreStore, WordListStore, publish_lexicon
from moodring.session import (
    STATE_STORE_SETTINGS,
    session_settings,
    exclude_configured_settings,
)
from moodring.sinks.retention import list_superseded_paths
from moodring.sinks.versions import VersionedOutput
from moodring.sources.archive import load_archive
from moodring.sources.feed import read_feed, read_raw_feed, send_keep_alive
from moodring.sources.tables import read_table_at
from moodring.streaming.archiving import publish_manifest, read_dump, start_raw_archive
from moodring.streaming.progress import logged_progress
from moodring.streaming.run import BATCH_SECONDS, DISORDER_SECONDS, LiveRun


def _posts(spark: SparkSession, path: str) -> DataFrame:
    return read_table_at(spark, path, "posts")


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a named query on a directory of tables; show the first rows or write the result to a new directory."""
    result = named_queries()[name](spark, tables)
    if output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output)


def live(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    word_lists: str | None = None,
    terms: Sequence[str] = TRACKED_TERMS,
    window_minutes: int = 1,
    batch_seconds: int = BATCH_SECONDS,
    disorder_seconds: int = DISORDER_SECONDS,
    source_format: str = "parquet",
    max_files_per_batch: int | None = None,
    edits: str | None = None,
    model: str | None = None,
    track_terms: str | None = None,
    notices: str | None = None,
    console: bool = False,
    wait_for_feed: bool = False,
    once: bool = False,
) -> None:
    """Run a streaming job on the feed. Restarting with the same output resumes where the job stopped."""
    start_job, build_args = LIVE_JOBS[job]
    paths = {
        "--word-lists": word_lists,
        "--edits": edits,
        "--model": model,
        "--track-terms": track_terms,
        "--notices": notices,
    }
    job_args = build_args(
        LiveOptions(spark, terms, window_minutes, batch_seconds, console, paths)
    )
    run = LiveRun(
        spark,
        output,
        None if once else batch_seconds,
        disorder_seconds,
        not wait_for_feed,
    )
    if start_job is start_raw_archive:
        feed = read_raw_feed(spark, source, max_files_per_batch)
    else:
        feed = read_feed(spark, source, source_format, max_files_per_batch)
    with session_settings(
        spark, exclude_configured_settings(spark, STATE_STORE_SETTINGS)
    ), logged_progress(spark):
        start_job(feed, run, *job_args)
        run.wait()


def report(
    spark: SparkSession,
    posts: str,
    word_lists: str,
    output: str,
    terms: Sequence[str] = TRACKED_TERMS,
    window_minutes: int = 1,
    batch_seconds: int = BATCH_SECONDS,
) -> None:
    """Write the lines that the streaming report would have produced for stored posts."""
    window = SlidingWindow(window_minutes * MINUTE, batch_seconds)
    publish_report_lines(
        build_tracked_report(
            _posts(spark, posts), load_lexicon(spark, word_lists), terms, window
        ),
        output,
    )


def keep_alive(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    at: datetime | None = None,
) -> None:
    """Mark the feed as complete up to a timestamp so that streaming jobs can close their windows."""
    send_keep_alive(spark, source, at or datetime.now(UTC), source_format)


def manifest(spark: SparkSession, dump: str, output: str) -> None:
    """Write a manifest of the batches saved by the batch-dump job."""
    publish_manifest(spark, dump, output)


def restore(
    spark: SparkSession, dump: str, stretch: tuple[datetime, datetime], output: str
) -> None:
    """Restore dumped posts in a time range to a new directory, for use as a table or a replayable feed."""
    read_dump(spark, dump, stretch).drop("batch_name").write.parquet(output)


def load_word_lists(spark: SparkSession, word_lists: str, output: str) -> None:
    """Validate the word lists and replace the lexicon table."""
    publish_lexicon(load_lexicon(spark, word_lists), output)


def edit_word_lists(
    spark: SparkSession, edits: str, output: str, word_lists: str | None = None
) -> None:
    """Merge edits into the stored word lists and print the directory containing the new list files."""
    store = WordListStore(spark, output)
    if word_lists is not None:
        store.add_lists(load_lexicon(spark, word_lists).entries)
    store.apply_edits(read_table_at(spark, edits, "word_list_edits"))
    print(store.publish_files())


def ingest(spark: SparkSession, archive: str, output: str) -> None:
    """Ingest new archive lines into the typed post table, quarantining invalid ones."""
    IngestedArchive(spark, output).ingest(load_archive(spark, archive))


def backfill(
    spark: SparkSession,
    archive: str,
    word_lists: str,
    output: str,
    days: tuple[date, date] | None = None,
    terms: Sequence[str] = TRACKED_TERMS,
) -> None:
    """Backfill the report for past days from the archive."""
    n_skipped = backfill_report(
        load_archive(spark, archive),
        load_lexicon(spark, word_lists),
        output,
        days,
        terms,
    )
    print(f"skipped {n_skipped} invalid lines")


def compact(spark: SparkSession, archive: str, output: str) -> None:
    """Compact the archive, removing duplicate posts."""
    compact_archive(load_archive(spark, archive), output)


def extract_captures(
    spark: SparkSession, console_lines: str, capture_runs: str, output: str
) -> None:
    """Parse captured console output into report files per site and language."""
    lines = read_table_at(spark, console_lines, "console_lines")
    extract_reports(lines, read_table_at(spark, capture_runs, "capture_runs"), output)


def export_texts(spark: SparkSession, posts: str, output: str) -> None:
    """Export post texts, one per line."""
    export_one_line_texts(_posts(spark, posts), output)


def store_posts(spark: SparkSession, posts: str, output: str) -> None:
    """Add posts to the raw post store, skipping those known to be deleted."""
    PostStore(spark, output).add_posts(_posts(spark, posts))


def delete_posts(spark: SparkSession, notices: str, output: str) -> None:
    """Apply deletion notices to the raw post store."""
    PostStore(spark, output).delete(read_table_at(spark, notices, "post_deletions"))


def publish_report(
    spark: SparkSession, posts: str, word_lists: str, output: str
) -> None:
    """Publish the event-time report in a form that supports merging late-arriving posts."""
    PublishedReport(spark, output).publish(
        _posts(spark, posts), load_lexicon(spark, word_lists)
    )


def merge_late(spark: SparkSession, posts: str, word_lists: str, output: str) -> None:
    """Merge late-arriving posts into a published report."""
    PublishedReport(spark, output).merge(
        _posts(spark, posts), load_lexicon(spark, word_lists)
    )


def store_scores(spark: SparkSession, posts: str, word_lists: str, output: str) -> None:
    """Store one score per post."""
    ScoreStore(spark, output).add_posts(
        _posts(spark, posts), load_lexicon(spark, word_lists)
    )


def rescore(
    spark: SparkSession,
    posts: str,
    word_lists: str,
    output: str,
    edits: str | None = None,
) -> None:
    """Recompute stored scores after word-list edits. With --edits, only rescore posts containing an edited word."""
    edit_log = edits and read_table_at(spark, edits, "word_list_edits")
    changed = ScoreStore(spark, output).rescore(
        _posts(spark, posts), load_lexicon(spark, word_lists), edit_log
    )
    print(f"changed {changed.count()} scores")


def train(
    spark: SparkSession, posts: str, word_lists: str, labels: str, output: str
) -> None:
    """Train and save the naive Bayes models used by the class-counts job."""
    inputs = (
        _posts(spark, posts),
        load_lexicon(spark, word_lists),
        read_table_at(spark, labels, "post_labels"),
    )
    save_model(train_on_labels(*inputs), output)


def score_sentences(
    spark: SparkSession, posts: str, word_lists: str, sentence_model: str, output: str
) -> None:
    """Score posts with a pretrained sentence model and write the results alongside their word-list scores."""
    model = read_table_at(spark, sentence_model, "sentence_model")
    comparison = compare_with_word_lists(
        _posts(spark, posts), load_lexicon(spark, word_lists), model
    )
    VersionedOutput(spark, output).publish_table(comparison)


def export(spark: SparkSession, table: str, store: str, output: str) -> None:
    """Export a snapshot of a job's table to a new directory as plain Parquet for other tools."""
    STORED_TABLES[table](spark, store).write.parquet(output)


def compact_tables(spark: SparkSession, store: str) -> None:
    """Compact older commits in a streaming job's table. Safe to use while the job is running."""
    for open_table in LIVE_TABLES.values():
        open_table(LiveRun(spark, store)).compact()


def superseded(spark: SparkSession, output: str) -> None:
    """Print the superseded paths in an output directory that readers no longer need."""
    for path in list_superseded_paths(spark, output):
        print(path)


COMMANDS = [
    query,
    live,
    report,
    keep_alive,
    manifest,
    restore,
    load_word_lists,
    edit_word_lists,
    ingest,
    backfill,
    compact,
    extract_captures,
    export_texts,
    store_posts,
    delete_posts,
    publish_report,
    merge_late,
    store_scores,
    rescore,
    train,
    score_sentences,
    export,
    compact_tables,
    superseded,
]
