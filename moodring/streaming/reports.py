"""Sliding-window reports on the live feed. Each window is written once, after the watermark passes its end."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.folders import Folder
from moodring.functions.clock import from_instant
from moodring.functions.formats import format_pair_line, format_report_line
from moodring.functions.text import contains_any
from moodring.operators.lexicon import Lexicon, read_lexicon
from moodring.operators.posts import (
    LATE_AFTER_SECONDS,
    TRACKED_TERMS,
    is_late,
    language_or_unknown,
)
from moodring.operators.rankings import RANKING_LENGTHS, format_rankings, rank_top_pairs
from moodring.operators.scoring import scored_tags
from moodring.operators.terms import TermTable, explode_topics
from moodring.operators.windows import SLIDING_MINUTE, SlidingWindow
from moodring.sources.feed import deliveries
from moodring.sources.tables import read_table
from moodring.streaming.feed_clock import reduce_with_watermark
from moodring.streaming.replay import replay
from moodring.streaming.run import LiveRun, print_lines
from moodring.streaming.scoring import make_tracked_post_scorer
from moodring.streaming.sliding import Closing, SlidingPairs

_WINDOW_FIELDS = "lang STRING, window_end TIMESTAMP_NTZ"
REPORT_SCHEMA = f"{_WINDOW_FIELDS}, n_pairs BIGINT, score_sum BIGINT, line STRING"
RANKINGS_SCHEMA = f"{_WINDOW_FIELDS}, rank INT, score INT, hashtag STRING, n_posts BIGINT, n_pairs BIGINT, line STRING"
PAIRS = f"{_WINDOW_FIELDS}, score INT, hashtag STRING, n_posts BIGINT, line STRING"
EVENT_TIME_REPORT_SCHEMA = (
    f"{_WINDOW_FIELDS}, n_posts BIGINT, n_pairs BIGINT, score_sum BIGINT"
)
TOPIC_REPORT_SCHEMA = f"topic STRING, {EVENT_TIME_REPORT_SCHEMA}"
VOLUME_SCHEMA = f"{_WINDOW_FIELDS}, n_rows BIGINT, n_tracked BIGINT, n_reposts BIGINT"


def start_report(
    feed: DataFrame,
    run: LiveRun,
    lexicon: Lexicon,
    terms: Sequence[str] = TRACKED_TERMS,
    window: SlidingWindow = SLIDING_MINUTE,
    console: bool = False,
) -> None:
    """Report the number of distinct score-hashtag pairs and their total score per language and window.

    Writes the ``report`` table and the same rows as text to ``lines``. If ``console`` is set, also prints them.
    """

    def publish(closed_windows: Closing) -> None:
        # A batch has one row per language and time bucket, regardless of the number of posts.
        sorted_df = (
            closed_windows.report()
            .repartition("lang")
            .sortWithinPartitions("window_end", "lang")
        )
        report_df = run.store_batch(
            "report",
            closed_windows.batch.id,
            sorted_df.withColumn("line", format_report_line()),
        )
        run.write_batch(
            "lines", closed_windows.batch.id, report_df.select("line").write.text
        )
        if console:
            print_lines(report_df.select("line"))

    SlidingPairs(window, count_posts=False).start(
        feed, run, make_tracked_post_scorer(lexicon, terms), publish
    )


def live_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return the main job's report lines."""
    return replay(spark, data_dir, start_report, read_lexicon(spark, data_dir)).read(
        "report", REPORT_SCHEMA
    )


def start_rankings(
    feed: DataFrame,
    run: LiveRun,
    lexicon: Lexicon,
    terms: Sequence[str] = TRACKED_TERMS,
    window: SlidingWindow = SLIDING_MINUTE,
    console: bool = False,
    lengths: Mapping[str, int] = RANKING_LENGTHS,
) -> None:
    """Rank the most frequent score-hashtag pairs per language and window.

    Writes the ``rankings`` table, and each ranking with its header as text to ``lines``. If ``console``
    is set, also prints them.
    """

    def publish(closed_windows: Closing) -> None:
        rankings_df = run.store_batch(
            "rankings",
            closed_windows.batch.id,
            rank_top_pairs(closed_windows.pair_counts(), lengths),
        )
        lines_df = format_rankings(rankings_df, window)
        run.write_batch("lines", closed_windows.batch.id, lines_df.write.text)
        if console:
            print_lines(lines_df)

    SlidingPairs(window).start(
        feed, run, make_tracked_post_scorer(lexicon, terms), publish
    )


def live_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return the streaming rankings of score-hashtag pairs."""
    return replay(spark, data_dir, start_rankings, read_lexicon(spark, data_dir)).read(
        "rankings", RANKINGS_SCHEMA
    )


def start_pair_files(
    feed: DataFrame,
    run: LiveRun,
    lexicon: Lexicon,
    terms: Sequence[str] = TRACKED_TERMS,
    window: SlidingWindow = SLIDING_MINUTE,
) -> None:
    """Write each window's pair counts to the ``pairs`` table and as text to ``output-<lang>``."""

    def publish(closed_windows: Closing) -> None:
        batch_id = closed_windows.batch.id
        pairs_df = run.store_batch(
            "pairs",
            batch_id,
            closed_windows.pair_counts().withColumn("line", format_pair_line()),
        )
        write_lines = pairs_df.select("lang", "line").write.partitionBy("lang").text
        staging_dir = Folder(
            run.spark, run.write_batch("_lines", batch_id, write_lines)
        )
        for lang in staging_dir.names("lang="):
            run.adopt_batch(f"output-{lang}", batch_id, staging_dir / f"lang={lang}")

    SlidingPairs(window).start(
        feed, run, make_tracked_post_scorer(lexicon, terms), publish
    )


def live_pair_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return the score-hashtag counts per window."""
    return replay(
        spark, data_dir, start_pair_files, read_lexicon(spark, data_dir)
    ).read("pairs", PAIRS)


def start_topic_report(
    feed: DataFrame,
    run: LiveRun,
    lexicon: Lexicon,
    track_terms: DataFrame,
    window: SlidingWindow = SLIDING_MINUTE,
) -> None:
    """Write the report for all tracked topics to the ``report`` table, avoiding a separate job per term."""
    term_table = TermTable(track_terms)

    def score_by_topic(posts_df: DataFrame) -> DataFrame:
        return explode_topics(term_table.with_matches(scored_tags(posts_df, lexicon)))

    SlidingPairs(window, keys=["topic", "lang"]).start(
        feed, run, score_by_topic, partial(_write_report, run)
    )


def _write_report(run: LiveRun, closing: Closing) -> None:
    run.write_batch("report", closing.batch.id, closing.report().write.parquet)


def live_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return the streaming report for every tracked topic."""
    lexicon = read_lexicon(spark, data_dir)
    track_terms = read_table(spark, data_dir, "track_terms")
    return replay(spark, data_dir, start_topic_report, lexicon, track_terms).read(
        "report", TOPIC_REPORT_SCHEMA
    )


def start_event_time_report(
    feed: DataFrame,
    run: LiveRun,
    lexicon: Lexicon,
    window: SlidingWindow = SLIDING_MINUTE,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> None:
    """Write a report windowed by event time (``created_at``) to ``report``, and route late deliveries to ``late``.

    Windows close based on arrival time minus the allowed lateness. If they closed based on creation time,
    a single future-dated post would close windows whose posts have yet to arrive.
    """

    def score_on_time_posts(posts_df: DataFrame) -> DataFrame:
        return scored_tags(posts_df.filter(~is_late(late_after_seconds)), lexicon)

    sliding_pairs = SlidingPairs(
        window, time="created_at", wait_seconds=late_after_seconds
    )
    sliding_pairs.start(feed, run, score_on_time_posts, partial(_write_report, run))
    run.append_table(deliveries(feed).filter(is_late(late_after_seconds)), "late")


def stream_event_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return the streaming report windowed by creation time."""
    run = replay(
        spark, data_dir, start_event_time_report, read_lexicon(spark, data_dir)
    )
    return run.read("report", EVENT_TIME_REPORT_SCHEMA)


def start_volume(
    feed: DataFrame,
    run: LiveRun,
    terms: Sequence[str] = TRACKED_TERMS,
    window: SlidingWindow = SLIDING_MINUTE,
) -> None:
    """Write total, tracked and repost delivery counts per language and window to the ``volume`` table."""
    metrics = {
        "n_rows": F.count("*"),
        "n_tracked": F.count_if(contains_any("text", terms)),
        "n_reposts": F.count("repost_of_id"),
    }

    def count_per_bucket(posts_df: DataFrame) -> DataFrame:
        # Pre-aggregate to one representative delivery per time bucket, so windowing replicates buckets, not raw rows.
        representative_cols = [
            F.min(name).alias(name) for name in ("post_id", "received_at")
        ]
        by_bucket = posts_df.groupBy(language_or_unknown(), window.tick("received_at"))
        return by_bucket.agg(
            *representative_cols,
            *(metric.alias(name) for name, metric in metrics.items()),
        )

    schema = "lang STRING, n_rows BIGINT, n_tracked BIGINT, n_reposts BIGINT"
    buckets_df = reduce_with_watermark(
        feed, run, window.slide_seconds, count_per_bucket, schema
    )
    window_col = F.window(
        "event_time",
        f"{window.length_seconds} seconds",
        f"{window.slide_seconds} seconds",
    )
    counts_df = buckets_df.groupBy(window_col, "lang").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    run.append_table(
        counts_df.select(
            "lang", from_instant("window.end").alias("window_end"), *metrics
        ),
        "volume",
    )


def stream_window_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return the feed volume per language and one-minute sliding window."""
    return replay(spark, data_dir, start_volume).read("volume", VOLUME_SCHEMA)
