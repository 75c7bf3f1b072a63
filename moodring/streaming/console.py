"""Console output for the live report. Prints every language at every tick, even when the feed is idle."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import MICROS_PER_SECOND, MINUTE
from moodring.functions.formats import format_ranking_header, format_report_line
from moodring.operators.lexicon import Lexicon, read_lexicon
from moodring.operators.posts import TRACKED_TERMS
from moodring.operators.rankings import RANKING_KEY, get_top_pairs
from moodring.operators.windows import SLIDING_MINUTE, SlidingWindow
from moodring.streaming.replay import replay
from moodring.streaming.run import LiveRun, print_lines
from moodring.streaming.scoring import make_tracked_post_scorer
from moodring.streaming.sliding import Closing, SlidingPairs

TICKS_SCHEMA = "lang STRING, window_end TIMESTAMP_NTZ, n_pairs BIGINT, score_sum BIGINT, header STRING"


def start_console_ticks(
    feed: DataFrame,
    run: LiveRun,
    lexicon: Lexicon,
    terms: Sequence[str] = TRACKED_TERMS,
    window: SlidingWindow = SLIDING_MINUTE,
    console: bool = True,
) -> None:
    """Print each language's header and top pairs at every tick, plus its report line if it has pairs.

    Also writes the metrics to the ``ticks`` table and the printed text to ``lines``. The feed has no
    event time until its first row arrives, so until then empty headers are printed but not stored.
    """
    header = format_ranking_header(window.length_seconds / MINUTE)
    languages = F.explode(F.lit(sorted(lexicon.list_languages))).alias("lang")

    def publish_windows(closing: Closing) -> None:
        window_indices = _clip_windows_to_feed(closing)
        if console and not closing.batch.after.has_begun:
            print_lines(
                run.spark.range(1, numPartitions=1)
                .select(languages, F.lit(0).alias("n_pairs"))
                .select(header)
            )
        if not window_indices:
            return
        time_spine = run.spark.range(window_indices.start, window_indices.stop).select(
            languages, window.end(F.col("id"))
        )
        metrics = time_spine.join(closing.report(), list(RANKING_KEY), "left").fillna(0)
        ticks = run.store_batch(
            "ticks", closing.batch.id, metrics.withColumn("header", header)
        )
        lines = _format_console_lines(ticks, get_top_pairs(closing.pair_counts()))
        run.write_batch("lines", closing.batch.id, lines.write.text)
        if console:
            print_lines(lines)

    SlidingPairs(window).start(
        feed,
        run,
        make_tracked_post_scorer(lexicon, terms),
        publish_windows,
        also_idle=True,
    )


def _clip_windows_to_feed(closing: Closing) -> range:
    """Return the indices of the closing windows that overlap the feed's time range."""
    window = closing.pairs.window
    clock = closing.batch.after
    slide_us = window.slide_seconds * MICROS_PER_SECOND
    first_tick = clock.first_us // slide_us
    latest_tick = clock.latest_us // slide_us
    return range(
        max(closing.numbers.start, first_tick),
        min(closing.numbers.stop, latest_tick + window.n_ticks),
    )


def _format_console_lines(ticks: DataFrame, top_pairs: DataFrame) -> DataFrame:
    heading = F.concat_ws(
        "\n", F.when(F.col("n_pairs") > 0, format_report_line()), "header"
    )
    lines = ticks.select(*RANKING_KEY, F.lit(0).alias("rank"), heading.alias("line"))
    return (
        lines.unionByName(top_pairs.select(*lines.columns))
        .orderBy("window_end", "lang", "rank")
        .select("line")
    )


def live_console_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored posts and return the metrics and header for every language and tick."""
    run = replay(
        spark,
        data_dir,
        partial(start_console_ticks, console=False),
        read_lexicon(spark, data_dir),
    )
    return run.read("ticks", TICKS_SCHEMA)
