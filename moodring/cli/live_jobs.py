"""Registry of the streaming jobs available from the CLI and the options each one uses."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moodring.functions.clock import MINUTE
from moodring.operators.lexicon import Lexicon, load_lexicon
from moodring.operators.windows import SlidingWindow
from moodring.sources.tables import SCHEMAS, read_table_at
from moodring.streaming import (
    archiving,
    classification,
    console,
    feeds,
    monitors,
    redeliveries,
    replies,
    reports,
    retractions,
    upserts,
)


@dataclass(frozen=True)
class LiveOptions:
    """Builds job arguments from CLI options. A path option is required only if the job accesses it."""

    spark: SparkSession
    terms: Sequence[str]
    window_minutes: int
    batch_seconds: int
    console: bool
    paths: dict[str, str | None]

    def path(self, option: str) -> str:
        if self.paths[option] is None:
            raise SystemExit(f"this job needs {option}")
        return self.paths[option]

    def lexicon(self) -> Lexicon:
        return load_lexicon(self.spark, self.path("--word-lists"))

    def window(self) -> SlidingWindow:
        return SlidingWindow(self.window_minutes * MINUTE, self.batch_seconds)

    def track_terms(self) -> DataFrame:
        return read_table_at(self.spark, self.path("--track-terms"), "track_terms")

    def notice_stream(self) -> DataFrame:
        return self.spark.readStream.schema(SCHEMAS["post_deletions"]).parquet(
            self.path("--notices")
        )

    def edit_reader(self) -> Callable[[], DataFrame]:
        path = self.path("--edits")
        return lambda: read_table_at(self.spark, path, "word_list_edits")


# Job name -> (start function, builder for the arguments that follow feed and run).
LIVE_JOBS: dict[str, tuple[Callable[..., None], Callable[[LiveOptions], list]]] = {
    "report": (
        reports.start_report,
        lambda opts: [opts.lexicon(), opts.terms, opts.window(), opts.console],
    ),
    "rankings": (
        reports.start_rankings,
        lambda opts: [opts.lexicon(), opts.terms, opts.window(), opts.console],
    ),
    "console": (
        console.start_console_ticks,
        lambda opts: [opts.lexicon(), opts.terms, opts.window()],
    ),
    "pair-files": (
        reports.start_pair_files,
        lambda opts: [opts.lexicon(), opts.terms, opts.window()],
    ),
    "topic-report": (
        reports.start_topic_report,
        lambda opts: [opts.lexicon(), opts.track_terms(), opts.window()],
    ),
    "event-time-report": (
        reports.start_event_time_report,
        lambda opts: [opts.lexicon(), opts.window()],
    ),
    "volume": (reports.start_volume, lambda opts: [opts.terms, opts.window()]),
    "scored-feed": (feeds.start_scored_feed, lambda opts: [opts.lexicon(), opts.terms]),
    "drop-redeliveries": (redeliveries.start_redelivery_filter, lambda opts: []),
    "scores-with-edits": (
        feeds.start_scores_with_edits,
        lambda opts: [opts.lexicon(), opts.edit_reader()],
    ),
    "json-archive": (archiving.start_json_archive, lambda opts: [opts.terms]),
    "raw-archive": (archiving.start_raw_archive, lambda opts: [opts.terms]),
    "batch-dump": (archiving.start_batch_dump, lambda opts: [opts.terms]),
    "scored-posts": (upserts.start_scored_post_upserts, lambda opts: [opts.lexicon()]),
    "hashtag-totals": (
        upserts.start_hashtag_total_upserts,
        lambda opts: [opts.lexicon()],
    ),
    "retractions": (
        retractions.start_retractions,
        lambda opts: [opts.lexicon(), opts.notice_stream()],
    ),
    "mood-alerts": (monitors.start_mood_alerts, lambda opts: [opts.lexicon()]),
    "hashtag-bursts": (monitors.start_hashtag_bursts, lambda opts: [opts.lexicon()]),
    "decayed-moods": (monitors.start_decayed_moods, lambda opts: [opts.lexicon()]),
    "heavy-pairs": (monitors.start_heavy_pairs, lambda opts: [opts.lexicon()]),
    "reply-matches": (replies.start_reply_matching, lambda opts: [opts.lexicon()]),
    "class-counts": (
        classification.start_classification,
        lambda opts: [opts.path("--model")],
    ),
}
