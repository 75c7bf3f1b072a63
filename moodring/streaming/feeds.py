"""Streaming jobs that emit individual posts with their sentiment scores."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodring.functions.clock import HOUR, to_epoch_micros, time_bucket
from moodring.functions.formats import format_feed_line, sentiment_label
from moodring.functions.text import lowercase_tokens, preview
from moodring.operators.edits import filter_valid_edits, weight_changes
from moodring.operators.joins import lookup_join
from moodring.operators.lexicon import Lexicon, read_lexicon
from moodring.operators.posts import (
    TRACKED_TERMS,
    filter_scored_languages,
    filter_tracked_posts,
)
from moodring.operators.scoring import total_weight, with_score, with_score_and_counts
from moodring.operators.words import WordTable
from moodring.sources.feed import deliveries
from moodring.sources.tables import read_table
from moodring.streaming.replay import replay
from moodring.streaming.run import LiveRun
from moodring.workspace import snapshot

_SCORED_FIELDS = "post_id BIGINT, received_at TIMESTAMP_NTZ, lang STRING, score INT"
SCORED_FEED_SCHEMA = f"{_SCORED_FIELDS}, label STRING, preview STRING, line STRING"
VERSIONED_SCORES_SCHEMA = f"{_SCORED_FIELDS}, list_version BIGINT"


def _select_scorable_posts(feed: DataFrame, lexicon: Lexicon) -> DataFrame:
    return filter_scored_languages(deliveries(feed), lexicon.languages).select(
        "post_id", "received_at", "lang", "text"
    )


def start_scored_feed(
    feed: DataFrame,
    run: LiveRun,
    lexicon: Lexicon,
    terms: Sequence[str] = TRACKED_TERMS,
) -> None:
    """Emit the score, sentiment label and preview of each tracked post with at least one content word.

    Writes the ``scored`` table, and the same rows as text to ``lines``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = (
            with_score_and_counts(batch_df, lexicon)
            .filter(F.col("n_words") > 0)
            .select(
                "post_id",
                "received_at",
                "lang",
                "score",
                sentiment_label(F.col("score")).alias("label"),
                preview("text").alias("preview"),
            )
        )
        stored_df = run.store_batch(
            "scored", batch_id, scored_df.withColumn("line", format_feed_line())
        )
        run.write_batch("lines", batch_id, stored_df.select("line").write.text)

    run.each_batch(
        filter_tracked_posts(_select_scorable_posts(feed, lexicon), terms),
        "scored",
        process_batch,
    )


def live_scored_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored posts and return the human-readable scored feed."""
    return replay(
        spark, data_dir, start_scored_feed, read_lexicon(spark, data_dir)
    ).read("scored", SCORED_FEED_SCHEMA)


def score_as_of_arrival(
    posts: DataFrame, lexicon: Lexicon, edits: DataFrame
) -> DataFrame:
    """Score posts with the word lists as of ``received_at``, adding the edit count to that point as ``list_version``.

    A word's weight is its base weight in the unedited lists plus the deltas of all edits in effect by then.
    """
    changes_by_word = weight_changes(lexicon.entries, edits).groupBy("lang", "word")
    histories = WordTable(
        changes_by_word.agg(
            F.collect_list(F.struct("since_us", "change")).alias("history")
        ),
        "history",
    )
    tokens = lowercase_tokens("text")
    scored_df, lookup_history = histories.bind(
        with_score(_with_list_version(posts, edits), lexicon), tokens
    )

    def get_weight_delta(word: Column) -> Column:
        effective_edits = F.filter(
            lookup_history(word),
            lambda edit: edit.since_us <= to_epoch_micros("received_at"),
        )
        return F.aggregate(
            effective_edits, F.lit(0), lambda acc, edit: acc + edit.change
        )

    score = (F.col("score") + total_weight(tokens, get_weight_delta)).alias("score")
    return scored_df.select("post_id", "received_at", "lang", score, "list_version")


def _with_list_version(posts: DataFrame, edits: DataFrame) -> DataFrame:
    """Add the language's edit count as of each post, using an equi-join on the hour to avoid a range join."""
    posts_with_hour = posts.withColumn("hour", time_bucket("received_at", HOUR))
    edit_times = filter_valid_edits(edits).select(
        "lang", time_bucket("edited_at", HOUR).alias("hour"), "edited_at"
    )
    all_hours = edit_times.unionByName(
        posts_with_hour.select("lang", "hour").distinct(), allowMissingColumns=True
    )
    hourly_edits = all_hours.groupBy("lang", "hour").agg(
        F.collect_list("edited_at").alias("edit_times")
    )
    running_count = F.sum(F.size("edit_times")).over(
        Window.partitionBy("lang").orderBy("hour")
    )
    joined_df = lookup_join(
        posts_with_hour,
        snapshot(hourly_edits.withColumn("n_by_end_of_hour", running_count)),
        ["lang", "hour"],
    )
    n_later_edits = F.size(
        F.filter("edit_times", lambda edited_at: edited_at > F.col("received_at"))
    )
    return joined_df.select(
        *posts.columns,
        (F.col("n_by_end_of_hour") - n_later_edits).alias("list_version"),
    )


def start_scores_with_edits(
    feed: DataFrame, run: LiveRun, lexicon: Lexicon, read_edits: Callable[[], DataFrame]
) -> None:
    """Append each incoming post's score to ``scores``, reloading the edit log for every micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run.write_batch(
            "scores",
            batch_id,
            score_as_of_arrival(batch_df, lexicon, read_edits()).write.parquet,
        )

    run.each_batch(_select_scorable_posts(feed, lexicon), "scores", process_batch)


def stream_scores_with_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored posts and return their scores using the word lists as of each post's arrival."""

    def read_edits() -> DataFrame:
        return read_table(spark, data_dir, "word_list_edits")

    run = replay(
        spark,
        data_dir,
        start_scores_with_edits,
        read_lexicon(spark, data_dir),
        read_edits,
    )
    return run.read("scores", VERSIONED_SCORES_SCHEMA)
