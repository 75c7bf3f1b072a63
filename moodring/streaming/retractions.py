"""Maintain hashtag sentiment totals from streams of posts and deletion notices, retracting deleted posts.

For each post, the state store holds the earliest delivery and notice from every batch that contained one.
Each batch subtracts the previous contribution of the posts it affects and adds their current one. A post's
final status depends only on those timestamps, so the streams need not be ordered or synchronized.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import to_epoch_micros
from moodring.functions.hashtags import has_hashtag
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.scoring import score_deliveries_or_null, with_main_hashtag
from moodring.sinks.keyed_table import KeyedTable
from moodring.sources.feed import deliveries
from moodring.sources.tables import read_table
from moodring.streaming.replay import Recording, build_feed_recording, replay_streams
from moodring.streaming.run import LiveRun, batch_time

RETRACTED_TOTALS_SCHEMA = (
    "lang STRING, hashtag STRING, n_standing BIGINT, n_retracted BIGINT, n_blocked BIGINT, "
    "standing_score BIGINT, retracted_score BIGINT"
)
_EVENTS_SCHEMA = (
    "post_id BIGINT, post STRUCT<received_at: TIMESTAMP_NTZ, lang: STRING, hashtag: STRING, score: INT>, "
    "notified_at TIMESTAMP_NTZ"
)


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lang", "hashtag").agg(
        *(F.sum(name).alias(name) for name in rows.columns[2:])
    )


def retracted_total_table(run: LiveRun) -> KeyedTable:
    """Return the table maintained by ``start_retractions``."""
    return KeyedTable(
        run.spark, run.path("totals"), RETRACTED_TOTALS_SCHEMA, _merge_totals
    )


def start_retractions(
    feed: DataFrame, run: LiveRun, lexicon: Lexicon, notices: DataFrame
) -> None:
    """Maintain totals of non-neutral posts per language and main hashtag, retracting deleted posts.

    ``notices`` is a stream of ``(post_id, notified_at)``. A post is ``blocked`` if a notice arrived no later
    than the post, ``retracted`` if one arrived after it, and ``standing`` otherwise. Only its first delivery counts.
    """

    def write_events(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = with_main_hashtag(
            score_deliveries_or_null(batch_df, lexicon, where=has_hashtag("text"))
        )
        post_struct = F.when(
            F.col("received_at").isNotNull(),
            F.struct("received_at", "lang", "hashtag", "score"),
        )
        earliest_df = scored_df.groupBy("post_id").agg(
            F.min(post_struct).alias("post"), F.min("notified_at").alias("notified_at")
        )
        run.write_batch("relay", batch_id, earliest_df.write.parquet)

    posts_df = deliveries(feed).select("post_id", "received_at", "lang", "text")
    combined_df = posts_df.unionByName(
        notices.select("post_id", "notified_at"), allowMissingColumns=True
    )
    events_df = run.follow(
        run.each_batch(combined_df, "relay", write_events), "relay", _EVENTS_SCHEMA
    ).withColumn("batch", batch_time())
    history_df = events_df.groupBy("post_id").agg(
        F.collect_list(F.struct("batch", "post", "notified_at")).alias("events")
    )
    run.each_cached_batch(
        _compute_deltas(history_df),
        "totals",
        retracted_total_table(run).upsert,
        mode="update",
    )


def _compute_deltas(history_df: DataFrame) -> DataFrame:
    """Return signed rows that add each updated post's current contribution and subtract its previous one."""

    def build_signed_state(sign: int, events: Column) -> Column:
        earliest_cols = [
            F.array_min(events[name]).alias(name) for name in ("post", "notified_at")
        ]
        return F.struct(F.lit(sign).alias("sign"), *earliest_cols)

    earlier_events = F.filter("events", lambda event: event.batch < batch_time())
    states_df = history_df.select(
        F.inline(
            F.array(
                build_signed_state(1, F.col("events")),
                build_signed_state(-1, earlier_events),
            )
        )
    )
    changes_df = states_df.select("sign", "post.*", "notified_at").filter(
        F.col("score") != 0
    )
    sign = F.col("sign")
    is_retracted = F.col("notified_at") > F.col("received_at")
    status = (
        F.when(is_retracted, "retracted")
        .when(~is_retracted, "blocked")
        .otherwise("standing")
    )
    count_deltas = {
        name: F.when(status == name, sign).otherwise(0)
        for name in ("standing", "retracted", "blocked")
    }
    score_deltas = [
        (count_deltas[name] * F.col("score")).alias(f"{name}_score")
        for name in ("standing", "retracted")
    ]
    return changes_df.select(
        "lang",
        "hashtag",
        *(delta.alias(f"n_{name}") for name, delta in count_deltas.items()),
        *score_deltas,
    )


def stream_retract_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and deletion notices and return hashtag sentiment with deleted posts retracted."""
    posts_df, lexicon = read_posts_and_lexicon(spark, data_dir)
    notices_recording = Recording(
        read_table(spark, data_dir, "post_deletions"), to_epoch_micros("notified_at")
    )
    run = replay_streams(
        [build_feed_recording(posts_df), notices_recording],
        lambda feed, notices, run: start_retractions(feed, run, lexicon, notices),
    )
    return retracted_total_table(run).read()
