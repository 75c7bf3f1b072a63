"""Join replies on the live feed to their parent posts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.folders import Folder
from moodring.functions.clock import MICROS_PER_SECOND, MINUTE, to_epoch_micros
from moodring.operators.joins import lookup_join
from moodring.operators.lexicon import Lexicon, read_lexicon
from moodring.operators.rows import get_earliest_rows
from moodring.operators.scoring import score_deliveries_or_null
from moodring.sinks.keyed_table import KeyedTable
from moodring.sources.feed import deliveries
from moodring.streaming.replay import replay
from moodring.streaming.run import LiveRun, batch_time
from moodring.workspace import Snapshot, snapshot

ARRIVALS_SCHEMA = "post_id BIGINT, received_us BIGINT, reply_to_id BIGINT, score INT"
MATCHES_SCHEMA = "reply_id BIGINT, parent_id BIGINT, reply_score INT, parent_score INT, stance STRING, delay_us BIGINT"


def start_reply_matching(
    feed: DataFrame, run: LiveRun, lexicon: Lexicon, within_seconds: int = 1800
) -> None:
    """Append to ``matches`` each reply that arrived at most ``within_seconds`` before or after its parent.

    Only a post's first delivery counts, however late a duplicate arrives, so the state store retains every
    id. Each batch contains its deliveries plus the few ids already seen in earlier batches. One post can
    receive a large share of all replies, and a stream-stream join cannot split such a skewed key. New posts
    are therefore stored in the narrow ``arrivals`` table, and each match is written by the batch that
    contains the later of its two posts.
    """
    within_us = within_seconds * MICROS_PER_SECOND
    # Each batch's posts go to the period partition of their latest arrival; old partitions are never read.
    arrivals_dir = Folder(run.spark, run.path("arrivals"))
    period_us = max(within_us, MINUTE * MICROS_PER_SECOND)

    def open_arrivals_partition(period: int) -> KeyedTable:
        return KeyedTable(
            run.spark,
            f"{arrivals_dir.path}/period={period}",
            ARRIVALS_SCHEMA,
            lambda df: df,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_posts = _extract_new_posts(batch_df, lexicon)
        if new_posts.n_rows == 0:
            return
        since_us = new_posts.totals["earliest_us"] - within_us
        recent_df = new_posts.rows.limit(0)
        for period in map(int, arrivals_dir.names("period=")):
            if period >= since_us // period_us:
                recent_df = recent_df.unionByName(
                    open_arrivals_partition(period).read(before=batch_id)
                )
        matches_df = _find_new_matches(
            new_posts, recent_df.filter(F.col("received_us") >= since_us), within_us
        )
        run.write_batch("matches", batch_id, matches_df.write.parquet)
        open_arrivals_partition(new_posts.totals["latest_us"] // period_us).upsert(
            new_posts.rows, batch_id
        )

    posts_df = deliveries(feed).select(
        "post_id", "received_at", "reply_to_id", "lang", "text"
    )
    first_seen_df = (
        posts_df.withColumn("batch", batch_time())
        .groupBy("post_id")
        .agg(F.min("batch").alias("first_batch"))
    )
    seen_ids_df = first_seen_df.filter(F.col("first_batch") < batch_time())
    run.each_cached_batch(
        posts_df.unionByName(seen_ids_df, allowMissingColumns=True),
        "matches",
        process_batch,
        mode="update",
    )


def _extract_new_posts(batch_df: DataFrame, lexicon: Lexicon) -> Snapshot:
    """Return one narrow row for each scored post not seen in an earlier batch."""
    is_seen = F.col("first_batch").isNotNull()
    received_us = to_epoch_micros("received_at").alias("received_us")
    scored_df = score_deliveries_or_null(batch_df.filter(~is_seen), lexicon).select(
        "post_id", received_us, "reply_to_id", "score"
    )
    new_posts_df = get_earliest_rows(scored_df, "post_id", "received_us").join(
        batch_df.filter(is_seen), "post_id", "left_anti"
    )
    time_range_aggs = {
        "earliest_us": F.min("received_us"),
        "latest_us": F.max("received_us"),
    }
    return snapshot(
        new_posts_df.filter(F.col("score").isNotNull()),
        columnar=True,
        **time_range_aggs,
    )


def _find_new_matches(
    new_posts: Snapshot, recent_df: DataFrame, within_us: int
) -> DataFrame:
    """Join new and recent replies to new parents, and new replies to recent parents."""
    new_replies_df = _as_replies(new_posts.rows)
    new_parents = replace(new_posts, rows=_as_parents(new_posts.rows))
    recent_parents_df = _as_parents(recent_df).join(
        new_replies_df.select("parent_id").distinct(), "parent_id", "left_semi"
    )
    new_parent_matches_df = lookup_join(
        new_replies_df.unionByName(_as_replies(recent_df)),
        new_parents,
        ["parent_id"],
        "inner",
    )
    recent_parent_matches_df = lookup_join(
        new_replies_df, snapshot(recent_parents_df), ["parent_id"], "inner"
    )

    sign_product = F.signum("reply_score") * F.signum("parent_score")
    matches_df = new_parent_matches_df.unionByName(recent_parent_matches_df).select(
        "reply_id",
        "parent_id",
        "reply_score",
        "parent_score",
        F.when(sign_product > 0, "same")
        .when(sign_product < 0, "opposite")
        .otherwise("neutral")
        .alias("stance"),
        (F.col("reply_us") - F.col("parent_us")).alias("delay_us"),
    )
    return matches_df.filter(F.abs("delay_us") <= within_us)


def _as_replies(posts_df: DataFrame) -> DataFrame:
    replies_df = posts_df.filter(F.col("reply_to_id") != F.col("post_id"))
    return replies_df.select("post_id", "reply_to_id", "score", "received_us").toDF(
        "reply_id", "parent_id", "reply_score", "reply_us"
    )


def _as_parents(posts_df: DataFrame) -> DataFrame:
    return posts_df.select("post_id", "score", "received_us").toDF(
        "parent_id", "parent_score", "parent_us"
    )


def stream_reply_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return reply-parent matches with their sentiment compared."""
    return replay(
        spark, data_dir, start_reply_matching, read_lexicon(spark, data_dir)
    ).read("matches", MATCHES_SCHEMA)
