"""Streaming jobs that upsert each micro-batch into a keyed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.operators.lexicon import Lexicon, read_lexicon
from moodring.operators.scoring import score_deliveries, scored_tags, with_main_hashtag
from moodring.sinks.keyed_table import KeyedTable
from moodring.sources.feed import deliveries
from moodring.streaming.replay import replay
from moodring.streaming.run import LiveRun

SCORED_POSTS_SCHEMA = (
    "post_id BIGINT, lang STRING, score INT, hashtag STRING, first_received_at TIMESTAMP_NTZ, "
    "last_received_at TIMESTAMP_NTZ, n_deliveries BIGINT"
)
HASHTAG_TOTALS_SCHEMA = (
    "lang STRING, hashtag STRING, n_positive BIGINT, n_negative BIGINT, score_total BIGINT, "
    "first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ"
)


def _merge_posts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("post_id").agg(
        *(
            F.min_by(name, "first_received_at").alias(name)
            for name in ("lang", "score", "hashtag")
        ),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("n_deliveries").alias("n_deliveries"),
    )


def scored_post_table(run: LiveRun) -> KeyedTable:
    """Return the table maintained by ``start_scored_post_upserts``."""
    return KeyedTable(
        run.spark,
        run.path("scored_posts"),
        SCORED_POSTS_SCHEMA,
        _merge_posts,
        rising_key="post_id",
    )


def start_scored_post_upserts(feed: DataFrame, run: LiveRun, lexicon: Lexicon) -> None:
    """Upsert one row per post with its delivery count and the score and main hashtag of its first delivery."""
    table = scored_post_table(run)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = with_main_hashtag(score_deliveries(batch_df, lexicon)).select(
            "post_id",
            "lang",
            "score",
            "hashtag",
            F.col("received_at").alias("first_received_at"),
            F.col("received_at").alias("last_received_at"),
            F.lit(1).alias("n_deliveries"),
        )
        table.upsert(updates_df, batch_id)

    run.each_batch(
        deliveries(feed).select("post_id", "received_at", "lang", "text"),
        "scored_posts",
        upsert_batch,
    )


def upsert_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return the upserted table with one scored row per post."""
    return scored_post_table(
        replay(
            spark, data_dir, start_scored_post_upserts, read_lexicon(spark, data_dir)
        )
    ).read()


def _merge_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lang", "hashtag").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_positive", "n_negative", "score_total")
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def hashtag_total_table(run: LiveRun) -> KeyedTable:
    """Return the table maintained by ``start_hashtag_total_upserts``."""
    return KeyedTable(
        run.spark, run.path("hashtag_totals"), HASHTAG_TOTALS_SCHEMA, _merge_totals
    )


def start_hashtag_total_upserts(
    feed: DataFrame, run: LiveRun, lexicon: Lexicon
) -> None:
    """Maintain all-time totals of non-neutral deliveries per language and main hashtag."""
    table = hashtag_total_table(run)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        score = F.col("score")
        updates_df = scored_tags(batch_df, lexicon).select(
            "lang",
            "hashtag",
            (score > 0).cast("int").alias("n_positive"),
            (score < 0).cast("int").alias("n_negative"),
            score.alias("score_total"),
            F.col("received_at").alias("first_seen"),
            F.col("received_at").alias("last_seen"),
        )
        table.upsert(updates_df, batch_id)

    run.each_batch(
        deliveries(feed).select("received_at", "lang", "text"),
        "hashtag_totals",
        upsert_batch,
    )


def upsert_hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return all-time sentiment totals per language and main hashtag."""
    run = replay(
        spark, data_dir, start_hashtag_total_upserts, read_lexicon(spark, data_dir)
    )
    return hashtag_total_table(run).read()
