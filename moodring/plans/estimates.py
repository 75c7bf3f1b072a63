"""Approximate metrics from bounded-size sketches, for cases where exact sets or counts grow too large."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import DAY, HOUR, hour_start
from moodring.functions.hashtags import distinct_hashtags, hashtags
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.posts import delivery_lag, filter_scored_languages
from moodring.operators.scoring import scored_tags
from moodring.operators.sketches import (
    HeavyHitters,
    distinct_sketch,
    merged_estimate,
    encode_pair,
)
from moodring.operators.windows import SlidingWindow
from moodring.sinks.versions import PartitionedTable
from moodring.sources.tables import read_table
from moodring.workspace import new_scratch_path

SLIDING_DAY = SlidingWindow(DAY, HOUR)
LAG_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def estimate_pairs(
    posts: DataFrame, lexicon: Lexicon, window: SlidingWindow = SLIDING_DAY
) -> DataFrame:
    """Estimate the number of distinct score-hashtag pairs in long windows by merging per-tick sketches."""
    by_tick = scored_tags(posts, lexicon).groupBy(
        "lang", window.tick("received_at").alias("tick")
    )
    tick_sketches = by_tick.agg(
        F.count("*").alias("n_posts"), distinct_sketch(encode_pair()).alias("pairs")
    )
    windowed = tick_sketches.withColumn(
        "number", F.explode(window.covering(F.col("tick")))
    )
    return windowed.groupBy("lang", window.end(F.col("number"))).agg(
        F.sum("n_posts").alias("n_posts"),
        merged_estimate("pairs").alias("approx_pairs"),
    )


def approx_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct score-hashtag pairs over a one-day window that slides hourly."""
    return estimate_pairs(*read_posts_and_lexicon(spark, data_dir))


class AuthorSketches:
    """Persisted distinct-author sketches per hashtag and event date, at most 8 KB each."""

    SCHEMA = "hashtag STRING, n_rows BIGINT, authors BINARY, day DATE"

    def __init__(self, spark: SparkSession, path: str):
        self._days = PartitionedTable(spark, path, self.SCHEMA, "day")

    def summarise(self, posts: DataFrame) -> None:
        """Build daily sketches and overwrite those days' partitions. ``posts`` must contain complete days."""
        hashtag = F.explode(distinct_hashtags("text")).alias("hashtag")
        by_day = posts.select(
            hashtag, F.to_date("created_at").alias("day"), "user_id"
        ).groupBy("hashtag", "day")
        daily = by_day.agg(
            F.count("*").alias("n_rows"), distinct_sketch("user_id").alias("authors")
        )
        self._days.replace(daily)

    def estimates(self) -> DataFrame:
        """Estimate each hashtag's distinct authors per stored day and across all days (period 'all')."""
        periods = F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        by_period = (
            self._days.read().withColumn("period", periods).groupBy("hashtag", "period")
        )
        return by_period.agg(
            F.sum("n_rows").alias("n_rows"),
            merged_estimate("authors").alias("approx_authors"),
        )


def approx_hashtag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct authors of each hashtag, per day and overall."""
    sketches = AuthorSketches(spark, new_scratch_path(spark, "author-sketches"))
    sketches.summarise(read_table(spark, data_dir, "posts"))
    return sketches.estimates()


def estimate_heavy_hashtags(
    posts: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find hashtags with at least ``min_share`` of all occurrences in a scored language; see ``HeavyHitters``."""
    estimator = HeavyHitters(min_share, tolerance)
    occurrences = filter_scored_languages(posts).select(
        "lang", F.explode(hashtags("text")).alias("hashtag")
    )
    groups = occurrences.withColumn(
        "group", F.spark_partition_id() % MERGE_GROUPS
    ).groupBy("lang", "group")
    sketches = groups.agg(
        estimator.sketch(F.col("hashtag")).alias("sketch"), F.count("*").alias("n_uses")
    )
    merged = sketches.groupBy("lang").agg(
        estimator.top_of_sketches(F.col("sketch")).alias("top"),
        F.sum("n_uses").alias("total_uses"),
    )
    heavy_hitters = F.inline(estimator.heavy(F.col("top"), F.col("total_uses"))).alias(
        "hashtag", "approx_uses"
    )
    return merged.select("lang", heavy_hitters, "total_uses")


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtags with at least 0.5% of their language's hashtag occurrences, with estimated counts."""
    return estimate_heavy_hashtags(read_table(spark, data_dir, "posts"))


def estimate_lag_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate delivery lag quantiles per event-time hour, with a relative rank error of ``1 / accuracy``."""
    lags = posts.select(
        hour_start("created_at").alias("hour_start"), delivery_lag().alias("lag")
    )
    hourly = lags.groupBy("hour_start").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("lag", list(LAG_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
        F.max("lag").alias("max_lag_us"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(LAG_QUANTILES)
    ]
    return hourly.select("hour_start", "n_rows", *quantiles, "max_lag_us")


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly delivery lag quantiles, for choosing the allowed lateness."""
    return estimate_lag_quantiles(read_table(spark, data_dir, "posts"))
