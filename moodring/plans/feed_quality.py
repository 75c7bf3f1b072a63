"""Data quality checks on the incoming feed, and row counts for the main job's filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodring.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    to_epoch_micros,
    floor_div,
    time_bucket,
    tick_start,
)
from moodring.functions.hashtags import has_hashtag
from moodring.functions.text import is_blank, contains_any
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.posts import (
    TRACKED_TERMS,
    deduplicate_posts,
    is_late,
    lexicon_language,
)
from moodring.operators.rows import with_columns_computed_once
from moodring.operators.scoring import with_score_and_counts
from moodring.sources.tables import read_table


def audit_feed(posts: DataFrame) -> DataFrame:
    """Report duplicates, unusable posts, late arrivals and the longest outage per arrival hour."""
    hour = time_bucket("received_at", HOUR).alias("hour")
    checks = {
        "n_no_text": is_blank("text"),
        "n_other_lang": lexicon_language().isNull(),
        "n_late": is_late(),
        "n_early": F.col("received_at") < F.col("created_at"),
    }
    counts = posts.groupBy(hour).agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    new_posts = (
        deduplicate_posts(posts).groupBy(hour).agg(F.count("*").alias("n_new_posts"))
    )
    metrics = counts.join(new_posts, "hour", "left").join(
        _find_longest_gaps(posts), "hour"
    )
    return metrics.select(
        tick_start(F.col("hour"), HOUR).alias("hour_start"),
        "n_rows",
        F.zeroifnull("n_new_posts").alias("n_new_posts"),
        *checks,
        "longest_silence_us",
    )


def _find_longest_gaps(posts: DataFrame) -> DataFrame:
    """Find each hour's longest gap since the previous arrival, without a global sort of the feed.

    Arrival times are aggregated by second and then by hour, so that no group exceeds a million
    rows. Only the final step, with one row per hour, uses an unpartitioned window.
    """
    arrivals = posts.select(to_epoch_micros("received_at").alias("start")).distinct()
    spans = arrivals.withColumns(
        {"end": F.col("start"), "silence": F.lit(None).cast("long")}
    )

    def compute_max_gap(*partition_cols: str):
        gap = F.col("start") - F.lag("end").over(
            Window.partitionBy(*partition_cols).orderBy("start")
        )
        return F.greatest("silence", gap)

    for seconds in (1, HOUR):
        bucketed = spans.withColumn(
            "period", floor_div(F.col("start"), seconds * MICROS_PER_SECOND)
        )
        by_period = bucketed.withColumn("silence", compute_max_gap("period")).groupBy(
            "period"
        )
        spans = by_period.agg(F.min("start"), F.max("end"), F.max("silence")).toDF(
            "period", "start", "end", "silence"
        )
    return spans.select(
        F.col("period").alias("hour"), compute_max_gap().alias("longest_silence_us")
    )


def feed_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics on duplicates, unusable posts, late arrivals and outages."""
    return audit_feed(read_table(spark, data_dir, "posts"))


def compute_filter_funnel(
    posts: DataFrame, lexicon: Lexicon, terms: Sequence[str] = TRACKED_TERMS
) -> DataFrame:
    """Count the deliveries remaining after each filter of the main job, grouping unscored languages as 'other'."""
    with_lang = posts.withColumn("lang", lexicon_language(lexicon.languages))
    flagged = with_columns_computed_once(
        with_lang, is_tracked=contains_any("text", terms)
    )
    # Null out the text of filtered rows to skip scoring them and exclude them from the later counts.
    scorable_text = F.when(
        F.col("is_tracked") & F.col("lang").isNotNull(), F.col("text")
    )
    scored = with_score_and_counts(flagged.withColumn("text", scorable_text), lexicon)
    non_neutral = F.col("score") != 0
    return scored.groupBy(F.coalesce("lang", F.lit("other")).alias("lang_group")).agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_tracked").alias("n_tracked"),
        F.count_if(F.col("n_words") > 0).alias("n_with_words"),
        F.count_if(non_neutral).alias("n_non_neutral"),
        F.count_if(non_neutral & has_hashtag("text")).alias("n_tagged"),
    )


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of deliveries that pass each filter of the main job."""
    return compute_filter_funnel(*read_posts_and_lexicon(spark, data_dir))
