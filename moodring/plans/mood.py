"""Sentiment aggregations by time and location. Posts are deduplicated to their first delivery."""

from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import MINUTE, hour_start, time_bucket
from moodring.functions.formats import sentiment_label
from moodring.functions.text import preview
from moodring.operators.joins import lookup_join
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.ordering import top_k_per_group
from moodring.operators.posts import is_original
from moodring.operators.scoring import scored_posts, sentiment_counts
from moodring.workspace import materialize, snapshot

MIN_CORRELATED_INTERVALS = 3


def roll_up_sentiment(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count posts by sentiment per language, creation day and hour, with subtotals at each level."""
    scored = scored_posts(posts, lexicon).withColumns(
        {"day": F.to_date("created_at"), "hour": F.hour("created_at")}
    )
    level = (
        F.when(F.grouping("lang") == 1, "all")
        .when(F.grouping("day") == 1, "lang")
        .when(F.grouping("hour") == 1, "day")
        .otherwise("hour")
    )
    n_positive, n_negative = sentiment_counts()
    totals = scored.rollup("lang", "day", "hour").agg(
        F.count("*").alias("n_posts"),
        n_positive,
        F.count_if(F.col("score") == 0).alias("n_neutral"),
        n_negative,
        F.avg("score").alias("mean_score"),
        F.count_distinct("user_id").alias("n_authors"),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral and negative posts by language, day and hour, with subtotals."""
    return roll_up_sentiment(*read_posts_and_lexicon(spark, data_dir))


def find_extreme_posts(posts: DataFrame, lexicon: Lexicon, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` most positive and most negative original posts per language and hour.

    Posts are ranked without their text; a second scan fetches it for the few top-ranked rows.
    """
    originals = scored_posts(posts, lexicon, where=is_original()).filter(
        F.col("score") != 0
    )
    labeled = originals.select(
        "lang",
        hour_start("created_at").alias("hour_start"),
        sentiment_label(F.col("score")).alias("side"),
        "post_id",
        "received_at",
        "score",
    )
    top_posts = top_k_per_group(
        labeled,
        ["lang", "hour_start", "side"],
        [F.abs("score").desc(), "post_id"],
        top_k,
    )
    join_keys = ["post_id", "received_at"]
    texts = lookup_join(
        posts.select(*join_keys, "text"), snapshot(top_posts), join_keys, "inner"
    )
    previews = texts.select(
        "lang",
        "hour_start",
        "side",
        "rank",
        "post_id",
        "score",
        preview("text").alias("preview"),
    )
    return previews.distinct()


def extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and most negative original posts per language and hour."""
    return find_extreme_posts(*read_posts_and_lexicon(spark, data_dir))


def correlate_moods(
    posts: DataFrame,
    lexicon: Lexicon,
    interval_minutes: int = 10,
    max_lag_minutes: int = 60,
) -> DataFrame:
    """Correlate each language's mean score per interval with another's, ``lag_minutes`` later.

    Returns one row per language pair and lag. The correlation is null if there are fewer than three
    intervals or either series is constant.
    """
    interval = time_bucket("created_at", interval_minutes * MINUTE) * interval_minutes
    by_interval = scored_posts(posts, lexicon).groupBy("lang", interval.alias("minute"))
    mean_scores = materialize(by_interval.agg(F.avg("score").alias("mood")))

    lags = range(-max_lag_minutes, max_lag_minutes + 1, interval_minutes)
    pairs = combinations(sorted(lexicon.list_languages), 2)
    grid = pa.Table.from_pylist(
        [
            {"lang_a": a, "lang_b": b, "lag_minutes": lag}
            for a, b in pairs
            for lag in lags
        ]
    )
    comparisons = posts.sparkSession.createDataFrame(
        grid, "lang_a STRING, lang_b STRING, lag_minutes INT"
    )
    leading = comparisons.join(
        mean_scores.toDF("lang_a", "minute_a", "mood_a"), "lang_a"
    )
    shifted = leading.withColumn("minute_b", F.col("minute_a") + F.col("lag_minutes"))
    paired = shifted.join(
        mean_scores.toDF("lang_b", "minute_b", "mood_b"), ["lang_b", "minute_b"]
    )

    has_variance = (F.min("mood_a") < F.max("mood_a")) & (
        F.min("mood_b") < F.max("mood_b")
    )
    pearson = F.try_divide(
        F.covar_pop("mood_a", "mood_b"), F.stddev_pop("mood_a") * F.stddev_pop("mood_b")
    )
    correlations = paired.groupBy(*comparisons.columns).agg(
        F.count("*").alias("n_intervals"),
        F.when(
            (F.count("*") >= MIN_CORRELATED_INTERVALS) & has_variance, pearson
        ).alias("correlation"),
    )
    return comparisons.join(correlations, comparisons.columns, "left").fillna(
        {"n_intervals": 0}
    )


def language_mood_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-correlation of sentiment between languages, at lags of up to an hour."""
    return correlate_moods(*read_posts_and_lexicon(spark, data_dir))


def compute_weighted_mood(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute hourly mean scores per language, weighted by post, by author and by follower count."""
    reach = F.greatest(F.col("followers").cast("long"), F.lit(0))
    hourly = scored_posts(posts, lexicon).withColumn(
        "hour_start", hour_start("created_at")
    )
    author_totals = hourly.groupBy("lang", "hour_start", "user_id").agg(
        F.count("*").alias("n_posts"),
        F.sum("score").alias("score"),
        F.sum(reach).cast("decimal(28,0)").alias("reach"),
        F.sum(reach * F.col("score")).cast("decimal(28,0)").alias("reached_score"),
    )
    return author_totals.groupBy("lang", "hour_start").agg(
        F.sum("n_posts").alias("n_posts"),
        F.count("*").alias("n_authors"),
        (F.sum("score") / F.sum("n_posts")).alias("mean_by_post"),
        F.avg(F.col("score") / F.col("n_posts")).alias("mean_by_author"),
        F.try_divide(
            F.sum("reached_score").cast("double"), F.sum("reach").cast("double")
        ).alias("mean_by_reach"),
    )


def reach_weighted_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sentiment weighted by post, by author and by follower count."""
    return compute_weighted_mood(*read_posts_and_lexicon(spark, data_dir))


def compare_places(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Aggregate sentiment by town and join the country mean; posts with a null town form one row per country."""
    with_place = posts.withColumns(
        {name: F.col("place")[name] for name in ("country_code", "town")}
    )
    scored = scored_posts(with_place, lexicon, where=F.col("country_code").isNotNull())
    towns = materialize(
        scored.groupBy("country_code", "town").agg(
            F.count("*").alias("n_posts"),
            *sentiment_counts(),
            F.sum("score").alias("score")
        )
    )
    countries = towns.groupBy("country_code").agg(
        (F.sum("score") / F.sum("n_posts")).alias("country_mean_score")
    )
    town_means = towns.withColumn("mean_score", F.col("score") / F.col("n_posts")).drop(
        "score"
    )
    return lookup_join(town_means, snapshot(countries), ["country_code"])


def place_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by town and country."""
    return compare_places(*read_posts_and_lexicon(spark, data_dir))
