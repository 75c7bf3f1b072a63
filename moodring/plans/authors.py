"""Author, repost and reply thread analytics. Posts are deduplicated, keeping the first delivery."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodring.operators.graphs import find_roots, page_rank
from moodring.operators.joins import lookup_join
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.ordering import assign_range_buckets
from moodring.operators.posts import deduplicate_posts
from moodring.operators.scoring import (
    score_first_deliveries,
    scored_posts,
    sentiment_counts,
)
from moodring.sources.tables import read_table
from moodring.workspace import materialize, snapshot


def profile_authors(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each author's post volume, sentiment and sentiment flips across all scored languages."""
    columns = ["user_id", "created_at", "post_id", "client_app", "score"]
    scored = materialize(scored_posts(posts, lexicon).select(*columns), columnar=True)
    totals = scored.groupBy("user_id").agg(
        F.count("*").alias("n_posts"),
        *sentiment_counts(),
        F.avg("score").alias("mean_score"),
        F.count_distinct("client_app").alias("n_apps"),
    )
    profiles = totals.join(_compute_sentiment_flips(scored), "user_id", "left")
    flip_metrics = [
        F.zeroifnull(name).alias(name) for name in ("n_flips", "longest_negative_run")
    ]
    return profiles.select(
        "user_id",
        "n_posts",
        "n_positive",
        "n_negative",
        "mean_score",
        *flip_metrics,
        "n_apps",
    )


def _compute_sentiment_flips(scored: DataFrame) -> DataFrame:
    """Compute ``n_flips`` and ``longest_negative_run`` over each author's non-neutral posts.

    A bot can account for a large share of all posts, so timelines are split into segments to limit skew.
    Each segment is aggregated independently, and the few resulting summaries are merged in order.
    """
    order_by = ["created_at", "post_id"]
    is_negative = F.col("negative")
    non_neutral = scored.filter(F.col("score") != 0).select(
        "user_id", *order_by, (F.col("score") < 0).alias("negative")
    )
    window = Window.partitionBy("user_id", "piece").orderBy(*order_by)
    numbered = assign_range_buckets(non_neutral, ["user_id"], order_by).withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "flip": is_negative != F.lag(is_negative).over(window),
        }
    )
    last_positive = F.max(F.when(~is_negative, F.col("position"))).over(window)
    runs = numbered.withColumn(
        "run", F.col("position") - F.coalesce(last_positive, F.lit(0))
    )
    summary = F.struct(
        "piece",
        F.count("*").alias("size"),
        F.count_if("flip").alias("flips"),
        F.count_if(F.col("run") == F.col("position")).alias("opening_run"),
        F.max("run").alias("longest_run"),
        F.max_by("run", "position").alias("closing_run"),
    )
    segments = runs.groupBy("user_id", "piece").agg(summary.alias("summary"))
    initial_state = F.expr(
        "named_struct('n_flips', 0L, 'longest_negative_run', 0L, 'open_run', CAST(NULL AS LONG))"
    )
    merged = F.aggregate(
        F.sort_array(F.collect_list("summary")), initial_state, _merge_timeline_segment
    )
    timelines = segments.groupBy("user_id").agg(merged.alias("timeline"))
    return timelines.select(
        "user_id", "timeline.n_flips", "timeline.longest_negative_run"
    )


def _merge_timeline_segment(timeline: Column, piece: Column) -> Column:
    boundary_flip = (
        ((timeline.open_run > 0) != (piece.opening_run > 0))
        .eqNullSafe(True)
        .cast("long")
    )
    boundary_run = F.coalesce(timeline.open_run, F.lit(0)) + piece.opening_run
    return F.struct(
        (timeline.n_flips + boundary_flip + piece.flips).alias("n_flips"),
        F.greatest(
            timeline.longest_negative_run, boundary_run, piece.longest_run
        ).alias("longest_negative_run"),
        F.when(piece.opening_run == piece["size"], boundary_run)
        .otherwise(piece.closing_run)
        .alias("open_run"),
    )


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post volume, sentiment and sentiment flips for each author."""
    return profile_authors(*read_posts_and_lexicon(spark, data_dir))


def compute_repost_reach(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute reach metrics for each reposted post, with its score if it was received in a scored language.

    ``reach`` is the sum of each reposter's maximum follower count.
    """
    columns = [
        "post_id",
        "lang",
        "score",
        "repost_of_id",
        "user_id",
        "followers",
        "created_at",
    ]
    scored = materialize(
        score_first_deliveries(posts, lexicon).select(*columns), columnar=True
    )
    reposts = scored.withColumnRenamed("repost_of_id", "original_id").filter(
        F.col("original_id").isNotNull()
    )
    reposters = reposts.groupBy("original_id", "user_id").agg(
        F.count("*").alias("n_reposts"),
        F.max("followers").alias("followers"),
        F.max("created_at").alias("last_at"),
    )
    metrics = reposters.groupBy("original_id").agg(
        F.sum("n_reposts").alias("n_reposts"),
        F.count("*").alias("n_reposters"),
        F.sum(F.zeroifnull("followers")).alias("reach"),
        F.max("last_at").alias("last_repost_at"),
    )
    return metrics.join(
        scored.select(F.col("post_id").alias("original_id"), "lang", "score"),
        "original_id",
        "left",
    )


def repost_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach metrics and the sentiment score for each reposted post."""
    return compute_repost_reach(*read_posts_and_lexicon(spark, data_dir))


def rank_authors(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank authors by PageRank over the repost graph, excluding self-reposts."""
    reposts = deduplicate_posts(posts).filter(
        F.col("repost_of_user_id") != F.col("user_id")
    )
    edges = (
        reposts.groupBy("user_id", "repost_of_user_id")
        .count()
        .toDF("src", "dst", "weight")
    )
    return page_rank(edges, iterations, damping).toDF(
        "user_id", "influence", "n_reposted", "n_reposts"
    )


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's influence in the repost graph."""
    return rank_authors(read_table(spark, data_dir, "posts"))


def summarise_threads(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Reconstruct reply threads of any depth and compare reply sentiment with that of the root post.

    A post with a missing parent becomes the root of its own thread. A parent must have a lower id than
    its reply, which prevents cycles.
    """
    columns = ["post_id", "reply_to_id", "user_id", "score"]
    scored = snapshot(
        score_first_deliveries(posts, lexicon).select(*columns), columnar=True
    )
    replies = scored.rows.filter(F.col("reply_to_id") < F.col("post_id"))
    candidate_edges = replies.select(
        F.col("post_id").alias("node"), F.col("reply_to_id").alias("post_id")
    )
    edges = lookup_join(
        candidate_edges, scored, ["post_id"], "left_semi"
    ).withColumnRenamed("post_id", "parent")
    with_roots = (
        find_roots(edges).toDF("post_id", "root_id", "depth").join(replies, "post_id")
    )

    roots = scored.rows.withColumnRenamed("post_id", "root_id").join(
        with_roots.select("root_id").distinct(), "root_id"
    )
    post_cols = ["root_id", "user_id", "score"]
    thread_posts = with_roots.select(*post_cols, "depth").unionByName(
        roots.select(*post_cols, F.lit(0).alias("depth"))
    )
    is_reply = F.col("depth") > 0
    score = F.col("score")
    return thread_posts.groupBy("root_id").agg(
        F.count_if(is_reply).alias("n_replies"),
        F.max("depth").alias("max_depth"),
        F.count_distinct("user_id").alias("n_authors"),
        F.max(F.when(~is_reply, score)).alias("root_score"),
        F.count(F.when(is_reply, score)).alias("n_scored"),
        F.avg(F.when(is_reply, score)).alias("mean_reply_score"),
    )


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reply thread, with the sentiment of its replies and root post."""
    return summarise_threads(*read_posts_and_lexicon(spark, data_dir))
