"""Detect groups of accounts that repost in coordination, and the sentiment each group amplifies.

Two accounts co-repost an original if they reposted it within a minute of each other. A viral original
produces a very large number of one-off co-reposts, so candidate pairs are not generated for every original.
An account that needs ``n`` co-reposts for a link skips its ``n - 1`` most reposted originals: any link must
still appear on one of the others (prefix filtering, Chaudhuri et al., 2006). Exact co-repost counts are
then computed only for those candidate pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    to_epoch_micros,
    time_bucket,
)
from moodring.operators.graphs import connected_components
from moodring.operators.joins import lookup_join
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.ordering import with_row_number
from moodring.operators.posts import is_original
from moodring.operators.scoring import score_first_deliveries
from moodring.workspace import materialize, snapshot

WITHIN_SECONDS = MINUTE
# A link requires at least MIN_CO_REPOSTS co-reposts, and one per ORIGINALS_PER_CO_REPOST originals of each account.
MIN_CO_REPOSTS = 2
ORIGINALS_PER_CO_REPOST = 10


def find_coordinated_groups(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each linked account with its group ID (the lowest user ID) and the group's total repost score.

    Groups are connected components. Reposts in all languages count; those without word lists score 0.
    """
    scored = score_first_deliveries(posts, lexicon, where=~is_original()).filter(
        ~is_original()
    )
    reposts = materialize(
        scored.select("user_id", "repost_of_id", "created_at", "score"), columnar=True
    )
    links = materialize(find_account_links(reposts), columnar=True)

    endpoints = links.select(F.explode(F.array("a", "b")).alias("user_id"))
    activity = reposts.groupBy("user_id").agg(
        F.count("*").alias("n_reposts"), F.sum("score").alias("score")
    )
    linked = (
        endpoints.groupBy("user_id")
        .agg(F.count("*").alias("n_links"))
        .join(activity, "user_id")
    )
    members = materialize(
        linked.join(
            connected_components(links).withColumnRenamed("node", "user_id"), "user_id"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.zeroifnull(F.sum("score")).alias("group_score"),
    )
    enriched = lookup_join(members, snapshot(groups), ["component"])
    return enriched.select(
        "user_id", "group_id", "group_size", "n_links", "n_reposts", "group_score"
    )


def find_account_links(reposts: DataFrame) -> DataFrame:
    """Return the distinct linked account pairs ``(a, b)`` from ``(user_id, repost_of_id, created_at)`` rows."""
    intervals = _aggregate_repost_intervals(reposts)
    a, b = F.col("a"), F.col("b")
    prefix = intervals.filter(F.col("popularity_rank") >= F.col("needed"))
    # Put the account with fewer originals first; its intervals are the ones looked up to verify the pair.
    can_link = (
        F.struct(a.n_originals, a.user_id) < F.struct(b.n_originals, b.user_id)
    ) & (a.n_originals >= b.needed)
    pairs = (
        _join_co_reposts(prefix, prefix)
        .filter(can_link)
        .select(a.user_id, b.user_id)
        .toDF("user_id", "partner")
    )

    candidates = pairs.distinct().join(intervals, "user_id")
    co_reposts = _join_co_reposts(
        candidates, intervals.withColumn("partner", F.col("user_id")), "partner"
    )
    by_pair = co_reposts.groupBy(
        a.user_id.alias("a"), b.user_id.alias("b"), b.needed.alias("needed")
    )
    pair_counts = by_pair.agg(F.count_distinct("repost_of_id").alias("n_shared"))
    return pair_counts.filter(F.col("n_shared") >= F.col("needed")).select("a", "b")


def _aggregate_repost_intervals(reposts: DataFrame) -> DataFrame:
    """Aggregate reposts to their first and last timestamps per account, original and time bucket."""
    created_us = to_epoch_micros("created_at")
    by_period = reposts.groupBy(
        "user_id",
        "repost_of_id",
        time_bucket("created_at", WITHIN_SECONDS).alias("period"),
    )
    intervals = by_period.agg(
        F.min(created_us).alias("first_us"), F.max(created_us).alias("last_us")
    )

    distinct_reposts = materialize(
        reposts.select("user_id", "repost_of_id").distinct(), columnar=True
    )
    by_account = distinct_reposts.groupBy("user_id").agg(
        F.count("*").alias("n_originals")
    )
    threshold = F.greatest(
        F.lit(MIN_CO_REPOSTS), F.ceil(F.col("n_originals") / ORIGINALS_PER_CO_REPOST)
    )
    accounts = snapshot(
        by_account.filter(F.col("n_originals") >= MIN_CO_REPOSTS).withColumn(
            "needed", threshold
        )
    )
    popularity = snapshot(
        distinct_reposts.groupBy("repost_of_id").agg(F.count("*").alias("n_accounts"))
    )
    enriched = lookup_join(
        lookup_join(distinct_reposts, accounts, ["user_id"], "inner"),
        popularity,
        ["repost_of_id"],
    )
    order = [F.desc("n_accounts"), "repost_of_id"]
    ranked = with_row_number(
        enriched.filter(F.col("n_accounts") > 1), ["user_id"], order, "popularity_rank"
    )
    return materialize(
        intervals.join(ranked, ["user_id", "repost_of_id"]), columnar=True
    )


def _join_co_reposts(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join intervals of the same original with reposts at most ``WITHIN_SECONDS`` apart, as structs ``a`` and ``b``."""
    adjacent_periods = F.explode(
        F.sequence(F.col("period") - 1, F.col("period") + 1)
    ).alias("period")
    joined = left.select(
        "repost_of_id", *keys, F.struct("*").alias("a"), adjacent_periods
    ).join(
        right.select("repost_of_id", *keys, F.struct("*").alias("b"), "period"),
        ["repost_of_id", "period", *keys],
    )
    gap_us = F.greatest(
        F.col("a.first_us") - F.col("b.last_us"),
        F.col("b.first_us") - F.col("a.last_us"),
    )
    return joined.filter(gap_us <= WITHIN_SECONDS * MICROS_PER_SECOND)


def coordinated_repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts that repeatedly repost the same posts within a minute, with their sentiment."""
    return find_coordinated_groups(*read_posts_and_lexicon(spark, data_dir))
