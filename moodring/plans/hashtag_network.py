"""Hashtag co-occurrence analysis. Posts are deduplicated to their first delivery."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodring.functions.hashtags import distinct_hashtags, has_hashtag
from moodring.operators.baskets import (
    find_frequent_itemsets,
    members,
    count_neighbours,
    find_frequent_pairs,
    to_baskets,
)
from moodring.operators.graphs import connected_components
from moodring.operators.joins import SkewAwareLookup, lookup_join
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.posts import deduplicate_posts, is_original
from moodring.operators.scoring import scored_posts, sentiment_counts
from moodring.sources.tables import read_table
from moodring.workspace import materialize, snapshot


def _with_tags(posts: DataFrame) -> DataFrame:
    return posts.withColumn("tags", distinct_hashtags("text"))


def find_cooccurring_hashtags(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Find hashtag pairs that co-occur in at least ``min_posts`` posts; a ``lift`` of 1 means independence."""
    baskets = to_baskets(deduplicate_posts(_with_tags(posts)))
    n_tagged = float(baskets.totals["n_posts"] or 0)
    lift = F.col("n_both") * n_tagged / (F.col("n_a").cast("double") * F.col("n_b"))
    return find_frequent_pairs(baskets.rows, min_posts).withColumn("lift", lift)


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their lift."""
    return find_cooccurring_hashtags(read_table(spark, data_dir, "posts"))


def mine_hashtag_sets(
    posts: DataFrame, min_posts: int = 3, support_denom: int = 2000, max_size: int = 4
) -> DataFrame:
    """Find itemsets in at least ``min_posts`` tagged original posts, with support of at least ``1 / support_denom``."""
    baskets = to_baskets(deduplicate_posts(_with_tags(posts)).filter(is_original()))
    n_tagged = baskets.totals["n_posts"] or 0
    itemsets = find_frequent_itemsets(
        baskets.rows, max(min_posts, -(-n_tagged // support_denom)), max_size
    )
    return itemsets.select(
        F.array_join("tags", " ").alias("hashtags"),
        F.size("tags").alias("set_size"),
        "n_posts",
        (F.col("n_posts") / n_tagged).alias("support"),
    )


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four hashtags in original posts."""
    return mine_hashtag_sets(read_table(spark, data_dir, "posts"))


def cluster_hashtags(
    posts: DataFrame, min_posts: int = 2, jaccard_denom: int = 10
) -> DataFrame:
    """Group hashtags into topic clusters, each labelled with its lexicographically smallest hashtag.

    Two hashtags are linked if they co-occur in at least ``min_posts`` posts and their Jaccard
    similarity is at least ``1 / jaccard_denom``. Each cluster is a connected component.
    """
    n_union = F.col("n_a") + F.col("n_b") - F.col("n_both")
    # Implied by the Jaccard threshold, but Catalyst can apply this filter before the pairs are shuffled.
    size_filter = F.least("n_a", "n_b") * jaccard_denom >= F.greatest("n_a", "n_b")
    pairs = find_cooccurring_hashtags(posts, min_posts).filter(
        size_filter & (F.col("n_both") * jaccard_denom >= n_union)
    )
    links = materialize(pairs.select("hashtag_a", "hashtag_b").toDF("a", "b"))
    endpoints = links.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = endpoints.groupBy("node").agg(F.count("*").alias("n_links"))
    nodes = materialize(connected_components(links).join(degrees, "node"))
    clusters = nodes.groupBy("component").agg(
        F.min("node").alias("cluster"), F.count("*").alias("cluster_size")
    )
    clustered = lookup_join(nodes, snapshot(clusters), ["component"])
    return clustered.select(
        F.col("node").alias("hashtag"), "cluster", "cluster_size", "n_links"
    )


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return topic clusters: connected components of hashtags that strongly co-occur."""
    return cluster_hashtags(read_table(spark, data_dir, "posts"))


def propagate_polarity(
    posts: DataFrame, lexicon: Lexicon, iterations: int = 10
) -> DataFrame:
    """Estimate each hashtag's share of positive posts from its own posts and from its neighbours.

    ``own_share`` is the smoothed positive share of its non-neutral posts. Each iteration sets a hashtag's
    value to the average of ``own_share`` and its neighbours' mean value, weighted by co-occurrence count.

    Within a basket, the neighbours' values sum to the basket total minus the hashtag's own value. Each
    iteration is therefore linear in basket size and never generates pairs.
    """
    baskets = to_baskets(
        scored_posts(_with_tags(posts), lexicon, where=has_hashtag("text")),
        *sentiment_counts()
    ).rows
    own_share = (F.sum("n_positive") + 1) / (
        F.sum("n_positive") + F.sum("n_negative") + 2
    )
    priors = snapshot(
        members(baskets).groupBy("hashtag").agg(own_share.alias("own_share"))
    )
    cooccurring = (
        members(baskets)
        .filter(F.col("size") > 1)
        .select("hashtag", "basket", "size", "n_posts")
    )
    memberships = SkewAwareLookup(
        materialize(lookup_join(cooccurring, priors, ["hashtag"])), ["hashtag"]
    )

    n_posts, value = F.col("n_posts"), F.col("value")
    neighbours_sum = F.sum(value).over(Window.partitionBy("basket")) - value
    neighbours_mean = F.sum(n_posts * F.col("others")) / F.sum(
        n_posts * (F.col("size") - 1)
    )
    values = priors.rows.withColumnRenamed("own_share", "value")
    for _ in range(iterations):
        joined = memberships.join(snapshot(values), "inner").withColumn(
            "others", neighbours_sum
        )
        values = joined.groupBy("hashtag").agg(
            ((F.max("own_share") + neighbours_mean) / 2).alias("value")
        )

    propagated = priors.rows.join(values, "hashtag", "left").join(
        count_neighbours(baskets), "hashtag", "left"
    )
    return propagated.select(
        "hashtag",
        F.zeroifnull("n_neighbours").alias("n_neighbours"),
        "own_share",
        F.coalesce(value, "own_share").alias("spread_share"),
    )


def spread_hashtag_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's polarity after propagation over the co-occurrence graph."""
    return propagate_polarity(*read_posts_and_lexicon(spark, data_dir))
