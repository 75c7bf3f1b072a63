"""Hashtag co-occurrence, computed over baskets: the distinct sets of hashtags found in posts.

Reposts and campaigns repeat the same sets, so posts with the same set are aggregated into one basket.
Hashtags are only paired within a basket, whose size is bounded by a single text, and only after pruning
those that cannot contribute to the result. Posts are never self-joined.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.operators.joins import lookup_join
from moodring.workspace import Snapshot, materialize, snapshot

ITEMS_PER_TILE = 128


def to_baskets(posts: DataFrame, *aggregates: Column) -> Snapshot:
    """Group posts by their non-empty set ``tags`` into ``(basket, tags, n_posts, *aggregates)``.

    The snapshot's ``n_posts`` total is the number of posts with at least one hashtag.
    """
    grouped = posts.filter(F.size("tags") > 0).groupBy(
        F.sort_array("tags").alias("tags")
    )
    baskets = grouped.agg(F.count("*").alias("n_posts"), *aggregates)
    return snapshot(
        baskets.withColumn("basket", F.monotonically_increasing_id()),
        n_posts=F.sum("n_posts"),
    )


def members(baskets: DataFrame) -> DataFrame:
    """Explode baskets to one row per basket and ``hashtag``, with the basket's ``size``."""
    return (
        baskets.withColumn("size", F.size("tags"))
        .withColumn("hashtag", F.explode("tags"))
        .drop("tags")
    )


def explode_item_pairs(
    df: DataFrame, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Explode each basket's sorted ``items`` array into pairs ``(a, b)`` where ``a`` precedes ``b``.

    Large baskets are split into tiles to distribute the work across tasks.
    """
    size = F.size("items")
    tiles = df.filter(size > 1).withColumn(
        "_from", F.explode(F.sequence(F.lit(1), size - 1, F.lit(items_per_tile)))
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tiles.repartition(n_partitions, "basket", "_from")
    exploded = partitioned.select(
        "*",
        F.posexplode(F.slice("items", "_from", items_per_tile)).alias("_offset", "a"),
    )
    following_items = F.slice("items", F.col("_from") + F.col("_offset") + 1, size)
    return exploded.withColumn("b", F.explode(following_items)).drop(
        "items", "_from", "_offset"
    )


def find_frequent_pairs(baskets: DataFrame, min_posts: int) -> DataFrame:
    """Return ``(hashtag_a, hashtag_b, n_both, n_a, n_b)`` for pairs that co-occur in at least ``min_posts`` posts."""
    basket_tags = members(baskets)
    tag_counts = (
        basket_tags.groupBy("hashtag")
        .agg(F.sum("n_posts").alias("n"))
        .filter(F.col("n") >= min_posts)
    )
    frequent_tags = lookup_join(
        basket_tags.filter(F.col("size") > 1),
        snapshot(tag_counts),
        ["hashtag"],
        "inner",
    )
    items = F.sort_array(F.collect_list(F.struct("hashtag", "n"))).alias("items")
    pairs = explode_item_pairs(frequent_tags.groupBy("basket", "n_posts").agg(items))
    pair_cols = [
        F.col(f"{side}.{field}").alias(f"{field}_{side}")
        for field in ("hashtag", "n")
        for side in "ab"
    ]
    pair_counts = pairs.groupBy(*pair_cols).agg(F.sum("n_posts").alias("n_both"))
    return pair_counts.filter(F.col("n_both") >= min_posts).select(
        "hashtag_a", "hashtag_b", "n_both", "n_a", "n_b"
    )


def count_neighbours(baskets: DataFrame) -> DataFrame:
    """Count the distinct hashtags that co-occur with each hashtag, omitting those that only appear alone.

    A hashtag found in a single basket cannot produce duplicate pairs, so its count comes from the basket
    size. Only pairs of recurring hashtags need to be deduplicated.
    """
    basket_tags = members(baskets).filter(F.col("size") > 1)
    recurring = basket_tags.groupBy("hashtag").count().filter(F.col("count") > 1)
    joined = lookup_join(basket_tags, snapshot(recurring), ["hashtag"])
    is_recurring = F.col("count").isNotNull()
    hashtag = F.col("hashtag")
    split_baskets = materialize(
        joined.groupBy("basket", "size").agg(
            F.sort_array(F.collect_list(F.when(is_recurring, hashtag))).alias("items"),
            F.collect_list(F.when(~is_recurring, hashtag)).alias("singles"),
        )
    )
    singleton_to_all = split_baskets.select(
        (F.col("size") - 1).alias("n"), F.explode("singles").alias("hashtag")
    )
    recurring_to_singleton = split_baskets.select(
        F.size("singles").alias("n"), F.explode("items").alias("hashtag")
    )
    pairs = (
        explode_item_pairs(split_baskets.select("basket", "items"))
        .select("a", "b")
        .distinct()
    )
    recurring_to_recurring = pairs.select(
        F.lit(1).alias("n"), F.explode(F.array("a", "b")).alias("hashtag")
    )
    partial_counts = singleton_to_all.unionByName(recurring_to_singleton).unionByName(
        recurring_to_recurring
    )
    return partial_counts.groupBy("hashtag").agg(F.sum("n").alias("n_neighbours"))


def find_frequent_itemsets(
    baskets: DataFrame, min_posts: int, max_size: int
) -> DataFrame:
    """Return ``(tags, n_posts)`` for sorted itemsets of 2 to ``max_size`` hashtags in at least ``min_posts`` posts.

    As in Apriori, itemsets grow by one hashtag per level, and a basket generates a candidate only if both
    of its parent itemsets are frequent. MLlib's FP-growth has no size limit: three posts that share 30
    hashtags would make it enumerate a billion itemsets.
    """
    empty_prefix = F.array().cast("array<string>").alias("prefix")
    candidates = (
        members(baskets)
        .filter(F.col("size") > 1)
        .select("basket", "n_posts", empty_prefix, "hashtag")
    )
    levels = []
    while True:
        counts = candidates.groupBy("prefix", "hashtag").agg(
            F.sum("n_posts").alias("n_posts")
        )
        levels.append(snapshot(counts.filter(F.col("n_posts") >= min_posts)))
        if len(levels) == max_size or levels[-1].n_rows < 2:
            break
        frequent = lookup_join(
            candidates, levels[-1], ["prefix", "hashtag"], "left_semi"
        )
        items = F.sort_array(F.collect_list("hashtag")).alias("items")
        extensions = (
            frequent.groupBy("basket", "n_posts", "prefix")
            .agg(items)
            .filter(F.size("items") > 1)
        )
        candidates = explode_item_pairs(materialize(extensions)).select(
            "basket",
            "n_posts",
            F.array_append("prefix", F.col("a")).alias("prefix"),
            F.col("b").alias("hashtag"),
        )
    itemsets = reduce(DataFrame.unionByName, (level.rows for level in levels)).filter(
        F.size("prefix") > 0
    )
    return itemsets.select(
        F.array_append("prefix", F.col("hashtag")).alias("tags"), "n_posts"
    )
