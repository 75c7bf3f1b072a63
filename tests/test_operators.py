"""Test the operators against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from moodring.limits import BROADCAST_BYTES
from moodring.operators.baskets import (
    find_frequent_itemsets,
    to_baskets,
    explode_item_pairs,
)
from moodring.operators.graphs import connected_components, find_roots
from moodring.operators.joins import lookup_join
from moodring.operators.ordering import assign_range_buckets, with_row_number
from moodring.operators.rows import repeat_rows
from moodring.operators.windows import (
    SlidingWindow,
    pair_counts_from_buckets,
    window_report,
)
from moodring.session import session_settings
from moodring.workspace import snapshot
from tests.building import START, at, collect_sorted_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(("length", "slide"), [(5, 5), (60, 5), (21, 3)])
def test_window_report(spark, length, slide):
    rng = random.Random(length)
    events = [
        (rng.randrange(900), rng.choice([-2, 1, 2]), rng.choice("aab"))
        for _ in range(150)
    ]
    windows = defaultdict(list)
    for second, score, hashtag in events:
        for end in range(0, 1000, slide):
            if end - length <= second < end:
                windows[end].append((score, hashtag))
    expected = [
        (
            "en",
            at(end),
            len(set(pairs)),
            sum(s for s, _ in set(pairs)),
            len(pairs),
            sum(s for s, _ in pairs),
        )
        for end, pairs in sorted(windows.items())
    ]
    event_time = F.expr(f"timestampadd(SECOND, second, TIMESTAMP_NTZ '{START}')")
    events_df = spark.createDataFrame(events, "second INT, score INT, hashtag STRING")
    timestamped_df = events_df.withColumns({"time": event_time, "lang": F.lit("en")})
    assert (
        collect_sorted_rows(
            window_report(
                timestamped_df, "time", SlidingWindow(length, slide), count_posts=True
            )
        )
        == expected
    )


@pytest.mark.parametrize("numbers", [None, range(7, 8), range(-5, 31), range(4, 4)])
@pytest.mark.parametrize("n_ticks", [1, 12])
def test_pair_counts_handle_duplicate_buckets_and_null_keys(spark, n_ticks, numbers):
    rng = random.Random(n_ticks)
    pairs = [
        ("en", 1, "#a"),
        ("en", -1, "#a"),
        ("it", 1, "#a"),
        ("en", 1, ""),
        (None, None, None),
    ]
    buckets = [
        (*rng.choice(pairs), rng.randrange(-60, 60), rng.randint(1, 3))
        for _ in range(60)
    ]
    buckets += buckets[:10] + [
        ("en", 1, "#always", bucket_index, 1) for bucket_index in range(-60, 60)
    ]
    counts = Counter()
    for lang, score, hashtag, bucket_index, n_posts in buckets:
        for window_index in range(bucket_index, bucket_index + n_ticks):
            if numbers is None or window_index in numbers:
                counts[
                    lang,
                    datetime(1970, 1, 1) + timedelta(seconds=5 * (window_index + 1)),
                    score,
                    hashtag,
                ] += n_posts
    schema = "lang STRING, score INT, hashtag STRING, tick LONG, n_posts LONG"
    df = spark.createDataFrame([*buckets, ("en", 1, "#a", None, 1)], schema)
    actual = collect_sorted_rows(
        pair_counts_from_buckets(df, SlidingWindow(5 * n_ticks, 5), numbers)
    )
    assert Counter(actual) == Counter(
        (*key, n_posts) for key, n_posts in counts.items()
    )


def test_window_length_must_be_a_multiple_of_the_slide():
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindow(60, 7)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_lookup_join_on_large_table_matches_plain_join(spark, how, key_type):
    join_key = F.expr(
        "CASE id % 4 WHEN 0 THEN 3 WHEN 1 THEN -1 WHEN 2 THEN id END"
    ).cast(key_type)
    df = spark.range(4000).select(join_key.alias("key"), "id")
    lookup = snapshot(spark.range(0, 4000, 3).selectExpr("id AS key", "-id AS value"))
    with session_settings(spark, {BROADCAST_BYTES.key: str(lookup.n_bytes - 1)}):
        assert collect_sorted_rows(
            lookup_join(df, lookup, ["key"], how)
        ) == collect_sorted_rows(df.join(lookup.rows, "key", how))


def test_lookup_join_on_large_table_avoids_hot_key_skew(spark):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup = snapshot(spark.range(30_000).selectExpr("id AS key", "-id AS value"))
    with session_settings(spark, {BROADCAST_BYTES.key: "1000", **NO_COALESCE_SETTINGS}):
        partition_sizes = (
            lookup_join(df, lookup, ["key"]).groupBy(F.spark_partition_id()).count()
        )
        assert max(row["count"] for row in partition_sizes.collect()) < 3000


def test_snapshot_records_row_count_and_size(spark):
    df = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    result = snapshot(df, longest=F.max(F.length("text")))
    assert (result.n_rows, result.totals) == (10, {"longest": 1000})
    assert 10_000 < result.n_bytes == 10 * result.widest_row < 11_000


def test_skewed_group_is_split_and_row_numbers_stay_ordered(spark):
    df = spark.range(3000).selectExpr("IF(id % 10 = 0, id % 7, -1) AS key", "id")
    key_counts = Counter()
    expected = []
    for key, row_id in reversed(collect_sorted_rows(df)):
        key_counts[key] += 1
        expected.append((key, row_id, key_counts[key]))
    with session_settings(spark, NO_COALESCE_SETTINGS):
        assert collect_sorted_rows(
            with_row_number(df, ["key"], [F.desc("id")], "number")
        ) == sorted(expected)
        bucket_sizes = (
            assign_range_buckets(df, ["key"], ["id"]).groupBy("piece").count()
        )
        assert max(row["count"] for row in bucket_sizes.collect()) < 750


def test_repeat_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", 4), ("c", 9)], "name STRING, n BIGINT")
    assert Counter(row.name for row in repeat_rows(df, "n", per_task=4).collect()) == {
        "a": 1,
        "b": 4,
        "c": 9,
    }


def test_tiling_large_baskets_emits_each_pair_once(spark):
    baskets = [(size, list(range(size))) for size in (0, 1, 2, 4, 5, 6, 11)]
    pairs = explode_item_pairs(
        spark.createDataFrame(baskets, "basket INT, items ARRAY<INT>"), items_per_tile=4
    )
    assert collect_sorted_rows(pairs) == [
        (basket, *pair) for basket, items in baskets for pair in combinations(items, 2)
    ]


def test_frequent_itemsets(spark):
    rng = random.Random(1)
    posts = [sorted(rng.sample("abcdefghij", rng.randint(0, 7))) for _ in range(80)]
    counts = Counter(
        itemset
        for tags in posts
        for size in (2, 3, 4)
        for itemset in combinations(tags, size)
    )
    baskets = to_baskets(
        spark.createDataFrame([(tags,) for tags in posts], "tags ARRAY<STRING>")
    )
    expected = sorted((list(itemset), n) for itemset, n in counts.items() if n >= 5)
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(baskets.rows, min_posts=5, max_size=4)
        )
        == expected
    )


def test_connected_components_of_path_and_star_graphs(spark):
    groups = [range(300), range(300, 302), range(400, 450)]
    edges = [(n, n + 1) for group in groups[:2] for n in group[:-1]] + [
        (425, n) for n in groups[2] if n != 425
    ]
    components = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a INT, b INT"))
    ):
        components[component].append(node)
    assert sorted(components.values()) == [list(group) for group in groups]


def test_find_roots_in_deep_thread(spark):
    edges = spark.createDataFrame(
        [(n, n - 1) for n in range(1, 701)] + [(901, 900)], "node INT, parent INT"
    )
    assert collect_sorted_rows(find_roots(edges)) == [
        (n, 0, n) for n in range(1, 701)
    ] + [(901, 900, 1)]
