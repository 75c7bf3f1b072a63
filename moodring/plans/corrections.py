"""Apply late-arriving posts and post deletions to persisted tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import tick_start
from moodring.operators.joins import lookup_join
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.posts import deduplicate_posts, is_late
from moodring.operators.scoring import scored_tags
from moodring.operators.windows import SLIDING_MINUTE, SlidingWindow, window_report
from moodring.sinks.keyed_table import KeyedTable
from moodring.sinks.versions import PartitionedTable
from moodring.sources.tables import POSTS, read_tables
from moodring.workspace import materialize, new_scratch_path, snapshot

POSTS_PER_BUCKET = 2_000_000


def _get_latest_windows(report: DataFrame) -> DataFrame:
    """Return the latest row per language and window: the one with the most pairs, as counts never decrease."""
    latest = F.max(F.struct("n_pairs", "score_sum", "change")).alias("latest")
    return (
        report.groupBy("lang", "window_end")
        .agg(latest)
        .select("lang", "window_end", "latest.*")
    )


class PublishedReport:
    """A persisted event-time report that can be updated with late-arriving posts.

    Distinct counts are not additive, so each tick's pairs are stored alongside the aggregates.
    ``change`` records a window's status since publication: 'unchanged', 'updated' or 'inserted'.
    """

    PAIRS = "lang STRING, tick_start TIMESTAMP_NTZ, score INT, hashtag STRING"
    WINDOWS = "lang STRING, window_end TIMESTAMP_NTZ, n_pairs BIGINT, score_sum BIGINT, change STRING"

    def __init__(
        self, spark: SparkSession, path: str, window: SlidingWindow = SLIDING_MINUTE
    ):
        self._pairs = KeyedTable(
            spark, f"{path}/pairs", self.PAIRS, lambda pairs: pairs.distinct()
        )
        self._windows = KeyedTable(
            spark, f"{path}/report", self.WINDOWS, _get_latest_windows
        )
        self._window = window

    def publish(self, posts: DataFrame, lexicon: Lexicon) -> None:
        """Write the initial report."""
        pairs = self._store_pairs(posts, lexicon)
        self._windows.upsert(
            self._report(pairs).withColumn("change", F.lit("unchanged"))
        )

    def merge(self, late_posts: DataFrame, lexicon: Lexicon) -> None:
        """Recompute and upsert the windows affected by ``late_posts``. The merge is idempotent."""
        window = self._window
        tick = self._window.tick("tick_start")
        radius = window.n_ticks - 1
        late_pairs = self._store_pairs(late_posts, lexicon)
        ticks = late_pairs.select(
            "lang", F.explode(F.sequence(tick - radius, tick + radius)).alias("tick")
        ).distinct()
        pairs = lookup_join(
            self._pairs.read().withColumn("tick", tick),
            snapshot(ticks),
            ["lang", "tick"],
            "left_semi",
        )
        published = self.read().select(
            "lang", "window_end", F.col("n_pairs").alias("n_published")
        )
        recomputed = self._report(pairs).join(published, ["lang", "window_end"], "left")
        # Windows only partially covered by the selected ticks cannot exceed their published count.
        changed = recomputed.filter(F.col("n_pairs") > F.zeroifnull("n_published"))
        change_type = F.when(F.col("n_published").isNull(), "inserted").otherwise(
            "updated"
        )
        self._windows.upsert(changed.withColumn("change", change_type))

    def read(self) -> DataFrame:
        return self._windows.read()

    def _store_pairs(self, posts: DataFrame, lexicon: Lexicon) -> DataFrame:
        start = tick_start(
            self._window.tick("created_at"), self._window.slide_seconds
        ).alias("tick_start")
        pairs = materialize(
            scored_tags(posts, lexicon)
            .select("lang", start, "score", "hashtag")
            .distinct()
        )
        self._pairs.upsert(pairs)
        return pairs

    def _report(self, pairs: DataFrame) -> DataFrame:
        return window_report(pairs, "tick_start", self._window)


def merge_late_posts_into_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report from the on-time posts, merge in the late posts and return the result."""
    posts, lexicon = read_posts_and_lexicon(spark, data_dir)
    report = PublishedReport(spark, new_scratch_path(spark, "published-report"))
    report.publish(posts.filter(~is_late()), lexicon)
    report.merge(posts.filter(is_late()), lexicon)
    return report.read()


class PostStore:
    """A table of raw posts, deduplicated to their first delivery, with support for deletes.

    Each load adds buckets of about ``posts_per_bucket`` posts, range-partitioned by ``post_id``, and a
    correction rewrites only the affected buckets. Deletion notices are kept as tombstones, so
    redelivering a deleted post does not reinsert it.
    """

    def __init__(
        self, spark: SparkSession, path: str, posts_per_bucket: int = POSTS_PER_BUCKET
    ):
        self._posts = PartitionedTable(
            spark, f"{path}/posts", f"{POSTS}, bucket STRING", "bucket"
        )
        self._notices = KeyedTable(
            spark, f"{path}/notices", "post_id BIGINT", lambda ids: ids.distinct()
        )
        self._posts_per_bucket = posts_per_bucket

    def add_posts(self, deliveries: DataFrame) -> None:
        """Upsert posts that are new or were received earlier than their stored row, skipping deleted posts."""
        table = self._posts.read()
        stored = table.select("post_id", F.col("received_at").alias("stored_at"))
        incoming = deduplicate_posts(deliveries).join(
            self._notices.read(), "post_id", "left_anti"
        )
        needs_upsert = F.col("stored_at").isNull() | (
            F.col("received_at") < F.col("stored_at")
        )
        upserts = incoming.join(stored, "post_id", "left").filter(needs_upsert)
        is_update = F.col("stored_at").isNotNull()
        batch = snapshot(upserts, columnar=True, n_replaced=F.count_if(is_update))
        if batch.n_rows:
            partitioned = batch.rows.repartitionByRange(
                math.ceil(batch.n_rows / self._posts_per_bucket), "post_id"
            )
            bucket = F.concat_ws(
                "_", F.lit(self._posts.versions.next_number()), F.spark_partition_id()
            )
            retained, affected = (
                self._without(batch.rows.filter(is_update))
                if batch.totals["n_replaced"]
                else (table.limit(0), [])
            )
            self._posts.replace(
                retained.unionByName(
                    partitioned.drop("stored_at").withColumn("bucket", bucket)
                ),
                affected,
            )

    def delete(self, notices: DataFrame) -> None:
        """Persist the deletion notices and rewrite the buckets that contain a deleted post.

        The notices are written first, so if a run fails midway, the next run completes the deletion.
        """
        self._notices.upsert(notices.select("post_id"))
        retained, affected = self._without(self._notices.read())
        if affected:
            self._posts.replace(retained, affected)

    def read(self) -> DataFrame:
        """Read the posts; ``original_deleted`` flags reposts of deleted posts."""
        deleted_originals = (
            self._notices.read()
            .toDF("repost_of_id")
            .withColumn("original_deleted", F.lit(True))
        )
        flagged = lookup_join(
            self._posts.read().drop("bucket"),
            snapshot(deleted_originals),
            ["repost_of_id"],
        )
        return flagged.fillna({"original_deleted": False})

    def _without(self, posts: DataFrame) -> tuple[DataFrame, list[str]]:
        """Find the buckets containing any of ``posts``; return their remaining rows and the bucket names."""
        ids = snapshot(posts.select("post_id"))
        stored = self._posts.read()
        affected = (
            lookup_join(stored, ids, ["post_id"], "left_semi")
            .agg(F.collect_set("bucket"))
            .first()[0]
        )
        return (
            lookup_join(
                stored.filter(F.col("bucket").isin(affected)),
                ids,
                ["post_id"],
                "left_anti",
            ),
            affected,
        )


def apply_post_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts after applying all deletion notices."""
    posts, notices = read_tables(spark, data_dir, "posts", "post_deletions")
    store = PostStore(spark, new_scratch_path(spark, "post-store"))
    store.add_posts(posts)
    store.delete(notices)
    return store.read().select(
        "post_id", "created_at", "user_id", "lang", "text", "original_deleted"
    )
