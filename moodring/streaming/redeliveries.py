"""Deduplicate posts that the upstream service redelivers on the live feed.

``dropDuplicatesWithinWatermark`` is unsuitable: it keeps an arbitrary row of a batch, and a duplicate
does not reset its TTL. Instead, time is bucketed into periods as long as the TTL. Only a post's first
delivery in a period can be emitted, depending on its last delivery in the previous period. This is an
aggregation over two-period windows, so a burst of duplicates cannot overload it.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    time_bucket,
)
from moodring.operators.joins import lookup_join
from moodring.sources.feed import deliveries
from moodring.streaming.replay import replay
from moodring.streaming.run import LiveRun, batch_time
from moodring.workspace import snapshot

DEDUPLICATED_POSTS_SCHEMA = "post_id BIGINT, received_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, user_id BIGINT, lang STRING, text STRING"
_COLUMNS = ("post_id", "received_at", "created_at", "user_id", "lang", "text")


def start_redelivery_filter(
    feed: DataFrame, run: LiveRun, memory_seconds: int = HOUR
) -> None:
    """Append to ``passed`` each delivery whose post was not delivered in the preceding ``memory_seconds``.

    Each micro-batch contains its deliveries plus deduplication decisions for the few posts delivered more
    than once. The state therefore holds only ids and timestamps, and all other posts pass through unchanged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_duplicates = F.col("n_deliveries").isNotNull()
        # A single pass commits the state, populates the cache, counts the rows and extracts the decisions.
        observation = Observation()
        observed_df = batch_df.observe(observation, F.count("*").alias("n_rows"))
        dedup_decisions = snapshot(
            observed_df.filter(has_duplicates).select(
                "post_id", "period", "n_deliveries", "passes_at"
            )
        )
        if not observation.get["n_rows"]:
            return
        deliveries_df = batch_df.filter(~has_duplicates).select(
            *_COLUMNS, time_bucket("received_at", memory_seconds).alias("period")
        )
        joined_df = lookup_join(deliveries_df, dedup_decisions, ["post_id", "period"])
        unique_df = joined_df.filter(~has_duplicates).select(*_COLUMNS)
        deduplicated_df = (
            joined_df.filter(F.col("received_at") == F.col("passes_at"))
            .select(*_COLUMNS)
            .distinct()
        )
        run.write_batch(
            "passed", batch_id, unique_df.unionByName(deduplicated_df).write.parquet
        )

    duplicates_df = _resolve_duplicates(run.on_clock(feed), memory_seconds)
    combined_df = (
        deliveries(feed)
        .select(*_COLUMNS)
        .unionByName(duplicates_df, allowMissingColumns=True)
    )
    run.each_cached_batch(
        combined_df, "passed", process_batch, mode="update", eager=False
    )


def _resolve_duplicates(watermarked_df: DataFrame, memory_seconds: int) -> DataFrame:
    """Return each ``(post_id, period)`` with multiple deliveries across that period and the previous one.

    ``passes_at`` is the arrival time of the delivery to emit in this batch, or null if there is none.
    """
    two_period_window = F.window(
        "event_time", f"{2 * memory_seconds} seconds", f"{memory_seconds} seconds"
    )
    period = floor_div(F.unix_seconds("window.end"), memory_seconds) - 1
    in_current_period = time_bucket("received_at", memory_seconds) == period
    windowed_df = watermarked_df.select(
        two_period_window, "post_id", "received_at", batch_time().alias("batch")
    )
    delivery_stats_df = windowed_df.groupBy("window", "post_id").agg(
        F.count("*").alias("n_deliveries"),
        F.min(F.when(in_current_period, F.col("received_at"))).alias("first_at"),
        F.min(F.when(in_current_period, F.col("batch"))).alias("first_batch"),
        F.max(F.when(~in_current_period, F.col("received_at"))).alias("last_before"),
    )
    gap_us = micros_between("last_before", "first_at")
    is_new_or_expired = gap_us.isNull() | (gap_us > memory_seconds * MICROS_PER_SECOND)
    passes_at = F.when(
        is_new_or_expired & (F.col("first_batch") == batch_time()), F.col("first_at")
    )
    duplicates_df = delivery_stats_df.filter(
        (F.col("n_deliveries") > 1) & F.col("first_at").isNotNull()
    )
    return duplicates_df.select(
        "post_id", period.alias("period"), "n_deliveries", passes_at.alias("passes_at")
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return the feed with redeliveries within an hour removed."""
    return replay(spark, data_dir, start_redelivery_filter).read(
        "passed", DEDUPLICATED_POSTS_SCHEMA
    )
