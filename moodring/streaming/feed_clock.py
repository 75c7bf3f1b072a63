"""Event-time clock for jobs that close windows on the feed.

Spark's watermark drops late rows, stalls while the source is idle, and is not exposed to batch handlers.
This clock is computed from each micro-batch and stored next to the checkpoint. Late rows are written to
the ``out_of_order`` table, and while the feed is idle the clock advances with processing time.
"""

import logging
import time
from collections.abc import Callable
from datetime import UTC
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodring.folders import Folder
from moodring.functions.clock import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    from_epoch_micros,
)
from moodring.sources.feed import END_OF_FEED, deliveries
from moodring.streaming.run import LiveRun

log = logging.getLogger(__name__)

_END_US = int(END_OF_FEED.replace(tzinfo=UTC).timestamp()) * MICROS_PER_SECOND


class ClockState(NamedTuple):
    """The feed's first event time, latest event time and watermark (``closed_us``), in epoch microseconds."""

    first_us: int = _END_US
    latest_us: int = -_END_US
    closed_us: int = -_END_US

    @property
    def has_begun(self) -> bool:
        return self.first_us < _END_US


class TimedBatch(NamedTuple):
    """A micro-batch's on-time posts (None if there are none) and the clock state before and after it."""

    id: int
    deliveries: DataFrame | None
    before: ClockState
    after: ClockState


def foreach_timed_batch(
    feed: DataFrame,
    run: LiveRun,
    name: str,
    step_seconds: int,
    handler: Callable[[TimedBatch], None],
) -> StreamingQuery:
    """Call ``handler`` on every trigger, even without new rows. The watermark advances in multiples of ``step_seconds``."""
    state_store = run.handover(f"{name}-clock")
    last_trigger = None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_trigger
        now = time.monotonic()
        elapsed_seconds, last_trigger = now - (last_trigger or now), now
        previous_state = _load_clock_state(state_store.before(batch_id))
        is_late = to_epoch_micros("received_at") < previous_state.closed_us
        stats = _compute_arrival_stats(batch_df.withColumn("is_behind", is_late))
        new_state = _advance_clock(
            previous_state,
            stats,
            elapsed_seconds if run.ticks_in_silence else 0,
            run.disorder_seconds,
            step_seconds,
        )
        # A retried batch reuses the clock state saved by its first attempt.
        committed_state = _load_clock_state(
            state_store.leave(
                batch_id,
                lambda path: _save_clock_state(new_state, Folder(run.spark, path)),
            )
        )
        if stats.n_behind:
            run.write_batch(
                "out_of_order",
                batch_id,
                deliveries(batch_df).filter(is_late).write.parquet,
            )
            log.warning(
                "set aside %d rows for windows already closed; allow the feed more disorder",
                stats.n_behind,
            )
        handler(
            TimedBatch(
                batch_id,
                deliveries(batch_df).filter(~is_late) if stats.n_in_time else None,
                previous_state,
                committed_state,
            )
        )

    heartbeat = (
        run.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return run.each_batch(
        feed.unionByName(heartbeat.select(), allowMissingColumns=True),
        name,
        process_batch,
    )


def reduce_with_watermark(
    feed: DataFrame,
    run: LiveRun,
    step_seconds: int,
    transform: Callable[[DataFrame], DataFrame],
    columns_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch and return the output as a stream watermarked on ``event_time``.

    ``columns_ddl`` declares the output columns other than ``post_id`` and ``received_at``. Downstream
    stateful operators never receive late rows. ``transform`` runs on a batch DataFrame, so it may join
    tables of any size, and its plan can change between runs without invalidating the streaming state.
    """
    schema = f"post_id BIGINT, received_at TIMESTAMP_NTZ, {columns_ddl}"
    empty_df = run.spark.createDataFrame([], schema).limit(0)

    def stage_batch(batch: TimedBatch) -> None:
        if batch.deliveries is None and batch.after.closed_us == batch.before.closed_us:
            return
        output_df = (
            empty_df
            if batch.deliveries is None
            else transform(batch.deliveries).select(*empty_df.columns)
        )
        keep_alive_time = from_epoch_micros(
            F.lit(batch.after.closed_us + run.disorder_seconds * MICROS_PER_SECOND)
        )
        keep_alive = run.spark.range(1, numPartitions=1).select(
            keep_alive_time.alias("received_at")
        )
        run.write_batch(
            "relay",
            batch.id,
            output_df.unionByName(keep_alive, allowMissingColumns=True).write.parquet,
        )

    return run.on_clock(
        run.follow(
            foreach_timed_batch(feed, run, "relay", step_seconds, stage_batch),
            "relay",
            schema,
        )
    )


def _compute_arrival_stats(batch_df: DataFrame) -> Row:
    is_late = F.col("is_behind")
    received_us = to_epoch_micros("received_at")
    return batch_df.agg(
        F.count(F.when(is_late, F.col("post_id"))).alias("n_behind"),
        F.count(F.when(~is_late, F.col("post_id"))).alias("n_in_time"),
        F.min(F.when(~is_late, received_us).otherwise(_END_US)).alias("first_us"),
        F.max(F.when(received_us < _END_US, received_us)).alias("latest_us"),
        F.bool_or(received_us >= _END_US).alias("has_ended"),
    ).first()


def _advance_clock(
    state: ClockState,
    stats: Row,
    elapsed_seconds: float,
    allowed_lateness_seconds: int,
    step_seconds: int,
) -> ClockState:
    """Advance the clock to the latest arrival time, or by ``elapsed_seconds`` if nothing arrived."""
    latest_us = state.latest_us
    if stats.latest_us is not None:
        latest_us = max(latest_us, stats.latest_us)
    elif state.has_begun:
        latest_us += int(elapsed_seconds * MICROS_PER_SECOND)
    step_us = step_seconds * MICROS_PER_SECOND
    watermark_us = (
        (latest_us - allowed_lateness_seconds * MICROS_PER_SECOND) // step_us * step_us
    )
    watermark_us = _END_US if stats.has_ended else max(state.closed_us, watermark_us)
    return ClockState(min(state.first_us, stats.first_us), latest_us, watermark_us)


def _save_clock_state(state: ClockState, folder: Folder) -> None:
    (folder / f"reading={'_'.join(map(str, state))}").create()


def _load_clock_state(folder: Folder | None) -> ClockState:
    return (
        ClockState()
        if folder is None
        else ClockState(*map(int, folder.names("reading=")[0].split("_")))
    )
