"""Replay stored rows through a streaming job to backtest it or rebuild its output."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.folders import Folder
from moodring.functions.clock import to_epoch_micros
from moodring.limits import REPLAY_ROWS_PER_CORE
from moodring.session import session_settings, exclude_configured_settings
from moodring.sources.feed import END_OF_FEED, keep_alive
from moodring.sources.tables import read_table
from moodring.streaming.run import LiveRun
from moodring.workspace import new_scratch_path

# Replay checkpoints are temporary and have a single writer, so they don't need a live job's safeguards.
_EPHEMERAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class Recording(NamedTuple):
    """The rows of a stream and a numeric expression that increases in arrival order."""

    rows: DataFrame
    arrival: Column


def build_feed_recording(posts_df: DataFrame) -> Recording:
    """Return a recording of the posts, followed by a keep-alive that closes the final windows."""
    keep_alive_df = keep_alive(posts_df.sparkSession, END_OF_FEED)
    return Recording(
        posts_df.unionByName(keep_alive_df, allowMissingColumns=True),
        to_epoch_micros("received_at"),
    )


def replay(
    spark: SparkSession, data_dir: str, job: Callable[..., None], *job_args
) -> LiveRun:
    """Run ``job(feed, run, *job_args)`` over the posts in ``data_dir`` in arrival order and return the run."""
    return replay_streams(
        [build_feed_recording(read_table(spark, data_dir, "posts"))], job, *job_args
    )


def replay_streams(
    recordings: Sequence[Recording], job: Callable[..., None], *job_args
) -> LiveRun:
    """Run ``job(*streams, run, *job_args)`` over recordings with comparable arrival values and return the run.

    The recordings are split into slices sized to the cluster, which bounds the job's state regardless of
    input size. The job is restarted for each slice and resumes from its checkpoint.
    """
    spark = recordings[0].rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    replay_dir = Folder(spark, new_scratch_path(spark, "replay"))
    n_rows = max(recordings[0].rows.count(), 1)
    n_slices = math.ceil(n_rows / (n_cores * REPLAY_ROWS_PER_CORE.of(spark)))
    boundaries = _compute_slice_boundaries(recordings[0], n_slices)
    rows_per_file = math.ceil(n_rows / (n_slices * n_cores))
    feeders = [
        _SliceFeeder(recording, boundaries, rows_per_file, replay_dir / f"stream-{i}")
        for i, recording in enumerate(recordings)
    ]
    run = LiveRun(spark, f"{replay_dir.path}/output", batch_seconds=None)
    # State partitions are not coalesced at runtime, and each one writes files in every batch.
    settings = {
        "spark.sql.shuffle.partitions": str(n_cores),
        **exclude_configured_settings(spark, _EPHEMERAL_CHECKPOINT_SETTINGS),
    }
    for slice_index in range(len(boundaries) + 1):
        with session_settings(spark, settings):
            job(
                *(feeder.stream_through(slice_index) for feeder in feeders),
                run,
                *job_args,
            )
        run.wait()
    return run


def _compute_slice_boundaries(recording: Recording, n_slices: int) -> list[float]:
    """Return the arrival values that split a recording into slices of roughly equal size."""
    probabilities = [i / n_slices for i in range(1, n_slices)]
    arrivals_df = recording.rows.select(recording.arrival.alias("arrival"))
    return (
        sorted(
            set(arrivals_df.approxQuantile("arrival", probabilities, 0.05 / n_slices))
        )
        if probabilities
        else []
    )


class _SliceFeeder:
    """Stages a recording's slices and moves them one at a time into its stream's source directory."""

    def __init__(
        self,
        recording: Recording,
        boundaries: list[float],
        rows_per_file: int,
        base_dir: Folder,
    ):
        self._waiting = base_dir / "waiting"
        self._arrived = base_dir / "arrived"
        self._schema = recording.rows.schema
        lower_bounds = F.filter(
            F.lit(boundaries).cast("ARRAY<DOUBLE>"),
            lambda boundary: boundary <= recording.arrival,
        )
        writer = recording.rows.withColumn("slice", F.size(lower_bounds)).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy("slice").parquet(self._waiting.path)
        self._arrived.create()

    def stream_through(self, slice_index: int) -> DataFrame:
        slice_dir = self._waiting / f"slice={slice_index}"
        if slice_dir.exists():
            slice_dir.rename_to(self._arrived / f"slice-{slice_index}")
        return self._arrived.spark.readStream.schema(self._schema).parquet(
            self._arrived.path, recursiveFileLookup=True
        )
