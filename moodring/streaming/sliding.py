"""Sliding windows over the live feed's score-hashtag pairs, at a cost independent of the window length.

A windowed aggregation would replicate every row into each of its windows and keep a counter for each.
Instead, each batch is pre-aggregated per time bucket (``tick``), and buckets still covered by open windows are
carried over as state. Closed windows are computed from those buckets by the same operators as the batch reports.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.functions.clock import MICROS_PER_SECOND
from moodring.operators.windows import (
    SlidingWindow,
    to_time_buckets,
    pair_counts_from_buckets,
    report_from_buckets,
)
from moodring.sinks.versions import read_paths
from moodring.streaming.feed_clock import ClockState, TimedBatch, foreach_timed_batch
from moodring.streaming.run import LiveRun


@dataclass(frozen=True)
class SlidingPairs:
    """Sliding windows on ``time``, grouped by the string columns ``keys`` and closed ``wait_seconds`` behind the watermark.

    If ``count_posts`` is false, only the latest of each pair's closed buckets is retained.
    """

    window: SlidingWindow
    keys: Sequence[str] = ("lang",)
    count_posts: bool = True
    time: str = "received_at"
    wait_seconds: int = 0

    def start(
        self,
        feed: DataFrame,
        run: LiveRun,
        score_posts: Callable[[DataFrame], DataFrame],
        publish: Callable[["Closing"], None],
        also_idle: bool = False,
    ) -> None:
        """Count the pairs that ``score_posts`` returns for each batch, and ``publish`` the windows that close.

        Triggers that close no non-empty window are published only if ``also_idle`` is set.
        """
        schema = (
            "".join(f"{key} STRING, " for key in self.keys)
            + "score INT, hashtag STRING, tick LONG, n_posts LONG"
        )
        state_store = run.handover("ticks")

        def process_batch(batch: TimedBatch) -> None:
            closed_indices = range(
                self.first_open(batch.before), self.first_open(batch.after)
            )
            state_dir = state_store.before(batch.id)
            buckets_df = read_paths(
                run.spark, schema, [state_dir.path] if state_dir else []
            )
            buckets_df = buckets_df.filter(
                F.col("tick") > closed_indices.start - self.window.n_ticks
            )
            if batch.deliveries is not None:
                new_buckets_df = to_time_buckets(
                    score_posts(batch.deliveries), self.time, self.window, self.keys
                )
                state_dir = state_store.leave(
                    batch.id,
                    self._merge(
                        new_buckets_df.unionByName(buckets_df), closed_indices.start
                    ).write.parquet,
                )
                buckets_df = read_paths(run.spark, schema, [state_dir.path])
            closed_buckets_df = buckets_df.filter(F.col("tick") < closed_indices.stop)
            if also_idle or (closed_indices and not closed_buckets_df.isEmpty()):
                publish(Closing(self, batch, closed_indices, closed_buckets_df))

        foreach_timed_batch(
            feed, run, "windows", self.window.slide_seconds, process_batch
        )

    def first_open(self, clock_state: ClockState) -> int:
        """Return the index of the earliest window that is still open."""
        return (
            clock_state.closed_us // MICROS_PER_SECOND - self.wait_seconds
        ) // self.window.slide_seconds

    def _merge(self, buckets_df: DataFrame, first_open_index: int) -> DataFrame:
        bucket = F.col("tick")
        group_key = (
            bucket if self.count_posts else F.when(bucket >= first_open_index, bucket)
        )
        grouped = buckets_df.groupBy(
            *self.keys, "score", "hashtag", group_key.alias("group")
        )
        return grouped.agg(
            F.max(bucket).alias("tick"), F.sum("n_posts").alias("n_posts")
        ).drop("group")


class Closing(NamedTuple):
    """The windows closed by one batch: their indices (``numbers``) and the time buckets they cover (``ticks``)."""

    pairs: SlidingPairs
    batch: TimedBatch
    numbers: range
    ticks: DataFrame

    def report(self) -> DataFrame:
        """Return ``n_pairs`` and ``score_sum`` for each non-empty window, plus ``n_posts`` if ``count_posts`` is set."""
        return report_from_buckets(
            self.ticks,
            self.pairs.window,
            self.pairs.keys,
            self.pairs.count_posts,
            self.numbers,
        )

    def pair_counts(self) -> DataFrame:
        """Return ``n_posts`` for each language, window and pair."""
        return pair_counts_from_buckets(self.ticks, self.pairs.window, self.numbers)
