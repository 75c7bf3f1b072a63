"""Sliding-window aggregations over stored score-hashtag pairs.

Time is divided into buckets (ticks) of one slide interval. A window is indexed by its last tick, so a
row in tick ``t`` belongs to windows ``t`` through ``t + n_ticks - 1``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodring.functions.clock import floor_div, time_bucket, tick_start


@dataclass(frozen=True)
class SlidingWindow:
    """Windows ``[end - length, end)`` that end at every multiple of the slide interval since the epoch."""

    length_seconds: int = 60
    slide_seconds: int = 5

    def __post_init__(self):
        if (
            not 0 < self.slide_seconds <= self.length_seconds
            or self.length_seconds % self.slide_seconds
        ):
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    @property
    def n_ticks(self) -> int:
        """The number of ticks per window, which is also the number of windows each row belongs to."""
        return self.length_seconds // self.slide_seconds

    def tick(self, time_col: Column | str) -> Column:
        """Return the index of the tick containing the timestamp in ``time_col``."""
        return time_bucket(time_col, self.slide_seconds)

    def covering(self, tick: Column) -> Column:
        """Return the indices of all windows that contain ``tick``."""
        return F.sequence(tick, tick + (self.n_ticks - 1))

    def end(self, index: Column) -> Column:
        """Return the end timestamp of the window at ``index``, aliased as ``window_end``."""
        return tick_start(index + 1, self.slide_seconds).alias("window_end")


SLIDING_MINUTE = SlidingWindow()


def to_time_buckets(
    df: DataFrame, time_col: str, window: SlidingWindow, keys: Sequence[str] = ("lang",)
) -> DataFrame:
    """Select ``keys``, the score-hashtag pair and ``tick``, with ``n_posts`` set to 1 for later aggregation."""
    return df.select(
        *keys,
        "score",
        "hashtag",
        window.tick(time_col).alias("tick"),
        F.lit(1).alias("n_posts")
    )


def pair_counts(
    df: DataFrame, time_col: str, window: SlidingWindow = SLIDING_MINUTE
) -> DataFrame:
    """Count rows per ``(lang, window_end, score, hashtag)``, pre-aggregating by tick."""
    by_tick = to_time_buckets(df, time_col, window).groupBy(
        "lang", "score", "hashtag", "tick"
    )
    return pair_counts_from_buckets(
        by_tick.agg(F.sum("n_posts").alias("n_posts")), window
    )


def pair_counts_from_buckets(
    buckets: DataFrame, window: SlidingWindow, indices: range | None = None
) -> DataFrame:
    """Roll up per-tick counts into windows, optionally restricted to the given window ``indices``.

    A pair's count only changes when one of its ticks enters or leaves the window, so these deltas are
    shuffled instead of one copy of each tick per window. The running sum resets every ``n_ticks`` windows,
    and ticks still in range are added back. This splits a hot key into many small blocks, limiting skew.
    """
    tick = F.col("tick")
    index = F.col("number")
    n_posts = F.col("n_posts")
    n_ticks = window.n_ticks
    # Align blocks to the first requested window so that no earlier deltas are needed.
    first_index = 0 if indices is None else indices.start

    def next_block_start(position: Column) -> Column:
        return position - F.pmod(position - first_index, n_ticks) + n_ticks

    changes = F.stack(
        F.lit(3),
        tick,
        n_posts,
        next_block_start(tick),
        n_posts,
        tick + n_ticks,
        -n_posts,
    )
    deltas = _filter_windows(
        buckets.select("lang", "score", "hashtag", changes.alias("number", "change")),
        indices,
    )
    deltas = deltas.withColumn("next_block", next_block_start(index))
    block_spec = Window.partitionBy("next_block", "hashtag", "score", "lang").orderBy(
        "number"
    )
    end_index = F.coalesce(F.lead("number").over(block_spec), "next_block")
    intervals = deltas.withColumns(
        {"n_windows": end_index - index, "n_posts": F.sum("change").over(block_spec)}
    )
    windows = F.slice(window.covering(index), 1, F.col("n_windows"))
    counts = _filter_windows(
        intervals.filter(n_posts > 0).withColumn("number", F.explode(windows)), indices
    )
    return counts.select("lang", window.end(index), "score", "hashtag", "n_posts")


def _filter_windows(df: DataFrame, indices: range | None) -> DataFrame:
    return (
        df
        if indices is None
        else df.filter(F.col("number").between(indices.start, indices.stop - 1))
    )


def window_report(
    df: DataFrame,
    time_col: str,
    window: SlidingWindow = SLIDING_MINUTE,
    keys: Sequence[str] = ("lang",),
    count_posts: bool = False,
) -> DataFrame:
    """Compute ``n_pairs`` and ``score_sum`` per key and non-empty window.

    Each distinct pair contributes its score once, regardless of how many posts contain it.
    ``count_posts`` adds ``n_posts`` and ``weighted_score``, which include every row.
    """
    return report_from_buckets(
        to_time_buckets(df, time_col, window, keys), window, keys, count_posts
    )


def report_from_buckets(
    buckets: DataFrame,
    window: SlidingWindow,
    keys: Sequence[str],
    count_posts: bool,
    indices: range | None = None,
) -> DataFrame:
    """Compute ``window_report`` from per-tick counts, optionally restricted to the given window ``indices``.

    Rows are not replicated per window, so the cost is independent of the window length. Windows are
    grouped into blocks of ``n_ticks``, and a row only affects its own block and the next. Within a
    block, a pair is present until its last occurrence in the previous block expires, and again from
    its first occurrence in the current block. The metrics are running sums of these deltas.
    """
    metrics = {
        "n_pairs": F.col("as_pair"),
        "score_sum": F.col("as_pair") * F.col("score"),
    }
    if count_posts:
        metrics |= {
            "n_posts": F.col("as_posts"),
            "weighted_score": F.col("as_posts") * F.col("score"),
        }
    deltas = _presence_deltas(buckets, window, keys, count_posts)
    net_deltas = deltas.groupBy(*keys, "block", "number").agg(
        *(F.sum(value * F.col("sign")).alias(name) for name, value in metrics.items())
    )
    block_spec = Window.partitionBy(*keys, "block").orderBy("number")
    end_index = F.coalesce(
        F.lead("number").over(block_spec), F.col("block") + window.n_ticks
    )
    running_sums = [F.sum(name).over(block_spec).alias(name) for name in metrics]
    intervals = net_deltas.select(
        *keys, "number", end_index.alias("until"), *running_sums
    ).filter(F.col("n_pairs") > 0)
    windows = intervals.withColumn(
        "number", F.explode(F.sequence("number", F.col("until") - 1))
    )
    return _filter_windows(windows, indices).select(
        *keys, window.end(F.col("number")), *metrics
    )


def _presence_deltas(
    buckets: DataFrame, window: SlidingWindow, keys: Sequence[str], count_posts: bool
) -> DataFrame:
    """Emit a delta (``sign``) at each window index (``number``) where a pair or a tick's posts enter or leave.

    A block is identified by the index of its first window.
    """
    tick = F.col("tick")
    block = F.col("block")
    n_ticks = window.n_ticks
    block_start = floor_div(tick, n_ticks) * n_ticks
    with_blocks = buckets.withColumn(
        "block", F.explode(F.array(block_start, block_start + n_ticks))
    )
    with_blocks = with_blocks.withColumns(
        {
            "enters": F.when(tick >= block, tick),
            "leaves": F.when(tick < block, tick + n_ticks),
        }
    )
    base_keys = [*keys, "block", "score"]
    if count_posts:
        groups = with_blocks.groupingSets(
            [[*base_keys, "hashtag"], [*base_keys, "tick"]],
            *base_keys,
            "hashtag",
            "tick"
        )
    else:
        groups = with_blocks.groupBy(*base_keys, "hashtag")
    presence = groups.agg(
        F.min("enters").alias("enters"),
        F.max("leaves").alias("leaves"),
        F.sum("n_posts").alias("n_rows"),
    )

    def make_delta(index: Column, sign: int, required_col: str) -> Column:
        return F.struct(
            F.when(F.col(required_col).isNotNull(), index).alias("number"),
            F.lit(sign).alias("sign"),
        )

    is_pair = F.col("hashtag").isNotNull()
    deltas = F.array(
        make_delta(block, 1, required_col="leaves"),
        make_delta(F.col("leaves"), -1, required_col="leaves"),
        make_delta(F.greatest("enters", "leaves"), 1, required_col="enters"),
    )
    post_weight = F.when(is_pair, 0).otherwise(F.col("n_rows")).alias("as_posts")
    exploded = presence.select(
        *base_keys, is_pair.cast("long").alias("as_pair"), post_weight, F.inline(deltas)
    )
    return exploded.filter(F.col("number").isNotNull())
