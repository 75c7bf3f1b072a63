"""Approximate aggregations with bounded memory, using Spark's built-in sketch functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**13 one-byte registers give a standard error of about 1.2% at any cardinality.
HLL_PRECISION = 13


def encode_pair() -> Column:
    """Encode ``score`` and ``hashtag`` as one space-delimited sketch item. Hashtags never contain spaces."""
    return F.concat_ws(" ", "score", "hashtag")


def decode_pair(item: Column | str) -> list[Column]:
    """Decode an item from ``encode_pair`` into ``score`` and ``hashtag`` columns."""
    score = F.substring_index(item, " ", 1)
    hashtag = F.substring_index(item, " ", -1)
    return [score.cast("int").alias("score"), hashtag.alias("hashtag")]


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch that can be stored and merged."""
    return F.hll_sketch_agg(value, HLL_PRECISION)


def merged_estimate(sketch: Column | str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


class HeavyHitters:
    """Finds items that make up at least ``share`` of a group, using a frequent-items sketch.

    Items below ``share - tolerance`` are never reported, and the count error is less than half of
    ``tolerance`` times the group total. As a fraction of the total, a sketch's error is at most 3.5
    divided by its number of counters.
    """

    def __init__(self, share: float, tolerance: float):
        self._cut = share - tolerance / 2
        self._n_counters = F.lit(int(7 / tolerance))
        self._n_reported = F.lit(int(1 / (share - tolerance)) + 1)

    def top(self, item: Column) -> Column:
        """Aggregate items into an array of the approximate top-k ``(item, count)`` entries."""
        return F.call_function("approx_top_k", item, self._n_reported, self._n_counters)

    def sketch(self, item: Column) -> Column:
        """Aggregate items into a sketch that ``top_of_sketches`` can merge."""
        return F.call_function("approx_top_k_accumulate", item, self._n_counters)

    def top_of_sketches(self, sketch: Column) -> Column:
        merged = F.call_function("approx_top_k_combine", sketch, self._n_counters)
        return F.call_function("approx_top_k_estimate", merged, self._n_reported)

    def heavy(self, top_k: Column, total: Column) -> Column:
        """Filter ``top_k`` to the entries whose share of ``total`` meets the threshold."""
        return F.filter(top_k, lambda entry: entry["count"] >= total * self._cut)
