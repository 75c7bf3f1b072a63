"""Joins for rows that are expensive to shuffle or recompute when the other side is too large to broadcast."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.limits import BROADCAST_BYTES
from moodring.operators.joins import lookup_join
from moodring.workspace import Snapshot, materialize

# Each Bloom filter cell stores its index and a 64-bit block, in which each key sets three bits.
_CELL_BYTES = 16
_BITS_PER_KEY = 3


def join_texts(texts: DataFrame, lookup: Snapshot, key: str, how: str) -> DataFrame:
    """Join documents to a lookup table with at most one row per key, as 'inner', 'left' or 'left_anti'.

    A small table is broadcast. Otherwise, only the possible matches from ``split_by_bloom_filter`` are
    shuffled, so the shuffle cost scales with the number of candidates rather than the corpus size.
    """
    broadcast_limit = BROADCAST_BYTES.of(texts.sparkSession)
    if lookup.n_bytes <= broadcast_limit:
        return texts.join(F.broadcast(lookup.rows), key, how)
    candidates, unmatched = split_by_bloom_filter(
        texts, lookup.rows, key, broadcast_limit
    )
    joined = candidates.join(lookup.rows.hint("merge"), key, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``lookup`` and definite non-matches.

    Uses a blocked Bloom filter of ``max_bytes``, regardless of the number of keys. The false positive rate
    is about 1 in 6 at one key per byte, and 1 in 600 at a tenth of that load. ``key`` must have the
    same type on both sides, or equal values hash differently.
    """
    cell_id = F.pmod(F.xxhash64(key), F.lit(max(max_bytes // _CELL_BYTES, 1)))
    mask = reduce(
        Column.bitwiseOR,
        (_bloom_bit_mask(key, hash_index) for hash_index in range(_BITS_PER_KEY)),
    )
    bloom_filter = F.broadcast(
        materialize(
            lookup.groupBy(cell_id.alias("_cell")).agg(F.bit_or(mask).alias("_bits"))
        )
    )
    might_contain = (cell_id == bloom_filter["_cell"]) & (
        mask.bitwiseAND(F.bitwise_not(bloom_filter["_bits"])) == 0
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def materialize_and_join(df: DataFrame, lookup: Snapshot, key: str) -> DataFrame:
    """Inner-join an intermediate result to a lookup table with one row per ``key``, handling key skew.

    Isolating hot keys scans ``df`` three times, so it is materialized first unless ``lookup`` can be broadcast.
    """
    can_broadcast = lookup.n_bytes <= BROADCAST_BYTES.of(df.sparkSession)
    return lookup_join(
        df if can_broadcast else materialize(df, columnar=True), lookup, [key], "inner"
    )


def _bloom_bit_mask(key: str, hash_index: int) -> Column:
    bit_position = F.pmod(F.xxhash64(key, F.lit(hash_index)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
