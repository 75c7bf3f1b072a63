"""Many-to-one lookup joins that handle heavily skewed join keys."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.limits import BROADCAST_BYTES
from moodring.workspace import Snapshot, materialize

MIN_HOT_KEYS = 10
MAX_HOT_KEYS = 50_000
SAMPLE_FRACTION = 0.01

Transform = Callable[[DataFrame], DataFrame]


class SkewAwareLookup:
    """Joins ``rows`` to lookup tables that are unique on ``keys``.

    A table within the broadcast limit is broadcast in full. For a larger table, only the rows for hot
    keys are broadcast, as many as fit based on its largest row size; the other keys use a sort-merge
    join. Hot keys are detected by sampling, which affects the join strategy but never the result. The
    sample is cached, so an iterative job computes it only once.

    ``expand`` is an expensive transformation that produces the join keys, such as tokenizing text.
    Rows are sampled before it is applied.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        expand: Transform = lambda rows: rows,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._expand = expand

    def join(self, table: Snapshot, how: str = "left") -> DataFrame:
        """Join to ``table``. ``how`` must be 'left', 'inner', 'left_semi' or 'left_anti'."""
        rows, keys = self._expand(self._rows), self._keys
        broadcast_limit = BROADCAST_BYTES.of(rows.sparkSession)
        if table.n_bytes <= broadcast_limit:
            return rows.join(F.broadcast(table.rows), keys, how)

        n_hot_keys = max(
            MIN_HOT_KEYS, min(MAX_HOT_KEYS, broadcast_limit // table.widest_row)
        )
        hot_hashes = F.broadcast(
            _most_frequent(self._sampled_hashes, n_hot_keys).select("_hash")
        )
        # Cast the join keys, because equal values only have the same hash if their types match.
        dtypes = dict(rows.dtypes)
        is_hot = F.xxhash64(
            *(F.col(key).try_cast(dtypes[key]) for key in keys)
        ) == F.col("_hash")
        hot_table = table.rows.join(hot_hashes, is_hot, "left_semi")
        hot_joined = rows.join(hot_hashes, is_hot, "left_semi").join(
            F.broadcast(hot_table), keys, how
        )
        cold_joined = rows.join(hot_hashes, is_hot, "left_anti").join(
            table.rows.hint("merge"), keys, how
        )
        return hot_joined.unionByName(cold_joined)

    @cached_property
    def _sampled_hashes(self) -> DataFrame:
        sample = self._expand(self._rows.sample(SAMPLE_FRACTION, seed=0))
        counts = sample.groupBy(F.xxhash64(*self._keys).alias("_hash")).count()
        return materialize(_most_frequent(counts, MAX_HOT_KEYS))


def _most_frequent(counts: DataFrame, n: int) -> DataFrame:
    return counts.orderBy(F.desc("count"), "_hash").limit(n)


def lookup_join(
    rows: DataFrame, table: Snapshot, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a single lookup table; see ``SkewAwareLookup``."""
    return SkewAwareLookup(rows, keys).join(table, how)
