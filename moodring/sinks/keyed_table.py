"""Upserts into plain Parquet, with cost proportional to the change set rather than the table size."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.folders import Folder
from moodring.sinks.versions import read_paths, write_once

COMMITS_PER_SERIES = 32


class _CommitRange(NamedTuple):
    """A directory containing commits ``first`` to ``last``, inclusive."""

    first: int
    last: int
    path: str


class KeyedTable:
    """A merge-on-read table with one row per key, stored as one directory of changes per commit.

    ``combine`` reduces rows of the table's schema to one per key and must be associative and
    commutative, e.g. a sum, a minimum or the latest value. Reads apply it across the commits.
    Commits are grouped into series, and an upsert compacts only the series that has just filled up;
    ``compact`` merges the compacted series and may run concurrently with the table's single writer.

    ``rising_key`` names a non-null key column that generally increases over time. Reads then skip
    ``combine`` for compacted rows whose key is less than every key in newer commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        commits_per_series: int = COMMITS_PER_SERIES,
        rising_key: str | None = None,
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._combine = combine
        self._commits_per_series = commits_per_series
        self._rising_key = rising_key

    def upsert(self, changes: DataFrame, commit: int | None = None) -> None:
        """Merge ``changes`` into the table.

        Streaming jobs pass their batch ID as ``commit``, so replaying a batch is a no-op.
        """
        compacted = _get_active_ranges(_list_compacted_ranges(self._folder))
        uncompacted = _list_commits(_get_active_series(self._folder, compacted))
        latest_id = max(
            (commit_range.last for commit_range in compacted + uncompacted), default=-1
        )
        commit_id = latest_id + 1 if commit is None else commit
        if commit_id <= latest_id:
            return
        if len(uncompacted) >= self._commits_per_series:
            compacted.append(self._fold(uncompacted))
        write_once(
            _get_active_series(self._folder, compacted),
            f"commit-{commit_id}",
            self._combine(changes).write.parquet,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table. Streaming jobs pass their batch ID as ``before`` to read only earlier batches."""
        compacted = _get_active_ranges(_list_compacted_ranges(self._folder))
        ranges = compacted + _list_commits(_get_active_series(self._folder, compacted))
        return self._merged(
            [
                commit_range
                for commit_range in ranges
                if before is None or commit_range.last < before
            ]
        )

    def compact(self) -> None:
        """Merge all compacted series into a single commit range."""
        compacted = _get_active_ranges(_list_compacted_ranges(self._folder))
        if len(compacted) > 1:
            self._fold(compacted)

    def _fold(self, ranges: list[_CommitRange]) -> _CommitRange:
        first, last = ranges[0].first, ranges[-1].last
        path = write_once(
            self._folder, f"commits-{first}-{last}", self._merged(ranges).write.parquet
        )
        return _CommitRange(first, last, path)

    def _merged(self, ranges: list[_CommitRange]) -> DataFrame:
        df = self._rows(ranges)
        if len(ranges) <= 1:
            return df
        min_newer_key = (
            self._rising_key
            and self._rows(ranges[1:]).agg(F.min(self._rising_key)).first()[0]
        )
        if min_newer_key is None:
            return self._combine(df)
        is_unchanged = F.col(self._rising_key) < min_newer_key
        return df.filter(is_unchanged).unionByName(
            self._combine(df.filter(~is_unchanged))
        )

    def _rows(self, ranges: list[_CommitRange]) -> DataFrame:
        return read_paths(
            self._folder.spark,
            self._schema,
            [commit_range.path for commit_range in ranges],
        )


def _list_compacted_ranges(folder: Folder) -> list[_CommitRange]:
    return [
        _CommitRange(*map(int, span.split("-")), f"{folder.path}/commits-{span}")
        for span in folder.names("commits-")
    ]


def _get_active_series(folder: Folder, compacted: list[_CommitRange]) -> Folder:
    return folder / f"series-from-{compacted[-1].last + 1 if compacted else 0}"


def _list_commits(series: Folder) -> list[_CommitRange]:
    commit_ids = sorted(map(int, series.names("commit-")))
    return [
        _CommitRange(commit_id, commit_id, f"{series.path}/commit-{commit_id}")
        for commit_id in commit_ids
    ]


def _get_active_ranges(ranges: list[_CommitRange]) -> list[_CommitRange]:
    """Return the commit ranges not covered by a wider range, oldest first."""
    active: list[_CommitRange] = []
    for commit_range in sorted(ranges, key=lambda r: (r.first, -r.last)):
        if not active or commit_range.first > active[-1].last:
            active.append(commit_range)
    return active


def list_superseded_commits(folder: Folder) -> list[str]:
    """List the series and commit ranges of the ``KeyedTable`` in ``folder`` that compaction has superseded."""
    ranges = _list_compacted_ranges(folder)
    last_compacted_id = max((commit_range.last for commit_range in ranges), default=-1)
    starts = [
        start
        for start in sorted(map(int, folder.names("series-from-")))
        if start <= last_compacted_id
    ]
    covered = sorted(set(ranges) - set(_get_active_ranges(ranges)))
    return [f"{folder.path}/series-from-{start}" for start in starts] + [
        commit_range.path for commit_range in covered
    ]
