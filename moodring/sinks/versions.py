"""Replace an output, or some of its partitions, by publishing the next ``version=<n>`` directory.

Each version is written to a hidden staging directory and renamed on completion, so a failed run leaves
the previous version current and readers never see partial results. Older versions remain until the
operator's retention job deletes them.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moodring.folders import Folder

WriteFn = Callable[[str], None]

# Columns that support partition-level overwrites.
PARTITION_COLUMNS = ("day", "bucket")


def write_once(parent: Folder, name: str, write_fn: WriteFn) -> str:
    """Create ``parent/name`` with ``write_fn(path)`` unless it exists, and return its path."""
    target = parent / name
    if not target.exists():
        staging = parent / f"_writing-{uuid.uuid4().hex}"
        try:
            write_fn(staging.path)
        except Exception:
            staging.remove()
            raise
        staging.rename_to(target)
    return target.path


def read_paths(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    """Read Parquet from ``paths`` with ``schema``, or return an empty DataFrame if there are no paths."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


class VersionedOutput:
    """An output that each run fully replaces, or appends to under a different ``label``."""

    def __init__(self, spark: SparkSession, path: str, label: str = "version"):
        self._folder = Folder(spark, path)
        self._prefix = f"{label}="

    def publish(self, write_fn: WriteFn) -> str:
        """Write the next version with ``write_fn(path)`` and return its path."""
        return write_once(self._folder, f"{self._prefix}{self.next_number()}", write_fn)

    def next_number(self) -> int:
        return max(self._numbers(), default=0) + 1

    def publish_table(self, df: DataFrame) -> DataFrame:
        """Write the next version as Parquet and read it back."""
        return self._folder.spark.read.schema(df.schema).parquet(
            self.publish(df.write.parquet)
        )

    def folders(self) -> list[Folder]:
        """List the versions, oldest first."""
        return [
            self._folder / f"{self._prefix}{version}" for version in self._numbers()
        ]

    def current(self) -> str:
        """Return the path of the latest version."""
        folders = self.folders()
        if not folders:
            raise FileNotFoundError(
                f"nothing has been published in {self._folder.path}"
            )
        return folders[-1].path

    def _numbers(self) -> list[int]:
        return sorted(int(version) for version in self._folder.names(self._prefix))


class PartitionedTable:
    """A Parquet table partitioned by one of ``PARTITION_COLUMNS``; each run overwrites only its own partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_col: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._column = partition_col
        self.versions = VersionedOutput(spark, path)

    def replace(
        self,
        rows: DataFrame,
        partition_values: Iterable = (),
        subpartition_cols: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``partition_values``.

        ``subpartition_cols`` lists additional partition columns.
        """

        def write_partitions(path: str) -> None:
            rows.write.partitionBy(self._column, *subpartition_cols).parquet(path)
            for value in partition_values:
                Folder(self._spark, f"{path}/{self._column}={value}").create()

        self.versions.publish(write_partitions)

    def read(self) -> DataFrame:
        """Read each partition from the latest version that contains it."""
        paths = list(dict(_list_partition_paths(self.versions.folders())).values())
        if not paths:
            return read_paths(self._spark, self._schema, [])
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*paths)
            .drop("version")
        )


def _list_partition_paths(versions: list[Folder]) -> list[tuple[str, str]]:
    entries = [
        (name, f"{version.path}/{name}")
        for version in versions
        for name in version.names("")
    ]
    return [
        (name, path)
        for name, path in entries
        if name.partition("=")[0] in PARTITION_COLUMNS
    ]


def list_superseded_versions(folder: Folder) -> list[str]:
    """List the versions in ``folder``, or the partitions of a ``PartitionedTable``, that newer ones have replaced."""
    versions = VersionedOutput(folder.spark, folder.path).folders()
    partition_paths = _list_partition_paths(versions)
    if not partition_paths:
        return [version.path for version in versions[:-1]]
    current_paths = dict(partition_paths)
    return [path for name, path in partition_paths if path != current_paths[name]]
