"""Directory listing and renaming on whichever file system Spark is configured for.

PySpark has no API for these operations. This is the only module that calls Hadoop's through the JVM gateway.
"""

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or any other Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._store = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._store.exists(self._location)

    def create(self) -> None:
        self._store.mkdirs(self._location)

    def names(self, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``, with the prefix stripped."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._store.listStatus(self._location)
        )
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._store.getContentSummary(self._location).getLength()

    def rename_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists() or not self._store.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch directories created by this run."""
        self._store.delete(self._location, True)
