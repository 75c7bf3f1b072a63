"""Find the files that a retention job can delete. The library itself never deletes output."""

from pyspark.sql import SparkSession

from moodring.folders import Folder
from moodring.sinks.keyed_table import list_superseded_commits
from moodring.sinks.versions import list_superseded_versions

# Internal tables of streaming jobs, their partition prefixes, and the number of recent partitions to retain.
_WORKING_TABLES = {"relay": "series=", "arrivals": "period="}
_RETAINED_PARTS = 3


def list_superseded_paths(spark: SparkSession, output_path: str) -> list[str]:
    """List the superseded versions and commits in a job's output directory and its immediate subdirectories.

    Older partitions of a streaming job's internal tables are included. Wait until the longest-running reader
    has finished before deleting any of these paths.
    """
    root = Folder(spark, output_path)
    folders = [root, *(root / name for name in sorted(root.names("")))]
    paths = [
        path
        for folder in folders
        for path in list_superseded_versions(folder) + list_superseded_commits(folder)
    ]
    for table, prefix in _WORKING_TABLES.items():
        partition_ids = sorted((root / table).names(prefix), key=int)
        paths += [
            f"{root.path}/{table}/{prefix}{partition_id}"
            for partition_id in partition_ids[:-_RETAINED_PARTS]
        ]
    return paths
