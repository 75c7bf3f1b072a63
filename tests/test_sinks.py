from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from moodring.folders import Folder
from moodring.session import session_settings
from moodring.sinks.keyed_table import KeyedTable
from moodring.sinks.retention import list_superseded_paths
from moodring.sinks.versions import PartitionedTable, VersionedOutput
from moodring.streaming.run import BatchStateStore
from moodring.workspace import (
    materialize,
    new_scratch_path,
    scratch_space,
    ensure_checkpoint_folder,
)
from tests.building import collect_sorted_rows


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path))
    first_version_path = versions.publish(spark.range(1).write.parquet)

    def write_then_fail(path: str) -> None:
        spark.range(2).write.parquet(path)
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        versions.publish(write_then_fail)
    assert versions.current() == first_version_path
    assert [str(path) for path in tmp_path.iterdir()] == [first_version_path]
    assert versions.publish_table(spark.range(3)).count() == 3
    assert list_superseded_paths(spark, str(tmp_path)) == [first_version_path]


def test_replace_overwrites_only_target_partitions(spark, tmp_path):
    schema = "n INT, day DATE"
    table = PartitionedTable(spark, str(tmp_path), schema, "day")
    assert collect_sorted_rows(table.read()) == []
    day1, day2, day3 = (date(2021, 3, day) for day in (1, 2, 3))
    table.replace(spark.createDataFrame([(1, day1), (1, day2), (1, day3)], schema))
    table.replace(spark.createDataFrame([(2, day2)], schema), [day2, day3])
    assert collect_sorted_rows(table.read()) == [(1, day1), (2, day2)]
    assert sorted(list_superseded_paths(spark, str(tmp_path))) == [
        f"{tmp_path}/version=1/day={day}" for day in (day2, day3)
    ]


def test_keyed_table_ignores_replayed_commits_and_merges_only_latest_series(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def get_active_folders() -> set[str]:
        return {
            file.removeprefix(f"file://{tmp_path}/").split("/")[0]
            for file in table.read().inputFiles()
        }

    schema = "key INT, n BIGINT"
    table = KeyedTable(
        spark, str(tmp_path), schema, sum_by_key, commits_per_series=2, rising_key="key"
    )
    assert collect_sorted_rows(table.read()) == []
    for commit_id in [0, 0, 1, 4, 5, 5, 2, 6, 7]:
        table.upsert(
            spark.createDataFrame([(99, 1), (commit_id, 1)], schema), commit_id
        )
    expected = {99: 6, **dict.fromkeys((0, 1, 4, 5, 6, 7), 1)}
    assert dict(collect_sorted_rows(table.read())) == expected
    assert dict(collect_sorted_rows(table.read(before=7)))[99] == 5
    assert get_active_folders() == {"commits-0-1", "commits-4-5", "series-from-6"}

    table.compact()
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert get_active_folders() == {"commits-0-5", "series-from-6"}
    superseded = {
        Path(path).name for path in list_superseded_paths(spark, str(tmp_path))
    }
    assert (
        superseded == {path.name for path in tmp_path.iterdir()} - get_active_folders()
    )


def test_only_old_partitions_of_working_tables_are_superseded(spark, tmp_path):
    for partition_value in (8, 9, 10, 11):
        (tmp_path / f"arrivals/period={partition_value}").mkdir(parents=True)
        (tmp_path / f"matches/series={partition_value}").mkdir(parents=True)
    assert list_superseded_paths(spark, str(tmp_path)) == [
        f"{tmp_path}/arrivals/period=8"
    ]


def test_batch_state_store_handles_retries_and_retains_last_two_batches_it_wrote(
    spark, tmp_path
):
    def write_state(path: str) -> None:
        Path(path).mkdir()

    BatchStateStore(Folder(spark, str(tmp_path))).leave(0, write_state)
    restarted_store = BatchStateStore(Folder(spark, str(tmp_path)))
    for batch_id in (0, 1, 2, 5, 5):
        restarted_store.leave(batch_id, write_state)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "batch-0",
        "batch-2",
        "batch-5",
    ]
    assert (
        restarted_store.before(5).path == f"{tmp_path}/batch-2"
        and restarted_store.before(0) is None
    )


def test_intermediate_tables_use_configured_checkpoint_folder(spark):
    mock_spark = Mock(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
    assert ensure_checkpoint_folder(mock_spark) == "hdfs:///shared"
    assert all(
        ensure_checkpoint_folder(spark) in file
        for file in materialize(spark.range(3), columnar=True).inputFiles()
    )


def test_scratch_space_deletes_only_paths_created_in_its_context(spark):
    existing_folder = Folder(spark, new_scratch_path(spark, "earlier"))
    existing_folder.create()
    with scratch_space(spark):
        scoped_folder = Folder(spark, new_scratch_path(spark, "inside"))
        scoped_folder.create()
    assert existing_folder.exists() and not scoped_folder.exists()


def test_cluster_requires_configured_checkpoint_folder():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(mock_spark)


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.moodring.unset": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.moodring.unset", None) is None
