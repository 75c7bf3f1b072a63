import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodring.llm.queries import shard_layout
from moodring.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.building import (
    sort_rows,
    collect_dicts,
    make_document,
    documents,
    make_df,
    make_edge_case_documents,
    prose,
    write_tables,
)


def assert_exact_layout(rows: list[dict], n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def make_numbered_documents(spark, n_rows: int):
    return spark.range(n_rows).select(
        F.col("id").alias("doc_id"), F.lit("the same text").alias("text")
    )


@pytest.mark.parametrize(
    "n_rows, n_shards", [(1, 1), (3, 8), (40, 1), (1_003, 7), (20_001, 3)]
)
def test_shards_are_balanced_with_contiguous_slots(spark, n_rows, n_shards):
    rows = collect_dicts(
        shuffle_into_shards(make_numbered_documents(spark, n_rows), n_shards)
    )
    assert sorted(row["doc_id"] for row in rows) == list(range(n_rows))
    assert_exact_layout(rows, n_shards)


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    def get_positions(docs, seed):
        sharded = shuffle_into_shards(docs, 8, seed).toArrow().sort_by("doc_id")
        return sharded["shard"].to_numpy() * 1_000 + sharded["slot"].to_numpy()

    docs = make_numbered_documents(spark, 8_000)
    first = get_positions(docs, 1)
    second = get_positions(docs, 2)
    assert (get_positions(docs.repartition(3), 1) == first).all()
    for other in (np.arange(8_000), second, np.roll(first, 1)):
        bin_counts = np.histogram2d(first, other, bins=16)[0]
        # Two-sided chi-square test with 225 degrees of freedom: an overly even distribution is also non-random.
        assert (
            160
            < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum()
            < 300
        )


def test_preserves_edge_case_rows_and_assigns_duplicates_distinct_positions(spark):
    rows = [*make_edge_case_documents(), *[make_document(1, "copy")] * 60]
    docs = make_df(spark, rows)
    sharded = shuffle_into_shards(docs.withColumn("slot", F.lit("replaced")), 4)
    assert sharded.columns == [*docs.columns, "slot", "shard"]
    assert sort_rows(sharded.drop("shard", "slot")) == sort_rows(rows)
    assert_exact_layout(collect_dicts(sharded), 4)


def test_skewed_ids_are_distributed_evenly_and_deterministically(spark):
    docs = make_numbered_documents(spark, 6_000).withColumn(
        "doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id"))
    )
    rows = collect_dicts(shuffle_into_shards(docs, 4))
    assert_exact_layout(rows, 4)
    assert all(
        430 < n < 570
        for n in Counter(row["shard"] for row in rows if row["doc_id"] is None).values()
    )
    assert sort_rows(shuffle_into_shards(docs.repartition(3), 4)) == sort_rows(rows)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(
            make_df(spark, documents([prose(i, 5) for i in range(200)])), 3
        ),
        f"{tmp_path}/out",
    )
    assert_exact_layout(pq.read_table(tmp_path / "out").to_pylist(), 3)
    for file in tmp_path.glob("out/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_layout_report_includes_sizes_and_checksums(spark, tmp_path):
    rows = make_edge_case_documents()
    report = shard_layout(spark, write_tables(tmp_path, documents=rows)).drop(
        "shard", "slot"
    )
    encoded = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    assert sort_rows(report) == sort_rows(
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
            for doc_id, text in encoded
        ]
    )
