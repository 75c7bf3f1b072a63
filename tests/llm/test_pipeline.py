from collections import Counter

import corpus_pipeline
from moodring.llm.corpus import read_corpus_table
from moodring.workspace import materialize
from tests.llm.building import (
    collect_dicts,
    make_document,
    make_edge_case_documents,
    prose,
    write_tables,
)
from tests.llm.test_sharding import assert_exact_layout
from tests.llm.test_toxicity import make_labelled_corpus


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    original = prose("original", 2_000)
    question = prose("question", 12)
    rows += [
        make_document(1_000, original),
        make_document(1_001, original + " more"),
        make_document(1_002, f"Well, {question}?"),
    ]
    rows += [
        make_document(1_003, prose("scarce", 30), source="books"),
        *make_edge_case_documents(),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[{"item_id": 1, "text": question}],
    )

    docs_df = read_corpus_table(spark, data_dir)
    columns = docs_df.columns
    stage_counts = [Counter(row["doc_id"] for row in rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir), columnar=True)
        stage_counts.append(Counter(row["doc_id"] for row in collect_dicts(docs_df)))

    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = stage_counts
    assert set(raw - non_toxic) == {
        label["doc_id"] for label in labels if label["toxic"]
    }
    assert non_toxic - deduplicated == {
        1_001: 1,
        900_001: 1,
        900_002: 1,
        900_003: 1,
        900_007: 2,
    }
    assert deduplicated - decontaminated == {1_002: 1}
    assert mixed[1_003] == 3 and set(mixed) <= set(decontaminated)
    assert sharded == mixed
    assert_exact_layout(collect_dicts(docs_df), 8)


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    shards_df = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert shards_df.columns[-2:] == ["shard", "slot"] and shards_df.isEmpty()


def test_cli_writes_output_partitioned_by_shard(spark, sample_dir, tmp_path):
    corpus_pipeline.main(["--tables", sample_dir, "--output", f"{tmp_path}/shards"])
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        f"shard={n}" for n in range(8)
    ]
    assert_exact_layout(collect_dicts(spark.read.parquet(f"{tmp_path}/shards")), 8)
