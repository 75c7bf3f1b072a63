import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodring.llm.mixing import plan_mix, compute_doc_sizes
from moodring.llm.queries import source_mix
from tests.llm.building import (
    sort_rows,
    collect_dicts,
    make_document,
    make_df,
    make_edge_case_documents,
    prose,
    split_on_whitespace,
    write_tables,
)


def expected_rebalanced_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, uncapped_weights = {}, dict(weights)
    while uncapped_weights:
        scale = (budget - sum(targets.values())) / sum(uncapped_weights.values())
        over_cap = [
            source
            for source in uncapped_weights
            if scale * uncapped_weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        targets[over_cap[0]] = max_epochs * sizes[over_cap[0]]
        del uncapped_weights[over_cap[0]]
    return targets


def make_weights_df(spark, weights: dict):
    return spark.createDataFrame(list(weights.items()), "source STRING, weight DOUBLE")


def test_source_targets_are_capped_rebalanced_and_met(spark, tmp_path):
    rng = random.Random(1)
    counts = {"Z": 2, "a": 40, "b": 90, "é": 400, "￿": 130, "\U0001f600": 70, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        make_document(i, prose(i, rng.randint(0, 60)), source=source)
        for i, source in enumerate(sources)
    ]
    rows += [*make_edge_case_documents(), make_document(5000, "", source="wordless")]
    result = collect_dicts(source_mix(spark, write_tables(tmp_path, documents=rows)))

    assert sort_rows([(r["doc_id"], r["size"]) for r in result]) == sort_rows(
        [(r["doc_id"], len(split_on_whitespace(r["text"]))) for r in rows]
    )
    rows_by_source = defaultdict(list)
    for row in result:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_rebalanced_targets(
        sizes,
        {s: i % 3 + 1 for i, s in enumerate(sorted_sources)},
        sum(sizes.values()),
        3,
    )
    assert (
        2 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )
    for source, source_rows in rows_by_source.items():
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2
        )
        copies = {row["copies"] for row in source_rows}
        assert max(copies) <= min(3, min(copies) + 1)


def test_skewed_source_is_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    source_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 7).cast("string")
    )
    sizes_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"), source_col.alias("source"), F.lit(10).alias("size")
    )
    weights_df = make_weights_df(spark, {"hot": 1.3, **{str(i): 1.0 for i in range(7)}})

    def run_mix(df, seed):
        return (
            plan_mix(df, weights_df, seed=seed)
            .with_copies(df)
            .toArrow()
            .sort_by("doc_id")
        )

    baseline = run_mix(sizes_df, 1)
    totals = (
        baseline.group_by(["source", "target"])
        .aggregate([("copies", "sum")])
        .to_pylist()
    )
    assert all(abs(10 * row["copies_sum"] - row["target"]) <= 5 for row in totals)
    assert run_mix(sizes_df.repartition(5), 1)["copies"] == baseline["copies"]
    assert run_mix(sizes_df, 2)["copies"] != baseline["copies"]


def test_apply_upsamples_full_rows_and_caps_infeasible_budget_at_max_epochs(spark):
    rows = [
        make_document(i, prose(i, 5), source=source)
        for i, source in enumerate(["a", "a", None, "zero", "unlisted"])
    ]
    docs_df = make_df(spark, rows)
    weights_df = make_weights_df(
        spark, {"a": 1.0, None: 5.0, "zero": 0.0, "absent": 9.0}
    )
    mixed_df = plan_mix(
        compute_doc_sizes(docs_df), weights_df, budget_share=10, max_epochs=2
    ).apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(sort_rows(mixed_df)) == dict.fromkeys(sort_rows(rows[:3]), 2)
