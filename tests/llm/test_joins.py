import pytest
from pyspark.sql import functions as F

from moodring.limits import BROADCAST_BYTES
from moodring.llm.corpus import doc_key, drop_rejected
from moodring.llm.joins import materialize_and_join, join_texts, split_by_bloom_filter
from moodring.session import session_settings
from moodring.workspace import snapshot
from tests.llm.building import (
    sort_rows,
    documents,
    make_df,
    make_edge_case_documents,
    prose,
)


@pytest.mark.parametrize("max_bytes, false_share", [(10_000, 0.18), (100_000, 0.003)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, false_share
):
    n_keys, n_unmatched = 10_000, 100_000
    candidates_df, excluded_df = split_by_bloom_filter(
        spark.range(n_keys + n_unmatched), spark.range(n_keys), "id", max_bytes
    )
    n_excluded, min_excluded_id = excluded_df.agg(F.count("*"), F.min("id")).first()
    assert min_excluded_id >= n_keys
    assert n_excluded > (1 - false_share) * n_unmatched
    assert candidates_df.count() + n_excluded == n_keys + n_unmatched


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bloom_filter_join_matches_regular_join(spark, how):
    keys = [None, *range(300), *[3] * 150]
    texts_df = spark.createDataFrame(
        [(key, f"text {key}") for key in keys], "key LONG, text STRING"
    )
    lookup = snapshot(
        spark.range(0, 400, 3).select(
            F.col("id").alias("key"), F.array("id").alias("found")
        )
    )
    with session_settings(spark, {BROADCAST_BYTES.key: "128"}):
        assert sort_rows(join_texts(texts_df, lookup, "key", how)) == sort_rows(
            texts_df.join(lookup.rows, "key", how)
        )


def test_bloom_filter_preserves_edge_case_rows(spark):
    rejected = documents([prose(i, 5) for i in range(40)])
    with session_settings(spark, {BROADCAST_BYTES.key: "32"}):
        result_df = drop_rejected(
            make_df(spark, rejected + make_edge_case_documents()),
            make_df(spark, rejected).select(doc_key()),
        )
    assert sort_rows(result_df) == sort_rows(make_edge_case_documents())


def test_skew_join_evaluates_input_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def compute_skewed_key(row_id):
        call_count.add(1)
        return row_id if row_id % 3 else 0

    df = spark.range(300).select(compute_skewed_key("id").alias("key"))
    lookup = snapshot(spark.range(300).toDF("key"))
    with session_settings(spark, {BROADCAST_BYTES.key: "0"}):
        assert materialize_and_join(df, lookup, "key").count() == 300
    assert call_count.value == 300
