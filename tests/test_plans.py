"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from moodring.catalog import named_queries
from moodring.operators.rankings import rank_top_pairs
from moodring.operators.windows import SLIDING_MINUTE, pair_counts_from_buckets


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        named_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_scans_three_columns_once_and_scores_once(plan_of):
    plan = plan_of("sentiment_report")
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<received_at:timestamp_ntz,lang:string,text:string>"
    ]
    assert "In(lang, [en,it,pt])" in plan
    assert plan.count("aggregate(split(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["score_posts", "meaningful_words", "main_hashtag"])
def test_per_post_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "sentiment_rollup",
        "trending_hashtags",
        "large_lexicon_scores",
        "track_term_matches",
    ],
)
def test_text_column_is_not_shuffled(plan_of, name):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(name))
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
    assert "min_by(text#" not in plan_of(name)


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("trending_hashtags"))


def test_ranking_and_total_share_one_scan_of_time_buckets(spark, tmp_path, capsys):
    schema = "lang STRING, score INT, hashtag STRING, tick LONG, n_posts LONG"
    spark.createDataFrame(
        [("en", 1, "#a", 0, 2), ("en", 1, "#b", 3, 1)], schema
    ).write.parquet(f"{tmp_path}/ticks")
    buckets = spark.read.parquet(f"{tmp_path}/ticks")
    rankings = rank_top_pairs(
        pair_counts_from_buckets(buckets, SLIDING_MINUTE, range(20))
    )
    assert len(rankings.collect()) == 24
    rankings.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1
