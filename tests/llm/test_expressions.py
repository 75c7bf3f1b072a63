"""Test the array, tokenization and probability expressions against pure Python reference implementations."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodring.llm.arrays import merged_spans, prefix_sums
from moodring.llm.distributions import (
    binomial_cdf,
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from moodring.llm.words import ngram_hashes, plain_words, whitespace_tokens
from tests.llm.building import plain, split_on_whitespace


def long(value: int):
    return F.lit(value).cast("long")


def test_prefix_sums_match_python_reference(spark):
    arrays = [list(range(1, n + 1)) for n in range(20)]
    actual = (
        spark.createDataFrame([(x,) for x in arrays], "x ARRAY<INT>")
        .select(prefix_sums(F.col("x")))
        .collect()
    )
    assert [row[0] for row in actual] == [list(itertools.accumulate(x)) for x in arrays]


def test_merges_nested_overlapping_and_adjacent_spans(spark):
    spans = [
        ([(20, 21), (0, 9), (2, 3), (9, 11), (12, 15), (13, 17), (20, 21)],),
        ([],),
    ]
    df = spark.createDataFrame(spans, "x ARRAY<STRUCT<start: INT, end: INT>>").select(
        merged_spans(F.col("x"))
    )
    assert [list(map(tuple, row[0])) for row in df.collect()] == [
        [(0, 11), (12, 17), (20, 21)],
        [],
    ]


def test_tokenizers_split_on_expected_delimiters(spark):
    texts = [None, "", "Ab".join(map(chr, range(300))) + "\U0001f600 K"]
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    assert [
        tuple(row)
        for row in df.select(whitespace_tokens("text"), plain_words("text")).collect()
    ] == [(split_on_whitespace(text), plain(text)) for text in texts]


@pytest.mark.parametrize("length", [1, 2, 3, 5, 8, 40])
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(spark, length):
    words = list("abcabcabcabcabdabcabcabcba")
    hashes = spark.range(1).select(ngram_hashes(F.lit(words), length)).first()[0]
    ngrams = [words[i : i + length] for i in range(len(words) - length + 1)]
    assert [hashes.index(value) for value in hashes] == [
        ngrams.index(ngram) for ngram in ngrams
    ]


def test_hypergeometric_samples_match_exact_distribution(spark):
    n = 20_000
    samples_df = spark.range(n).select(
        sample_hypergeometric(long(7), long(5), long(8), F.col("id"))
    )
    counts = Counter(row[0] for row in samples_df.collect())
    expected = {
        k: n * math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8)
        for k in range(3, 8)
    }
    assert set(counts) == set(expected)
    assert sum((counts[k] - expected[k]) ** 2 / expected[k] for k in expected) < 18.5


def test_hypergeometric_sampling_handles_large_populations(spark):
    billion = 10**9
    samples_df = spark.range(4).select(
        sample_hypergeometric(
            long(10 * billion), long(30 * billion), long(billion), F.col("id")
        )
    )
    deviations = [abs(row[0] - billion / 4) for row in samples_df.collect()]
    assert 100 < max(deviations) < 70_000


def test_multivariate_hypergeometric_samples_match_exact_distribution(spark):
    sizes, n = [2, 0, 3, 1], 10_000
    bounds = F.lit([0, *itertools.accumulate(sizes)]).cast("ARRAY<BIGINT>")
    samples = (
        spark.range(n)
        .select(sample_multivariate_hypergeometric(bounds, 2, long(3), F.col("id")))
        .collect()
    )
    counts = Counter(
        tuple(b - a for a, b in itertools.pairwise(row[0])) for row in samples
    )
    outcomes = [
        outcome
        for outcome in itertools.product(*(range(size + 1) for size in sizes))
        if sum(outcome) == 3
    ]
    expected = {
        outcome: n * math.prod(map(math.comb, sizes, outcome)) / math.comb(6, 3)
        for outcome in outcomes
    }
    assert set(counts) == set(expected)
    assert sum((counts[k] - expected[k]) ** 2 / expected[k] for k in expected) < 20.5


def test_binomial_cdf_matches_python_reference(spark):
    cases = [
        (0, 0),
        (0, 1),
        (1, 1),
        (0, 90),
        (3, 200),
        (200, 200),
        (0, 50_000),
        (2_400, 50_000),
        (9_000, 50_000),
    ]
    df = spark.createDataFrame(cases, "k BIGINT, n BIGINT").select(
        binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )

    def binomial_pmf(k: int, n: int) -> float:
        log_comb = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        return math.exp(log_comb + k * math.log(0.05) + (n - k) * math.log(0.95))

    expected = [sum(binomial_pmf(i, n) for i in range(k + 1)) for k, n in cases]
    assert [row[0] for row in df.collect()] == pytest.approx(
        expected, rel=1e-8, abs=1e-18
    )
