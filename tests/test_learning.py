"""Test the ML models against brute-force baselines, synthetic data and held-out labels."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodring.learning.classifiers import PARAM_GRID, validate_model
from moodring.learning.neighbours import SHRINKAGE_USES, find_nearest_words
from moodring.learning.sentence_model import (
    compare_with_word_lists,
    sentence_model_sentiment,
)
from moodring.learning.topics import describe_topics
from moodring.learning.word_vectors import (
    VECTORS_SCHEMA,
    learn_vectors,
    suggest_neighbours,
)
from moodring.learning.word_weights import BIAS_TOKEN, COMMON_SHARE, fit_word_weights
from moodring.operators.graphs import propagate_labels
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.sinks.versions import VersionedOutput
from moodring.sources.tables import read_table, read_tables
from tests.building import SENTENCE_MODEL, make_df, post, collect_sorted_rows
from tests.comparing import fetch_sql_rows

EDGE_CASE_POSTS = [
    post(-1, None),
    post(-2, ""),
    post(-2, ""),
    post(-3, "sunny good", lang=None),
    post(-4, "solo", lang="it"),
]


def load_labelled_words(data_dir: str, condition: str) -> list[tuple]:
    """Return ``(lang, post_id, gold, words)`` rows by creation time, keeping the words that match ``condition``."""
    query = f"""
        SELECT lang, post_id, gold, coalesce(words, [])
        FROM scored_posts JOIN golds USING (post_id)
        LEFT JOIN (SELECT row_id, list(word) AS words FROM word_uses WHERE {condition} GROUP BY ALL) USING (row_id)
        ORDER BY created_at, post_id
    """
    return fetch_sql_rows(query, data_dir)


def count_naive_bayes_correct(train_rows: list[tuple], test_rows: list[tuple]) -> int:
    priors = Counter(gold for _, _, gold, _ in train_rows)
    counts = {
        label: Counter(
            w for _, _, gold, words in train_rows if gold == label for w in words
        )
        for label in priors
    }
    vocabulary = set().union(*counts.values())

    def log_score(label: str, words: list[str]) -> float:
        total = counts[label].total() + len(vocabulary)
        return math.log(priors[label]) + sum(
            math.log((counts[label][w] + 1) / total) for w in words if w in vocabulary
        )

    return sum(
        max(sorted(priors), key=lambda label: log_score(label, words)) == gold
        for _, _, gold, words in test_rows
    )


def test_tuned_model_is_competitive_with_naive_bayes_on_temporal_split(
    spark, larger_sample_dir, tmp_path
):
    examples = load_labelled_words(larger_sample_dir, "true")
    test_ids, baseline_correct = [], 0
    for lang in ("en", "it", "br"):
        lang_examples = [example for example in examples if example[0] == lang]
        split_index = len(lang_examples) - len(lang_examples) // 5
        test_ids += [example[1] for example in lang_examples[split_index:]]
        baseline_correct += count_naive_bayes_correct(
            lang_examples[:split_index], lang_examples[split_index:]
        )

    predictions = collect_sorted_rows(
        validate_model(
            *read_tables(spark, larger_sample_dir, "posts", "post_labels"),
            str(tmp_path),
        )
    )
    accuracy = np.mean([gold == predicted for _, _, gold, predicted in predictions])
    assert [row[0] for row in predictions] == sorted(test_ids)
    assert (
        len(predictions) >= 200
        and accuracy >= baseline_correct / len(predictions) - 0.05
    )
    version_path = VersionedOutput(spark, str(tmp_path)).current()
    assert spark.read.json(f"{version_path}/chosen").first().accuracy == pytest.approx(
        accuracy
    )
    assert spark.read.json(f"{version_path}/compared").count() == len(PARAM_GRID)


def test_held_out_labels_do_not_leak_into_model(spark, awkward_dir, tmp_path):
    posts, labels = read_tables(spark, awkward_dir, "posts", "post_labels")
    predictions = collect_sorted_rows(
        validate_model(posts, labels, str(tmp_path)), "post_id", "predicted"
    )
    is_test_post = F.col("post_id").isin([post_id for post_id, _ in predictions])
    altered_labels = labels.withColumn(
        "label", F.when(is_test_post, "neutral").otherwise(F.col("label"))
    )
    assert (
        predictions
        and collect_sorted_rows(
            validate_model(posts, altered_labels, str(tmp_path)), "post_id", "predicted"
        )
        == predictions
    )


@pytest.mark.parametrize(
    ("tables", "common_share"),
    [
        *(("larger_sample_dir", share) for share in (0.0002, COMMON_SHARE, 0.01)),
        ("awkward_dir", 0.0002),
    ],
)
def test_word_weights_loss_is_within_one_percent_of_optimum(
    spark, request, tables, common_share
):
    data_dir = request.getfixturevalue(tables)
    labels = read_table(spark, data_dir, "post_labels")
    fitted_weights = collect_sorted_rows(
        fit_word_weights(
            *read_posts_and_lexicon(spark, data_dir), labels, common_share=common_share
        )
    )
    examples = [
        example
        for example in load_labelled_words(data_dir, "NOT is_stop")
        if example[2] != "neutral"
    ]
    for lang in ("en", "it", "br"):
        lang_examples = [
            (gold, words) for language, _, gold, words in examples if language == lang
        ]
        doc_freq = {
            word: n
            for word, n in Counter(
                w for _, words in lang_examples for w in set(words)
            ).items()
            if n >= 3
        }
        rows = [row[1:] for row in fitted_weights if row[0] == lang]
        assert {word: n for word, n, _ in rows} == {
            **doc_freq,
            BIAS_TOKEN: len(lang_examples),
        }

        y = np.array([1 if gold == "positive" else -1 for gold, _ in lang_examples])
        signed_x = (
            np.array(
                [
                    [[*words, BIAS_TOKEN].count(word) for word, _, _ in rows]
                    for _, words in lang_examples
                ]
            )
            * y[:, None]
        )
        l2_penalty = np.array(
            [0 if word == BIAS_TOKEN else 0.005 for word, _, _ in rows]
        )
        optimum = np.zeros(len(rows))
        for _ in range(30):
            p_error = 1 / (1 + np.exp(signed_x @ optimum))
            hessian = signed_x.T @ (
                signed_x * (p_error * (1 - p_error))[:, None]
            ) / len(lang_examples) + np.diag(2 * l2_penalty)
            optimum += (
                np.linalg.solve(
                    hessian,
                    signed_x.T @ p_error / len(lang_examples)
                    - 2 * l2_penalty * optimum,
                )
                / 2
            )
        fitted_loss, optimal_loss = (
            np.logaddexp(0, -signed_x @ weights).mean() + l2_penalty @ weights**2
            for weights in (np.array([weight for _, _, weight in rows]), optimum)
        )
        assert optimal_loss * 0.9999 <= fitted_loss <= optimal_loss * 1.01


def test_language_without_common_words_fits_bias_only(spark, lexicon):
    posts = make_df(
        spark,
        "posts",
        [post(1, None), post(2, "one"), post(3, "two"), post(4, "bello", lang="it")],
    )
    gold_labels = ["positive", "positive", "negative", "positive"]
    labels = make_df(
        spark,
        "post_labels",
        [{"post_id": n, "label": gold} for n, gold in enumerate(gold_labels, 1)],
    )
    assert collect_sorted_rows(fit_word_weights(posts, lexicon, labels)) == [
        ("en", BIAS_TOKEN, 3, pytest.approx(math.log(2)))
    ]


@pytest.mark.parametrize("words_per_block", [2, 100])
def test_probing_all_cells_matches_brute_force(spark, words_per_block):
    vectors = np.random.default_rng(0).normal(size=(60, 4))
    rows = [
        ("en", f"w{n}", 1 if n < 5 else None, 9, vector.tolist())
        for n, vector in enumerate(vectors)
    ]
    rows += [
        ("it", "unlisted", None, 9, vectors[0].tolist()),
        ("br", "listed", -1, 9, vectors[0].tolist()),
    ]
    neighbours = find_nearest_words(
        spark.createDataFrame(rows, VECTORS_SCHEMA),
        3,
        words_per_cell=10,
        words_per_block=words_per_block,
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    order = np.argsort(-unit_vectors[:5] @ unit_vectors[5:].T)
    expected = [
        (f"w{n}", rank + 1, f"w{order[n, rank] + 5}")
        for n in range(5)
        for rank in range(3)
    ]
    assert collect_sorted_rows(neighbours, "word", "rank", "neighbour") == expected


@pytest.mark.parametrize("n_cells", [1_000, 4_096])
def test_nearest_words_match_brute_force_with_many_cells(spark, n_cells):
    rng = np.random.default_rng(0)
    n_words = 10 + 5 * n_cells
    vectors = rng.normal(size=(n_words, 32))
    counts = rng.zipf(2, n_words)
    rows = [
        ("en", f"w{n}", 1 if n < 10 else None, int(counts[n]), vectors[n].tolist())
        for n in range(n_words)
    ]
    neighbours = find_nearest_words(
        spark.createDataFrame(rows, VECTORS_SCHEMA), 5, words_per_cell=5
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    order = np.argsort(
        -unit_vectors[:10]
        @ unit_vectors[10:].T
        * np.sqrt(counts / (counts + SHRINKAGE_USES))[10:]
    )
    expected = [
        (f"w{n}", rank + 1, f"w{order[n, rank] + 10}")
        for n in range(10)
        for rank in range(5)
    ]
    assert collect_sorted_rows(neighbours, "word", "rank", "neighbour") == expected


@pytest.mark.parametrize("words_per_cell", [1, 3, 100])
def test_rare_words_can_outrank_common_words_and_ties_break_alphabetically(
    spark, words_per_cell
):
    rows = [("en", "good", 1, 9, [1.0, 0.0]), ("en", "close", None, 900, [1.0, 0.0])]
    rows += [("en", f"far{n}", None, 100, [1.0, 3.0]) for n in range(4)]
    rows += [("en", f"rare{n}", None, 1, [1.0, 0.0]) for n in reversed(range(6))]
    neighbours = find_nearest_words(
        spark.createDataFrame(rows, VECTORS_SCHEMA), 3, words_per_cell
    )
    assert collect_sorted_rows(neighbours, "rank", "neighbour") == [
        (1, "close"),
        (2, "rare0"),
        (3, "rare1"),
    ]


def test_probing_finds_exact_neighbours_for_every_used_lexicon_entry(
    spark, larger_sample_dir
):
    vectors = learn_vectors(*read_posts_and_lexicon(spark, larger_sample_dir))
    exact, probed = (
        set(
            collect_sorted_rows(
                find_nearest_words(vectors, 5, words_per_cell),
                "lang",
                "word",
                "neighbour",
            )
        )
        for words_per_cell in (10**9, 50)
    )
    used_entries = fetch_sql_rows(
        "SELECT DISTINCT lang, word FROM word_uses WHERE weight <> 0", larger_sample_dir
    )
    assert Counter(row[:2] for row in probed) == dict.fromkeys(used_entries, 5)
    assert probed == exact


def test_word_vectors_find_words_with_similar_contexts(spark, lexicon):
    rng = random.Random(0)
    word_groups = {
        "good": ["good", "sunny", "sweet", "warm"],
        "bad": ["bad", "rainy", "sour", "cold"],
    }
    posts = [
        post(n, " ".join(rng.choices(rng.choice([*word_groups.values()]), k=6)))
        for n in range(600)
    ]
    neighbours = suggest_neighbours(
        make_df(spark, "posts", posts + EDGE_CASE_POSTS), lexicon, per_entry=3
    )
    expected = sorted(
        (word, neighbour)
        for word, words in word_groups.items()
        for neighbour in words[1:]
    )
    assert collect_sorted_rows(neighbours, "word", "neighbour") == expected


def test_held_out_lexicon_entries_are_neighbours_of_same_polarity_entries(
    spark, larger_sample_dir
):
    posts, lexicon = read_posts_and_lexicon(spark, larger_sample_dir)
    reduced_lexicon = Lexicon(
        lexicon.entries.filter("kind = 'stop' OR crc32(word) % 3 > 0")
    )
    true_weights = lexicon.weights().withColumnRenamed("word", "neighbour")
    recovered = suggest_neighbours(posts, reduced_lexicon).join(
        true_weights, ["lang", "neighbour"]
    )
    n_uses, same_polarity = np.array(
        collect_sorted_rows(
            recovered.selectExpr("n_uses", "(kind = 'pos') = (weight > 0)")
        )
    ).T
    assert np.sum(n_uses >= 5) >= 100 and same_polarity[n_uses >= 5].mean() >= 0.8
    assert same_polarity[n_uses < 5].mean() >= 0.6


def test_recovers_synthetic_topics_and_their_sentiment(spark, lexicon):
    rng = random.Random(0)
    topic_words = [[first + second for second in "vwxyz"] for first in "abcdefghijkl"]
    posts = []
    for post_id in range(1200):
        words = [
            *rng.sample(topic_words[post_id % 12], 3),
            "covid",
            rng.choice(["today", "here", "now"]),
        ]
        sentiment_text = "good #a" if post_id % 2 else "bad"
        posts.append(
            post(post_id, " ".join([*rng.sample(words, len(words)), sentiment_text]))
        )
    topics = describe_topics(
        make_df(spark, "posts", posts + EDGE_CASE_POSTS), lexicon
    ).collect()
    named_topics = [row for row in topics if row.topic]
    actual = sorted(
        (sorted(row.leading_words), row.n_posts, row.n_untagged, row.mean_score)
        for row in named_topics
    )
    assert actual == [
        (words, 100, *((0, 1) if n % 2 else (100, -1)))
        for n, words in enumerate(topic_words)
    ]
    assert sorted((row.lang, row.n_posts) for row in topics if row.topic is None) == [
        ("en", 2),
        ("it", 1),
    ]


def test_most_sample_posts_are_assigned_a_topic(spark, larger_sample_dir):
    topics = describe_topics(*read_posts_and_lexicon(spark, larger_sample_dir))
    coverage = topics.groupBy("lang").agg(
        F.sum(F.when(F.col("topic").isNotNull(), F.col("n_posts"))) / F.sum("n_posts")
    )
    assert [share > 0.75 for _, share in collect_sorted_rows(coverage)] == [True] * 3


def test_label_propagation_converges(spark):
    """On a path graph with increasing edge weights, the label at the heaviest end moves one hop per iteration."""
    edges = spark.createDataFrame(
        [(n, n + 1, 2**n) for n in range(9)], "a INT, b INT, weight BIGINT"
    )
    communities = dict(
        collect_sorted_rows(propagate_labels(edges), "node", "community")
    )
    for node in range(1, 9):
        votes = Counter({communities[node]: 2**node})
        votes.update({communities[node - 1]: 2 ** (node - 1)})
        votes.update({communities[node + 1]: 2**node})
        assert communities[node] == max(
            votes, key=lambda community: (votes[community], community)
        )


def test_sentence_model_applies_word_roles(spark, lexicon):
    # Maps text to (sentence count, negated valence count, model score).
    cases = {
        "Not the unknown GOOD": (1, 1, -100),
        "not not bad": (1, 0, -30),
        "not bad, good; not good. good": (2, 2, 30 + 100 - 100 + 100),
        "very, good very the good very\ngood": (2, 0, 200 + 100 + 100),
        "not good but bad but very good!bad": (2, 1, -100 - 60 + 400 - 30),
        "can't like café": (1, 1, -1 - 11 + 14),
        "?! 42, ...": (0, 0, 0),
        None: (0, 0, 0),
    }
    posts = make_df(spark, "posts", [post(n, text) for n, text in enumerate(cases)])
    comparison = compare_with_word_lists(
        posts, lexicon, make_df(spark, "sentence_model", SENTENCE_MODEL)
    )
    assert [row[2:5] for row in collect_sorted_rows(comparison)] == list(cases.values())


def test_sample_sentence_model_detects_negation(spark, larger_sample_dir):
    assert (
        sentence_model_sentiment(spark, larger_sample_dir)
        .filter("n_negated > 0")
        .count()
        > 100
    )
