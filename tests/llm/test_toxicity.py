"""The insults in these tests are made-up words."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodring.llm.block_max import BlockMaxIndex
from moodring.llm.queries import toxicity_scores
from moodring.llm.toxicity import drop_toxic, sample_labelled_examples, score_toxicity
from tests.llm.building import (
    sort_rows,
    collect_dicts,
    make_document,
    make_df,
    make_edge_case_documents,
    prose,
    read_rows,
    write_tables,
)

INSULTS = ["blorg", "snarf", "grümp", "zonk", "plif"]


def make_labelled_corpus() -> tuple[list[dict], list[dict]]:
    rng = random.Random(11)
    labels = [{"doc_id": i, "toxic": int(i % 5 == 0)} for i in range(300)]
    suffixes = [
        " ".join(rng.choices(INSULTS, k=3 * label["toxic"])) for label in labels
    ]
    return [
        make_document(i, f"{prose(i, 20 + i % 50)} {suffix}")
        for i, suffix in enumerate(suffixes)
    ], labels


@given(
    st.integers(0, 10**6), st.integers(0, 300), st.integers(1, 20), st.integers(1, 9)
)
def test_block_max_search_matches_brute_force(seed, n_vectors, k, block_size):
    rng = np.random.default_rng(seed)
    # Small integer weights make sums exact and ties frequent.
    query, *vectors = rng.integers(1, 4, (n_vectors + 1, 12)) * (
        rng.random((n_vectors + 1, 12)) < 0.3
    )

    def to_sparse(vector):
        return tuple(np.flatnonzero(vector)), tuple(vector[vector > 0])

    rows, scores = BlockMaxIndex(list(map(to_sparse, vectors)), block_size).nearest(
        to_sparse(query), k
    )
    ranked = sorted(
        (-(vector @ query), row) for row, vector in enumerate(vectors) if vector @ query
    )
    assert list(zip(-scores, rows)) == ranked[:k]


def test_held_out_scores_are_accurate_and_calibrated(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(larger_sample_dir, "labels")
    }
    rows = collect_dicts(toxicity_scores(spark, larger_sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    y_true, scores = np.array(
        [(labels[row["doc_id"]], row["score"]) for row in held_out]
    ).T
    assert np.mean((scores >= 0.3) == y_true) > 0.92
    assert np.mean((scores - y_true) ** 2) < 0.5 * y_true.var()
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.04)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    rows, labels = make_labelled_corpus()
    flipped = [
        row
        | {"toxic": row["toxic"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)}
        for row in labels
    ]
    original_scores, flipped_scores = (
        sort_rows(
            toxicity_scores(
                spark,
                write_tables(
                    tmp_path_factory.mktemp("tables"), documents=rows, labels=label_rows
                ),
            )
        )
        for label_rows in (labels, flipped)
    )
    assert original_scores == flipped_scores


def test_evidence_lists_nearest_neighbours_and_scoring_uses_full_text(spark):
    rows, labels = make_labelled_corpus()
    edge_case_labels = [
        {"doc_id": None, "toxic": 1},
        {"doc_id": 1, "toxic": None},
        {"doc_id": 900_001, "toxic": 0},
    ] * 2
    examples = sample_labelled_examples(
        make_df(spark, rows + make_edge_case_documents()),
        make_df(spark, labels + edge_case_labels, "labels"),
    )
    toxic_rows = [
        make_document(1, rows[10]["text"].upper()),
        make_document(900_008, f"{prose(1, 9_000)} {' '.join(INSULTS * 3)}"),
    ]

    [prediction] = collect_dicts(
        score_toxicity(make_df(spark, toxic_rows[:1]), examples)
    )
    assert prediction["evidence"][0] == {
        "doc_id": 10,
        "similarity": pytest.approx(1),
        "toxic_share": 1,
    }
    assert sort_rows(
        drop_toxic(make_df(spark, toxic_rows + make_edge_case_documents()), examples)
    ) == sort_rows(make_edge_case_documents())


def test_significant_term_vocabulary_is_not_truncated(spark):
    # Synthetic insults: 5,000 terms that occur in 20 examples each, plus a few less significant terms that occur in 10.
    common_insults = " ".join(f"blorg{n}" for n in range(5_000))
    rare_insults = " ".join(INSULTS)
    toxic_texts = [
        f"{insults} {n}"
        for n, insults in enumerate([common_insults] * 20 + [rare_insults] * 10)
    ]
    rows = [
        make_document(i, text)
        for i, text in enumerate(toxic_texts + [prose(n, 20) for n in range(100)])
    ]
    labels = [
        {"doc_id": i, "toxic": int(i < len(toxic_texts))} for i in range(len(rows))
    ]
    examples = sample_labelled_examples(
        make_df(spark, rows), make_df(spark, labels, "labels")
    )
    clean_rows = [make_document(1_000, prose(1_000, 20)), make_document(1_001, "")]
    assert sort_rows(
        drop_toxic(
            make_df(spark, [*clean_rows, make_document(1_002, rare_insults)]), examples
        )
    ) == sort_rows(clean_rows)


def test_sample_size_is_capped_and_scores_are_zero_without_toxic_examples(spark):
    rows, labels = make_labelled_corpus()
    docs = make_df(spark, rows)
    examples = sample_labelled_examples(
        docs, make_df(spark, [row for row in labels if not row["toxic"]], "labels"), 50
    )
    assert examples.count() == 50
    assert {row.score for row in score_toxicity(docs, examples).collect()} == {0.0}
