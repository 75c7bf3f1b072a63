"""Tests for quality filtering. The low-quality texts are synthetic."""

import random
from collections import Counter

from moodring.llm.quality import apply_cutoffs, calibrate_cutoffs
from moodring.llm.quality_signals import compute_text_signals
from moodring.llm.queries import quality_verdicts
from tests.llm.building import (
    sort_rows,
    collect_dicts,
    make_document,
    documents,
    make_df,
    make_edge_case_documents,
    prose,
    read_rows,
    split_on_whitespace,
    write_tables,
)


def expected_base_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_base_rules_match_python_reference_and_determine_verdicts_without_labels(
    spark, tmp_path, sample_dir
):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a ", "b\n", "a\r\n", "\n", "#\U0001f600 "], k=n))
        for n in range(120)
    ]
    texts += [f"{prose('x', 15)} {prose('y', n)} {prose('x', 15)}" for n in (69, 70)]
    texts += ["a " * 8, "a " * 9, "a " * 40_000]
    rows = [*documents(texts), *make_edge_case_documents(), *read_rows(sample_dir)]
    expected = [(row["doc_id"], *expected_base_counts(row["text"])) for row in rows]
    report_df = quality_verdicts(spark, write_tables(tmp_path, documents=rows))
    assert sort_rows(report_df) == sort_rows(
        [(*row, not row[-1], "") for row in expected]
    )


def test_per_stratum_cutoffs_generalize_to_unlabelled_documents(spark):
    rng = random.Random(6)
    rows, labels, ground_truth = [], [], {}
    # Symbol counts that indicate low quality in prose are normal in code. In "vague", the two classes overlap.
    strata = {
        "prose": (0, 30, 900),
        None: (30, 90, 900),
        "vague": (0, 3, 900),
        "rare": (0, 30, 40),
    }
    for lang, (min_symbols_good, min_symbols_bad, n_docs) in strata.items():
        for i in range(n_docs):
            doc_id, is_good = len(rows), rng.random() < 0.7
            n_symbols = (
                min_symbols_good if is_good else min_symbols_bad
            ) + rng.randrange(10)
            rows.append(
                make_document(doc_id, prose(doc_id, 30) + "#" * n_symbols, lang=lang)
            )
            ground_truth[doc_id] = is_good
            labels.append(
                {"doc_id": doc_id, "quality": int(is_good) if i % 3 else None}
            )
    signals_df = compute_text_signals(make_df(spark, rows))
    cutoffs_df = calibrate_cutoffs(
        signals_df, make_df(spark, labels + labels[:50], "labels")
    ).cache()
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in collect_dicts(
            apply_cutoffs(signals_df, cutoffs_df).select("doc_id", "kept")
        )
    }

    def compute_rejection_rate(lang, is_good):
        unlabelled_ids = [
            i
            for i, row in enumerate(rows)
            if row["lang"] == lang and labels[i]["quality"] is None
        ]
        rejected_flags = [
            not kept_by_id[i] for i in unlabelled_ids if ground_truth[i] == is_good
        ]
        return sum(rejected_flags) / len(rejected_flags)

    assert all(compute_rejection_rate(lang, is_good=True) <= 0.05 for lang in strata)
    assert (
        compute_rejection_rate("prose", is_good=False)
        == compute_rejection_rate(None, is_good=False)
        == 1
    )
    assert 0 < compute_rejection_rate("vague", is_good=False) < 0.6
    assert compute_rejection_rate("rare", is_good=False) == 0
    assert all(row["p_value"] <= 0.05 / 6 for row in collect_dicts(cutoffs_df))


def test_duplicate_texts_do_not_inflate_calibration_sample_size(spark):
    texts = [prose(i % 30, 30) for i in range(900)] + [
        prose(i, 30) + "#" * 40 for i in range(30)
    ]
    labels = [
        {"doc_id": i, "quality": int("#" not in text)} for i, text in enumerate(texts)
    ]
    assert calibrate_cutoffs(
        compute_text_signals(make_df(spark, documents(texts))),
        make_df(spark, labels, "labels"),
    ).isEmpty()


def test_cutoffs_reject_low_quality_sample_documents_with_few_false_positives(
    spark, larger_sample_dir
):
    verdicts = {
        row["doc_id"]: row
        for row in collect_dicts(quality_verdicts(spark, larger_sample_dir))
    }
    labelled = [
        (row["quality"], verdicts[row["doc_id"]])
        for row in read_rows(larger_sample_dir, "labels")
    ]
    rejected_counts = Counter(
        quality
        for quality, row in labelled
        if not row["kept"] and not row["base_failed"]
    )
    assert rejected_counts[0] >= 10 and rejected_counts[1] <= 3
