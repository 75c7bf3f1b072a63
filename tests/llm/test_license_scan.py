import random

from moodring.llm.license_scan import find_licenses
from moodring.llm.license_templates import NOTICES, default_templates
from moodring.llm.queries import license_labels
from tests.llm.building import (
    sort_rows,
    collect_dicts,
    make_document,
    documents,
    make_df,
    make_edge_case_documents,
    plain,
    prose,
    read_rows,
    write_tables,
)

LICENSE_NAMES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def expected_license_mentions(text: str | None) -> tuple:
    words = plain(text)
    mentions = [
        (i, LICENSE_NAMES[name])
        for i in range(len(words))
        for name in LICENSE_NAMES
        if tuple(words[i : i + len(name)]) == name
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def word_edit_distance(source: list[str], target: list[str]) -> int:
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_word in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_word != target_word),
                )
            )
    return row[-1]


def test_finds_all_license_name_mentions(spark, tmp_path, sample_dir):
    rng = random.Random(9)
    fragments = [
        "MIT ",
        "license ",
        "Apache-",
        "general\n",
        "public_",
        "License.",
        "é",
        "general public ",
    ]
    texts = ["".join(rng.choices(fragments, k=20)) for _ in range(150)] + [
        "mit license " * 5_000
    ]
    duplicate_id_rows = [
        make_document(None, "mit license"),
        make_document(0, "a mit license"),
        *[make_document(7, "Apache License")] * 2,
    ]
    rows = [
        *documents(texts),
        *duplicate_id_rows,
        *make_edge_case_documents(),
        *read_rows(sample_dir),
    ]
    report = collect_dicts(
        license_labels(spark, write_tables(tmp_path, documents=rows))
    )
    expected = [
        (row["doc_id"], *expected_license_mentions(row["text"])) for row in rows
    ]
    assert sort_rows([list(row.values())[:6] for row in report]) == sort_rows(expected)
    for row in report:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert row["score"] == (1.0 if row["labels"] else 0.0)


def test_fuzzy_matches_modified_notices_and_scores_similarity(spark):
    rng = random.Random(10)
    notice, texts = plain(NOTICES["mit"]), []
    for i in range(60):
        words = list(notice)
        for _ in range(i % 10):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [[], ["other"], [words[position], "added"]]
            )
        texts.append(
            f"{prose(i, i % 4 * 10)} {' '.join(words)} {prose(-i, i % 3 * 10)}"
        )
    non_matches = [
        " ".join(notice[:40]),
        " ".join(notice[32:] + notice[:32]),
        " ".join(reversed(notice)),
    ]
    matches = collect_dicts(
        find_licenses(
            make_df(spark, documents(texts + non_matches)), default_templates(spark)
        )
    )

    assert sorted(row["doc_key"]["doc_id"] for row in matches) == list(
        range(len(texts))
    )
    for row in matches:
        passage = plain(texts[row["doc_key"]["doc_id"]])[row["start"] : row["end"]]
        assert row["label"] == "mit"
        assert (
            row["similarity"]
            == 1 - word_edit_distance(passage, notice) / len(notice)
            >= 0.8
        )


def test_finds_both_occurrences_of_repeated_notice(spark):
    docs_df = make_df(spark, documents([f"{text} {text}" for text in NOTICES.values()]))
    matches_df = find_licenses(docs_df, default_templates(spark))
    notices_df = matches_df.filter("template LIKE '% notice'").select(
        "doc_key.doc_id", "label", "start", "end", "similarity"
    )
    lengths = [(label, len(plain(text))) for label, text in NOTICES.items()]
    expected = [
        (i, label, start, start + n, 1.0)
        for i, (label, n) in enumerate(lengths)
        for start in (0, n)
    ]
    assert sort_rows(notices_df) == sort_rows(expected)
