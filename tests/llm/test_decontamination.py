import hashlib
import random
from collections import defaultdict

import pytest

from moodring.llm.decontamination import drop_contaminated
from moodring.llm.positional_index import PositionalIndex
from moodring.llm.queries import benchmark_overlap
from tests.llm.building import (
    sort_rows,
    make_document,
    documents,
    make_df,
    make_edge_case_documents,
    plain,
    prose,
    read_rows,
    write_tables,
)


def expected_overlaps(rows: list[dict], items: list[dict]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item in items:
        words = plain(item["text"])
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item["item_id"])
    ngram_lengths = set(map(len, ngram_index))
    result = []
    for row in rows:
        words = plain(row["text"])
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        result.append(
            (
                row["doc_id"],
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    return result


def test_benchmark_overlap_matches_python_reference(spark, tmp_path, sample_dir):
    long_item = prose("item", 14)
    texts = {
        902: long_item,
        1000: long_item,
        903: "Short, item!",
        904: "ÉTÉ",
        905: "",
        906: None,
        907: "la " * 11,
    }
    texts |= {
        None: prose("no id", 12),
        908: prose("repeated row", 11),
        909: prose("two texts", 10),
    }
    items = [{"item_id": item_id, "text": text} for item_id, text in texts.items()] * 2
    items += read_rows(sample_dir, "benchmark")
    overlap_texts = [
        long_item.upper().replace(" ", "-\n"),
        prose("item", 9),
        f"a {prose('item', 10)} b SHORT item",
    ]
    rows = [
        *documents([*overlap_texts, "été", "ÉtÉ", "la " * 3_000, "item short"]),
        *make_edge_case_documents(),
        *read_rows(sample_dir),
    ]
    report_df = benchmark_overlap(
        spark, write_tables(tmp_path, documents=rows, benchmark=items)
    )
    assert sort_rows(report_df.drop("n_near_items")) == sort_rows(
        expected_overlaps(rows, items)
    )


@pytest.mark.parametrize("slop, n_lists", [(0, 1), (2, 3)])
def test_proximity_search_matches_brute_force(spark, tmp_path, slop, n_lists):
    rng = random.Random(7)
    texts = [
        rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randrange(40))
        for _ in range(40)
    ]
    phrases = [rng.choices("abcdefg", k=rng.randint(1, 4)) for _ in range(25)]
    expected = []
    for doc_id, words in enumerate(texts):
        word_at = dict(enumerate(words))
        for phrase_id, phrase in enumerate(phrases):
            for start in range(-slop, len(words)):
                offsets = [
                    [d for d in range(slop + 1) if word_at.get(start + i + d) == w]
                    for i, w in enumerate(phrase)
                ]
                if all(offsets) and min(map(min, offsets)) == 0:
                    expected.append((doc_id, phrase_id, start, max(map(min, offsets))))

    docs_df = make_df(spark, documents([" ".join(words) for words in texts]))
    PositionalIndex.build(docs_df, f"{tmp_path}/index")
    index = PositionalIndex(spark, f"{tmp_path}/index")
    assert index.postings.count() == sum(map(len, texts))
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase INT, words ARRAY<STRING>"
    )
    matches_df = index.search(phrases_df, docs_df, slop, n_lists)
    assert sort_rows(
        matches_df.select("doc_key.doc_id", "phrase", "start", "distance")
    ) == sort_rows(expected)


def test_drops_only_contaminated_rows(spark):
    question = prose("question", 20)
    clean = [*make_edge_case_documents(), make_document(1, prose("question", 9))]
    contaminated = [
        make_document(900_008, f"So: {question}"),
        make_document(None, question),
        *[make_document(2, prose("question", 10))] * 2,
    ]
    result_df = drop_contaminated(
        make_df(spark, clean + contaminated),
        make_df(spark, [{"item_id": 1, "text": question}], "benchmark"),
    )
    assert sort_rows(result_df) == sort_rows(clean)
