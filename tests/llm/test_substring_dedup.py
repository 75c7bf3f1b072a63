import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from moodring.llm.queries import deduplicated_passages
from moodring.llm.substring_dedup import Chunker, gear_hashes, remove_repeated_passages
from moodring.session import session_settings
from tests.llm.building import (
    sort_rows,
    collect_dicts,
    documents,
    make_df,
    make_edge_case_documents,
    prose,
    read_rows,
    write_tables,
)


def word_lists(**size_bounds):
    return st.lists(st.text("abé", min_size=1, max_size=4), **size_bounds)


def test_gear_hashes_match_rolling_hash_recurrence():
    data = prose("gear", 10).encode()
    state = 0
    expected = []
    for value in data:
        state = ((state << 8) + xxhash.xxh64_intdigest(bytes([value]))) % 2**64
        expected.append(state)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(
    word_lists(min_size=50, max_size=50),
    word_lists(),
    word_lists(),
    word_lists(),
    word_lists(),
)
def test_duplicate_passages_share_a_digest_in_any_context(
    passage, prefix_a, suffix_a, prefix_b, suffix_b
):
    text_a = " ".join(prefix_a + passage + suffix_a).encode()
    text_b = " ".join(prefix_b + passage + suffix_b).encode()
    assert set(Chunker().digests(text_a)[:, 0]) & set(Chunker().digests(text_b)[:, 0])


def test_insertion_changes_only_nearby_chunk_boundaries():
    text = prose("shift", 2_000)
    boundaries = Chunker().cuts(text.encode())[0]
    shifted = Chunker().cuts(f"two words {text}".encode())[0] - 2
    assert boundaries[boundaries > 15].tolist() == shifted[shifted > 15].tolist()


def test_chunker_rejects_oversized_window():
    with pytest.raises(ValueError):
        Chunker(passage_words=20, window=10)


def test_detects_all_duplicate_passages_and_removes_only_duplicates(spark, sample_dir):
    rng = random.Random(4)
    passages = [prose(f"passage {i}", 50 + i) for i in range(10)]
    synthetic_texts = [
        f"é {prose(i, rng.randrange(40))}\n{rng.choice(passages)} {prose(-i, 9)}"
        for i in range(1, 60)
    ]
    texts = [row["text"] for row in read_rows(sample_dir)] + synthetic_texts
    result = sorted(
        collect_dicts(remove_repeated_passages(make_df(spark, documents(texts)))),
        key=lambda row: row["doc_id"],
    )

    preceding_text, seen = b"", set()
    for text, row in zip(map(str.encode, texts), result, strict=True):
        spans = [(span["start"], span["end"]) for span in row["removed"]]
        for start, end in spans:
            removed_words = list(re.finditer(rb"\S+", text[start:end]))
            assert len(removed_words) >= Chunker().digest_words
            span_prefix = text[
                start : start + removed_words[Chunker().digest_words - 1].end()
            ]
            assert span_prefix in preceding_text + text[: start + len(span_prefix) - 1]
        word_spans = [match.span() for match in re.finditer(rb"\S+", text)]
        for (start, _), (_, end) in zip(word_spans, word_spans[49:]):
            assert text[start:end] not in seen or any(
                a < end and start < b for a, b in spans
            )
            seen.add(text[start:end])
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        assert row["text"].encode() == b"".join(
            text[a:b] for a, b in zip(offsets[::2], offsets[1::2])
        )
        preceding_text += text + b"\0"


def test_keeps_first_occurrence_across_partitions_and_arrow_batches(spark):
    text = prose("copied", 123)
    docs = make_df(spark, documents([text] * 50)[::-1]).repartition(4)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        deduplicated = sort_rows(
            remove_repeated_passages(docs).select("doc_id", "text")
        )
    assert deduplicated == sort_rows(
        [(0, text), *((doc_id, "") for doc_id in range(1, 50))]
    )


def test_preserves_edge_case_rows_and_short_duplicates(spark):
    rows = make_edge_case_documents() + documents(
        [f"{prose(i, 30)} {prose('footer', 25)} {prose(-i, 3)}" for i in range(1, 9)]
    )
    assert sort_rows(remove_repeated_passages(make_df(spark, rows))) == sort_rows(
        [row | {"removed": []} for row in rows]
    )


def test_report_includes_removed_span_count_and_size(spark, tmp_path):
    text = prose("report", 60)
    report = deduplicated_passages(
        spark, write_tables(tmp_path, documents=documents([text, text, None]))
    )
    assert sort_rows(report) == [
        (0, text, 0, 0),
        (1, "", 1, len(text)),
        (2, None, 0, 0),
    ]
