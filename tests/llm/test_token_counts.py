import os

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import models

from moodring.llm import token_counts
from moodring.llm.queries import document_token_counts
from moodring.llm.token_counts import DEFAULT_MODEL, UnigramModel, with_token_counts
from tests.llm.building import (
    sort_rows,
    collect_dicts,
    documents,
    make_df,
    make_edge_case_documents,
    read_rows,
)

# Scores are chosen so that segmentations with different token counts never tie.
PIECES = {
    "▁": -1.01,
    "a": -2.003,
    "b": -2.5007,
    "▁a": -2.20011,
    "ab": -2.600013,
    "bab": -3.1000017,
    "▁abba": -9.7,
}


def enumerate_segmentations(word: str) -> list[tuple[float, int]]:
    if not word:
        return [(0.0, 0)]
    prefix_matches = [
        (piece, score) for piece, score in PIECES.items() if word.startswith(piece)
    ]
    return [
        (score + suffix_score, count + 1)
        for piece, score in prefix_matches
        for suffix_score, count in enumerate_segmentations(word[len(piece) :])
    ]


@given(st.sets(st.text("ab", max_size=9)))
def test_counts_with_shared_prefixes_match_best_segmentation(words):
    counts = UnigramModel(PIECES).terminal_counts(sorted(words))
    assert list(counts) == [
        max(enumerate_segmentations("▁" + word))[1] for word in sorted(words)
    ]


def test_counts_edge_case_rows_with_byte_fallback_for_unknown_characters(
    spark, monkeypatch
):
    monkeypatch.setattr(token_counts, "TRIE_BYTES", 300)
    rows = make_edge_case_documents() + documents([" ", "a  b "])
    result = with_token_counts(
        make_df(spark, rows).coalesce(1), UnigramModel({"▁": -1.0})
    )
    expected = [
        row | {"n_tokens": len(row["text"].encode()) + 1 if row["text"] else 0}
        for row in rows
    ]
    assert sort_rows(result) == sort_rows(expected)


def test_counts_match_reference_unigram_tokenizer(spark, sample_dir):
    byte_pieces = [(f"<0x{value:02X}>", -14.0) for value in range(256)]
    vocabulary = [
        ("<unk>", 0.0),
        *byte_pieces,
        *UnigramModel.from_sentencepiece().scores.items(),
    ]
    reference = models.Unigram(vocabulary, unk_id=0, byte_fallback=True)
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir)}
    counts = {
        row["doc_id"]: row["n_tokens"]
        for row in collect_dicts(document_token_counts(spark, sample_dir))
    }
    assert counts == {
        doc_id: sum(len(reference.tokenize("▁" + word)) for word in text.split(" "))
        for doc_id, text in texts.items()
    }

    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    assert sum(counts.values()) == pytest.approx(
        sum(map(len, bpe_tokenizer.encode(list(texts.values())))), rel=0.05
    )
