"""Token counting with a unigram language model, reusing work across words with a common prefix.

Texts are split into pre-tokens before every space. Distinct pre-tokens are inserted into a trie, where
each node holds the Viterbi score of its prefix: the log probability of its best segmentation. A node is
computed from its parent and one character, so a shared prefix is scored once. Terminal nodes hold the
token count of each pre-token, and these are summed per document.
"""

import math
import os
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.llm.words import or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece encodes a space as this character.
SPACE_MARK = "▁"
# Approximate bytes of text processed per trie, which bounds task memory.
TRIE_BYTES = 16 * 2**20
# An out-of-vocabulary character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0

# A prefix's (Viterbi score, token count, partial pieces). Each partial piece is
# (text so far, score at its start, token count at its start).
_Node = tuple[float, int, list[tuple[str, float, int]]]


class UnigramModel:
    """A vocabulary of pieces and their log probabilities. Unknown characters fall back to one token per UTF-8 byte."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._prefix_scores = {
            piece[:end]: -math.inf for piece in scores for end in range(1, len(piece))
        } | scores

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> "UnigramModel":
        """Load a SentencePiece model, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        A unigram model's log probabilities are used as is. A BPE model has only integer ranks, which are
        converted to probabilities using Zipf's law, so the counts only approximate the true BPE counts.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = (
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        )
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if not all(score.is_integer() for score in scores.values()):
            return cls(scores)
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        ranked_pieces = enumerate(sorted(scores, key=scores.get, reverse=True), 1)
        return cls(
            {piece: -math.log(rank * harmonic_sum) for rank, piece in ranked_pieces}
        )

    def terminal_counts(self, sorted_words: Iterable[str]) -> Iterator[int]:
        """Insert each word, prefixed with ``SPACE_MARK``, into the trie and yield its token count.

        Sorted input never revisits a finished branch, so only the path shared with the next word is
        kept in memory, regardless of word length.
        """
        root = (0.0, 0, [("", 0.0, 0)])
        path = [self._child(root, SPACE_MARK)]
        for word, next_word in pairwise(chain(sorted_words, [""])):
            node = path[-1]
            common_prefix_length = len(commonprefix((word, next_word)))
            for character in word[len(path) - 1 :]:
                node = self._child(node, character)
                if len(path) <= common_prefix_length:
                    path.append(node)
            del path[common_prefix_length + 1 :]
            yield node[1]

    def _child(self, parent: _Node, character: str) -> _Node:
        """Extend each partial piece by one character. On a tie, prefer the segmentation with the longer last piece."""
        score, count, partial_pieces = parent
        best_score = score + self._unknown_score
        best_count = count + len(character.encode())
        extended_pieces = []
        for piece, start_score, start_count in partial_pieces:
            piece += character
            piece_score = self._prefix_scores.get(piece)
            if piece_score is not None:
                extended_pieces.append((piece, start_score, start_count))
                if start_score + piece_score > best_score:
                    best_score = start_score + piece_score
                    best_count = start_count + 1
        extended_pieces.append(("", best_score, best_count))
        return best_score, best_count, extended_pieces


def token_count(text: Column | str, model: UnigramModel) -> Column:
    """Count the tokens in a text's most likely segmentation. Null and empty texts have zero tokens."""

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        trie_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // TRIE_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(trie_ids)) + 1), len(texts)]
        return pa.array(
            np.concatenate(
                [
                    _count_tokens(texts[start:end], model)
                    for start, end in zip(bounds, bounds[1:])
                ]
            )
        )

    return count_tokens(or_empty(text))


def with_token_counts(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_tokens`` to every row, including duplicates, in one pass and without a shuffle."""
    return docs.withColumn("n_tokens", token_count("text", model))


def _count_tokens(texts: pa.Array, model: UnigramModel) -> np.ndarray:
    pre_tokens = pc.split_pattern(texts, " ")
    encoded = pre_tokens.flatten().dictionary_encode()
    sort_indices = pc.sort_indices(encoded.dictionary).to_numpy()
    terminal_counts = np.empty(len(sort_indices), np.int64)
    terminal_counts[sort_indices] = list(
        model.terminal_counts(encoded.dictionary.take(sort_indices).to_pylist())
    )
    # Every text has at least one pre-token, as reduceat requires; counts for empty texts are zeroed below.
    totals = np.add.reduceat(
        terminal_counts[encoded.indices.to_numpy()], pre_tokens.offsets.to_numpy()[:-1]
    )
    return np.where(pc.binary_length(texts).to_numpy() > 0, totals, 0)
