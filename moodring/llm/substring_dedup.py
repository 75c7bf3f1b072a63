"""Substring deduplication across the corpus, using content-defined chunking.

A rolling gear hash is computed over each text. In every ``window`` consecutive word starts, the one
with the lowest hash becomes a chunk boundary. Boundaries therefore depend only on local content: an
insertion moves only nearby boundaries, and two copies of a passage are chunked identically except at
their edges.

Chunks are kept short so that little duplicate text is missed at those edges. Short chunks also repeat
by chance, so each is hashed together with enough following chunks to rule out accidental matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodring.functions.arrays import bind
from moodring.llm.arrays import merged_spans
from moodring.llm.corpus import doc_key, pack_rows, unpack_rows
from moodring.llm.joins import join_texts
from moodring.llm.words import or_empty
from moodring.workspace import snapshot

# One fixed random number per byte value.
_GEAR_TABLE = np.array(
    [xxhash.xxh64_intdigest(bytes([value])) for value in range(256)], np.uint64
)
# The hash is h = (h << _GEAR_SHIFT) + _GEAR_TABLE[byte], so only the last _GEAR_WINDOW_BYTES bytes affect it.
_GEAR_SHIFT = 8
_GEAR_WINDOW_BYTES = 64 // _GEAR_SHIFT
_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the gear hash after each byte. Doubling the window on each pass avoids a per-byte loop."""
    hashes, width = _GEAR_TABLE[data], 1
    while width < _GEAR_WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << np.uint64(width * _GEAR_SHIFT)
        width *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Chunks texts so that any two copies of a passage of ``passage_words`` words share a digest."""

    passage_words: int = 50
    window: int = 10

    def __post_init__(self):
        if self.window < 1 or self.digest_words < 1:
            raise ValueError(
                "window must be positive and well under half of passage_words"
            )

    @property
    def digest_words(self) -> int:
        """Return the number of words guaranteed between the shared boundaries of two copies of a passage.

        Preceding text affects the hash for up to ``_GEAR_WINDOW_BYTES // 2`` words, and the first and
        last shared boundaries can each be up to one ``window`` inside the passage.
        """
        return self.passage_words - _GEAR_WINDOW_BYTES // 2 - 2 * self.window + 1

    def cuts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return word and byte offsets of chunk boundaries, including the first word's start and the text's end."""
        data = np.frombuffer(b" " + text, np.uint8)
        is_space = _IS_SPACE[data]
        word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        is_boundary = np.zeros(len(word_starts) + 1, bool)
        is_boundary[[0, -1]] = True
        if len(word_starts) >= self.window:
            min_positions = sliding_window_view(
                gear_hashes(data)[word_starts], self.window
            ).argmin(axis=1)
            is_boundary[min_positions + np.arange(len(min_positions))] = True
        return (
            np.flatnonzero(is_boundary),
            np.append(word_starts, len(text))[is_boundary],
        )

    def digests(self, text: bytes) -> np.ndarray:
        """Return ``(digest, start, end)`` for each boundary's shortest chunk run of at least ``digest_words`` words."""
        word_offsets, byte_offsets = self.cuts(text)
        end_indices = np.searchsorted(word_offsets, word_offsets + self.digest_words)
        spans = list(
            zip(
                byte_offsets.tolist(),
                byte_offsets[end_indices[end_indices < len(word_offsets)]].tolist(),
            )
        )
        if spans and spans[-1][1] < len(text):
            spans.append((spans[-1][0], len(text)))
        rows = [
            (xxhash.xxh3_64_intdigest(text[start:end]), start, end)
            for start, end in spans
        ]
        return np.array(rows, np.uint64).reshape(-1, 3).view(np.int64)


def remove_repeated_passages(
    docs: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove passages that occur earlier in the same ``text`` or in a document with a smaller id (nulls first).

    Adds ``removed``, the ``(start, end)`` spans removed from the original, in UTF-8 bytes. Every exact
    duplicate of at least ``chunker.passage_words`` words is detected; some words at its edges may remain
    unless the whole text is a duplicate. Nothing shorter than ``chunker.digest_words`` words is removed.

    Every row is returned. Null, empty and short texts are unchanged. Rows with the same id and text are
    treated as one document, not as duplicates of each other.
    """
    texts = docs.select(
        doc_key(), or_empty("text").cast("binary").alias("text")
    ).select("doc_key.*", "text")
    schema = (
        texts.drop("text")
        .schema.add("digest", "long")
        .add("start", "integer")
        .add("end", "integer")
    )
    chunk_runs = texts.mapInArrow(
        lambda batches: _digest_batches(batches, chunker), schema
    )

    # Duplicates found within a batch have a null digest; partition them by document to avoid skew.
    is_batch_duplicate = F.col("digest").isNull()
    length = F.col("end") - F.col("start")
    digest_window = Window.partitionBy(
        F.coalesce("digest", F.xxhash64("doc_id", "text_hash")), length
    )
    ranked = chunk_runs.withColumn(
        "rank", F.rank().over(digest_window.orderBy("doc_id", "text_hash", "start"))
    )
    duplicates = ranked.filter(is_batch_duplicate | (F.col("rank") > 1)).groupBy(
        F.struct("doc_id", "text_hash").alias("doc_key")
    )
    spans = duplicates.agg(
        merged_spans(F.collect_set(F.struct("start", "end"))).alias("removed")
    )

    joined = join_texts(
        pack_rows(docs, doc_key()), snapshot(spans, columnar=True), "doc_key", "left"
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        _cut(F.col("row.text"), F.col("removed"))
    )
    return unpack_rows(joined, text=text, removed=F.coalesce("removed", F.array()))


def _digest_batches(
    batches: Iterator[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    """Hash all chunk runs, setting the digest to null for runs already seen in the same batch.

    This limits skew: however common a passage is, each batch shuffles only one row under its digest.
    """
    for batch in batches:
        ids, text_hashes = batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist()
        row_index_by_key = {
            (doc_id is not None, doc_id, text_hashes[i]): i
            for i, doc_id in enumerate(ids)
        }
        row_indices = [row_index_by_key[key] for key in sorted(row_index_by_key)]
        if not row_indices:
            continue
        runs_per_doc = [chunker.digests(batch["text"][i].as_py()) for i in row_indices]
        digests, starts, ends = np.concatenate(runs_per_doc).T
        is_duplicate = np.ones(len(digests), bool)
        is_duplicate[np.unique(digests, return_index=True)[1]] = False
        keys = batch.drop_columns("text").take(
            np.repeat(row_indices, [len(runs) for runs in runs_per_doc])
        )
        columns = [
            pa.array(digests, mask=is_duplicate),
            pa.array(starts, pa.int32()),
            pa.array(ends, pa.int32()),
        ]
        yield pa.record_batch(
            [*keys.columns, *columns], [*keys.column_names, "digest", "start", "end"]
        )


def _cut(text: Column, spans: Column) -> Column:
    """Remove ordered, disjoint byte spans from a text."""

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(bind(text.cast("binary"), extract_gaps), "")
