"""Near-duplicate detection with SimHash: similar texts get fingerprints with a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.llm.corpus import doc_key, pack_rows, row_hash, unpack_rows, drop_rejected
from moodring.llm.gray_index import find_hamming_pairs
from moodring.llm.words import or_empty
from moodring.operators.graphs import connected_components
from moodring.operators.joins import lookup_join
from moodring.operators.ordering import top_k_per_group
from moodring.workspace import materialize, snapshot

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**14


def fingerprint(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash. Each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on whitespace and only A-Z is lowercased. Repeated shingles count every time. A text
    with fewer than ``shingle_size`` words is one shingle; a null text or one without words hashes to 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return compute_fingerprints(or_empty(text).cast("binary"))


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, i, None) for i in range(min(shingle_size, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.uint32)
    n_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_key``, ``fingerprint`` and ``leader``, the key of its group's canonical document.

    Groups are the connected components of documents whose fingerprints are within Hamming distance
    ``max_distance``. The search finds every such pair. Fingerprints are deduplicated first, so exact
    duplicates add no search cost. All texts without words form one group.
    The canonical document has the smallest id, with nulls first.
    """
    rows = materialize(
        docs.select(doc_key(), fingerprint("text", shingle_size).alias("fingerprint")),
        columnar=True,
    )
    by_fingerprint = rows.groupBy("fingerprint").agg(
        F.min("doc_key").alias("first"), F.count("*").alias("n_rows")
    )
    unique_fingerprints = materialize(by_fingerprint, columnar=True)
    components = connected_components(
        find_hamming_pairs(unique_fingerprints.select("fingerprint"), max_distance)
    )

    labelled = unique_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = labelled.filter(F.col("component").isNotNull() | (F.col("n_rows") > 1))
    members = materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint")),
        columnar=True,
    )
    leaders = snapshot(members.groupBy("component").agg(F.min("first").alias("leader")))
    leader_by_fingerprint = snapshot(
        lookup_join(members, leaders, ["component"]).select("fingerprint", "leader")
    )
    return lookup_join(rows, leader_by_fingerprint, ["fingerprint"]).select(
        "doc_key", "fingerprint", F.coalesce("leader", "doc_key").alias("leader")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one canonical row per group from ``find_near_duplicate_groups``, with columns unchanged."""
    groups = find_near_duplicate_groups(docs, shingle_size, max_distance)
    leaders = drop_rejected(docs, groups.filter(F.col("doc_key") != F.col("leader")))
    if groups.groupBy("doc_key").count().filter(F.col("count") > 1).isEmpty():
        return leaders
    # Rows with the same id and text share a key, so deduplicating them requires a shuffle.
    return unpack_rows(
        top_k_per_group(pack_rows(leaders, doc_key()), ["doc_key"], [row_hash()], 1)
    )
