import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from moodring.llm.gray_index import find_hamming_pairs, gray_rank
from moodring.llm.queries import simhash_components
from moodring.llm.simhash import drop_near_duplicates
from tests.llm.building import (
    ascii_lower,
    sort_rows,
    documents,
    make_df,
    make_edge_case_documents,
    prose,
    read_rows,
    split_on_whitespace,
    write_tables,
)


def simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_reachable(start: int, fingerprints: set[int]) -> set[int]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            other
            for other in fingerprints - visited
            if any((other ^ node).bit_count() <= 2 for node in frontier)
        }
    return visited


def test_gray_rank_inverts_gray_code(spark):
    rank = F.xxhash64("id")
    assert (
        spark.range(100)
        .filter(gray_rank(rank.bitwiseXOR(F.shiftrightunsigned(rank, 1))) != rank)
        .isEmpty()
    )


@pytest.mark.parametrize("max_distance, fan_out", [(0, 64), (2, 7), (4, 32)])
def test_hamming_pairs_match_brute_force(spark, max_distance, fan_out):
    rng = random.Random(8)
    values = {0, 1, 2**63, 2**64 - 1, 2**63 - 1}
    for _ in range(150):
        centre = rng.getrandbits(64)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
            for _ in range(6)
        }
    # Add skew: a third of the fingerprints differ only in their low-order bits.
    values |= {0xABCDEF << 40 | rng.getrandbits(14) for _ in range(400)}
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()
    expected = [
        (a, b)
        for a in signed
        for b in signed
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    pairs = find_hamming_pairs(
        spark.createDataFrame(zip(signed), "fingerprint BIGINT"), max_distance, fan_out
    )
    assert sort_rows(
        pairs.select(F.least("a", "b"), F.greatest("a", "b"))
    ) == sort_rows(expected)


def test_connected_components_match_brute_force(spark, tmp_path, sample_dir):
    words = prose("drifting", 1_500).split()
    overlapping_texts = [" ".join(words[2 * i : 2 * i + 1_200]) for i in range(25)]
    rows = documents(
        [*overlapping_texts, "One", "one", "ONE\ttwo", "one two", "É", "é"]
    )
    rows += make_edge_case_documents() + read_rows(sample_dir)
    fingerprints = [(row["doc_id"], simhash(row["text"])) for row in rows]
    distinct = {value for _, value in fingerprints}
    components = {value: find_reachable(value, distinct) for value in distinct}
    assert any((a ^ b).bit_count() > 2 for a in distinct for b in components[a])

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (doc_id for doc_id, other in fingerprints if other in components[value]),
            key=lambda i: (i is not None, i),
        )

    report = simhash_components(spark, write_tables(tmp_path, documents=rows))
    assert sort_rows(report) == sort_rows(
        [
            (doc_id, f"{value:016x}", get_min_doc_id(value))
            for doc_id, value in fingerprints
        ]
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = prose("original", 3_000)
    duplicates = documents([text, text.upper(), text + " more", text])
    blank_rows = [
        row
        for row in make_edge_case_documents()
        if not split_on_whitespace(row["text"])
    ]
    non_blank_rows = [
        row for row in make_edge_case_documents() if split_on_whitespace(row["text"])
    ]
    deduplicated = drop_near_duplicates(
        make_df(spark, duplicates + blank_rows + non_blank_rows)
    )
    assert sort_rows(deduplicated) == sort_rows(
        list(set(sort_rows([duplicates[0], blank_rows[-1], *non_blank_rows])))
    )
