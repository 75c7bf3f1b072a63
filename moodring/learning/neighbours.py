"""Exact nearest-neighbour search over word vectors, pruning only pairs that cannot be in the top k.

Similarity is the cosine times a shrinkage factor that grows with the candidate's frequency, so that factor is an upper
bound (length pruning, after Teflioudi, Gemulla and Mykytiuk, 2015). Candidates are partitioned into cells by descending
frequency. The first cell sets a threshold for each lexicon entry; only cells whose bound reaches it are then searched.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.operators.joins import lookup_join
from moodring.operators.ordering import with_row_number, top_k_per_group
from moodring.workspace import materialize, snapshot

# At this many occurrences, about half of a word's vector is still noise.
SHRINKAGE_USES = 5

# One task compares about this many entries with this many candidates at a time.
WORDS_PER_BLOCK = 3000

# Floating-point error can push a cosine slightly above 1.
_ROUNDING_TOLERANCE = 1e-9

_PAIRS_SCHEMA = "lang STRING, word STRING, weight INT, n_uses LONG, neighbour STRING, neighbour_uses LONG, similarity DOUBLE"


def find_nearest_words(
    vectors: DataFrame,
    per_entry: int,
    words_per_cell: int = WORDS_PER_BLOCK,
    words_per_block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """For each word with a ``weight``, rank its language's non-lexicon words by ``similarity``, then alphabetically.

    Similarity is the cosine with shrinkage for rare neighbours: among many words seen once, some resemble any
    entry by chance. The search is exact; the candidate cell size and the entry block size only
    control how the work is partitioned.
    """
    words = materialize(vectors)
    is_entry = F.col("weight").isNotNull()
    block_counts = (
        words.where(is_entry)
        .groupBy("lang")
        .agg(F.ceil(F.count("*") / words_per_block).alias("n_blocks"))
    )
    with_block_counts = lookup_join(words, snapshot(block_counts), ["lang"], "inner")
    entries = with_block_counts.where(is_entry)
    candidates = _assign_cells(with_block_counts.where(~is_entry), words_per_cell)
    keys = ["lang", "word"]
    order = [F.desc("similarity"), "neighbour"]
    is_first_cell = F.col("cell") == 0

    initial_probes = entries.withColumn("cell", F.lit(0).cast("long"))
    initial_pairs = materialize(
        _top_candidates_per_cell(
            initial_probes, candidates.where(is_first_cell), per_entry
        )
    )
    threshold = F.when(F.count("*") == per_entry, F.min("similarity")).otherwise(-1.0)
    with_threshold = lookup_join(
        entries,
        snapshot(initial_pairs.groupBy(*keys).agg(threshold.alias("floor"))),
        keys,
        "inner",
    )

    remaining = candidates.where(~is_first_cell)
    cell_bounds = remaining.groupBy("lang", "cell").agg(F.max("trust").alias("ceiling"))
    probes = with_threshold.join(F.broadcast(cell_bounds), "lang").where(
        F.col("ceiling") + _ROUNDING_TOLERANCE >= F.col("floor")
    )
    return top_k_per_group(
        initial_pairs.unionByName(
            _top_candidates_per_cell(probes, remaining, per_entry)
        ),
        keys,
        order,
        per_entry,
    )


def _assign_cells(candidates: DataFrame, words_per_cell: int) -> DataFrame:
    """Add the shrinkage factor ``trust`` and a zero-based ``cell`` index, assigned in descending ``trust`` order."""
    numbered = with_row_number(
        candidates, ["lang"], [F.desc("n_uses"), "word"], "number"
    )
    shrinkage = F.sqrt(F.col("n_uses") / (F.col("n_uses") + SHRINKAGE_USES))
    return numbered.withColumns(
        {"trust": shrinkage, "cell": F.floor((F.col("number") - 1) / words_per_cell)}
    )


def _top_candidates_per_cell(
    entries: DataFrame, candidates: DataFrame, per_entry: int
) -> DataFrame:
    """Pair each row of ``entries`` with the top ``per_entry`` candidates in its ``cell``."""

    def find_top_candidates(block: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        if block.empty or cell.empty:
            return pd.DataFrame()
        # argmax returns the first maximum, so sorting breaks ties alphabetically.
        cell = cell.sort_values("word")
        similarities = (
            _unit_vectors(block) @ (_unit_vectors(cell) * cell[["trust"]].to_numpy()).T
        )
        rows, pairs = np.arange(len(block)), []
        for _ in range(min(per_entry, len(cell))):
            best = similarities.argmax(axis=1)
            pairs.append(
                block[["lang", "word", "weight", "n_uses"]].assign(
                    neighbour=cell["word"].to_numpy()[best],
                    neighbour_uses=cell["n_uses"].to_numpy()[best],
                    similarity=similarities[rows, best],
                )
            )
            similarities[rows, best] = -np.inf
        return pd.concat(pairs)

    bucketed = entries.withColumn(
        "block", F.pmod(F.xxhash64("word"), F.col("n_blocks"))
    )
    replicated = candidates.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    # Both sides derive from one table, so re-alias their columns to keep the cogroup unambiguous.
    blocks, cells = (
        side.toDF(*side.columns).groupBy("lang", "cell", "block")
        for side in (bucketed, replicated)
    )
    return blocks.cogroup(cells).applyInPandas(find_top_candidates, _PAIRS_SCHEMA)


def _unit_vectors(words: pd.DataFrame) -> np.ndarray:
    vectors = np.stack(words["vector"])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
