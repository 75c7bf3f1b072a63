"""An exact Hamming self-join of 64-bit fingerprints over a hierarchical index in Gray code order.

The index follows Tang et al., "Efficient processing of Hamming-distance-based similarity-search
queries over MapReduce" (2015). Adjacent fingerprints in Gray code order share most of their leading bits.
Each node covers a contiguous range and stores its common bits as a ``mask`` and a ``pattern``. Each level
down fixes more bits, tightening the lower bound on the distance between two nodes; once that bound exceeds
the limit, all of their descendant pairs are pruned.

Two fingerprints within distance ``d`` match in at least one of ``d + 1`` bands. Each band has its own tree,
which sorts by that band first and requires it to match, so a node has few candidates at any scale.
Each level is a table and traversal is a chain of joins, so a skewed band is distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.operators.ordering import with_row_number
from moodring.workspace import materialize

FAN_OUT = 32
_BITS = 64


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return one row per pair ``(a, b)`` of the distinct ``fingerprint`` values within ``max_distance`` bits."""
    if not 0 <= max_distance < _BITS or fan_out < 2:
        raise ValueError(
            "max_distance must lie between 0 and 63, and fan_out be at least 2"
        )
    band_bounds = [
        _BITS * band // (max_distance + 1) for band in range(max_distance + 2)
    ]
    bands = F.array(
        *(_band_mask(start, end) for start, end in zip(band_bounds, band_bounds[1:]))
    )
    levels = _build_levels(fingerprints, band_bounds[:-1], fan_out)

    pairs = levels[-1].select(
        "tree", F.struct("node").alias("a"), F.struct("node").alias("b")
    )
    for level in reversed(levels):
        pairs = _expand_child_pairs(pairs, level, bands, max_distance)

    a, b = F.col("a.pattern"), F.col("b.pattern")
    first_equal_band = F.array_position(
        F.transform(bands, lambda band: a.bitwiseXOR(b).bitwiseAND(band) == 0), True
    )
    return pairs.filter((a != b) & (first_equal_band == F.col("tree") + 1)).select(
        a.alias("a"), b.alias("b")
    )


def gray_rank(code: Column) -> Column:
    """Decode a 64-bit reflected Gray code to its rank, stored in the bits of a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _band_mask(start: int, end: int) -> Column:
    """Return a mask for bits ``[start, end)``, counted from the most significant bit."""
    return F.shiftrightunsigned(
        F.shiftleft(F.lit(-1).cast("long"), _BITS - (end - start)), start
    )


def _rotate_left(column: str, shift: int) -> Column:
    return F.shiftleft(column, shift).bitwiseOR(
        F.shiftrightunsigned(column, _BITS - shift)
    )


def _build_levels(
    fingerprints: DataFrame, rotations: list[int], fan_out: int
) -> list[DataFrame]:
    """Return the levels from the leaves to the roots, as ``(tree, node, mask, pattern, children)``."""
    rotated = F.posexplode(
        F.array(*(_rotate_left("fingerprint", shift) for shift in rotations))
    )
    entries = fingerprints.select("fingerprint", rotated.alias("tree", "code"))
    ranked = entries.select(
        "tree",
        F.col("fingerprint").alias("pattern"),
        gray_rank(F.col("code")).alias("rank"),
    )
    numbered = with_row_number(ranked, ["tree"], ["rank"], "number")
    nodes = numbered.withColumns(
        {"node": F.col("number") - 1, "mask": F.lit(-1).cast("long")}
    )

    common_mask = F.bit_and("mask").bitwiseAND(
        F.bitwise_not(F.bit_or("pattern").bitwiseXOR(F.bit_and("pattern")))
    )
    levels, n_fingerprints = [], fingerprints.count()
    while not levels or fan_out ** len(levels) < n_fingerprints:
        parents = nodes.groupBy(
            "tree", F.floor(F.col("node") / fan_out).alias("parent")
        ).agg(
            common_mask.alias("mask"),
            F.bit_and("pattern").bitwiseAND(common_mask).alias("pattern"),
            F.collect_list(F.struct("node", "mask", "pattern")).alias("children"),
        )
        nodes = materialize(parents.withColumnRenamed("parent", "node"), columnar=True)
        levels.append(nodes)
    return levels


def _expand_child_pairs(
    pairs: DataFrame, level: DataFrame, bands: Column, max_distance: int
) -> DataFrame:
    """Expand node pairs at ``level`` into child pairs, pruning those that cannot contain a match."""
    for side in "ab":
        children = level.select(
            "tree", "node", F.col("children").alias(f"{side}_children")
        )
        # Force a sort-merge join: size estimates ignore row growth from explode and could trigger a broadcast.
        pairs = pairs.withColumn("node", F.col(side).node).join(
            children.hint("merge"), ["tree", "node"]
        )
    left_exploded = pairs.select(
        "tree", F.explode("a_children").alias("a"), "b_children"
    )
    child_pairs = left_exploded.select("tree", "a", F.explode("b_children").alias("b"))
    a, b = F.col("a"), F.col("b")
    diff_bits = a.pattern.bitwiseXOR(b.pattern).bitwiseAND(a.mask).bitwiseAND(b.mask)
    band_matches = diff_bits.bitwiseAND(bands[F.col("tree")]) == 0
    return child_pairs.filter(
        (a.node <= b.node) & band_matches & (F.bit_count(diff_bits) <= max_distance)
    )
