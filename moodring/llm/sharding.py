"""Uniform shuffle of the corpus into exactly sized shards, using a hypergeometric communication matrix.

Follows Gustedt, "Efficient sampling of random permutations" (2008). Rows are grouped into source blocks
and shards are split into target buckets (the ``piece`` column). A matrix with these sizes as its
marginals, sampled from the hypergeometric distribution, gives the number of rows each block sends to
each bucket. Permuting within blocks, exchanging rows, and permuting within buckets then makes every
row order equally likely.

The first permutation is computed on ids only, as a random sort key per row (the ``lot`` column) and
per-block split points between buckets. Texts are then assigned to buckets by lookup and shuffled once,
in the exchange.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodring.functions.arrays import bind
from moodring.llm.corpus import pack_rows, row_hash, unpack_rows
from moodring.llm.distributions import sample_multivariate_hypergeometric
from moodring.operators.ordering import with_row_number
from moodring.workspace import materialize

# Target number of rows per matrix cell, which determines the block and bucket counts.
_ROWS_PER_CELL = 32
# The matrix is broadcast, so the block count is reduced if it would exceed 2 ** 22 cells.
_MAX_CELL_BITS = 22
# Repartition the matrix across more tasks each time the blocks have been halved this many times.
_HALVINGS_PER_STAGE = 4
# Skew threshold: a group above this multiple of the mean size contains a hot id and is redistributed.
_CROWDING = 2


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based position within the shard.

    Shard sizes differ by at most one row. Every row is kept regardless of its text, and duplicate rows
    are placed independently. With fewer rows than shards, some shards are empty. The result depends only
    on the seed and the rows, so it is deterministic across task retries and clusters. Duplicate texts,
    large sources and hot ids cause no task skew, but null or duplicate ids cost one extra shuffle.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    n_rows, n_ids = docs.agg(
        F.count("*"), F.count_distinct(F.col("doc_id").try_cast("long"))
    ).first()
    matrix_dim_bits = _bits_for(math.isqrt(n_rows // _ROWS_PER_CELL) + 1)
    buckets_per_shard = math.ceil(2**matrix_dim_bits / n_shards)
    n_buckets = n_shards * buckets_per_shard
    depth = _bits_for(n_buckets)
    block_bits = min(matrix_dim_bits, max(_MAX_CELL_BITS - depth, 0))

    def bucket_offset(bucket: Column) -> Column:
        return F.call_function(
            "div",
            F.least(bucket, F.lit(n_buckets)).cast("long") * n_rows,
            F.lit(n_buckets),
        )

    def hash_label(salt: str) -> Column:
        # This hash is one-to-one on 64-bit integers, so sort keys never tie.
        return F.xxhash64(F.lit(salt), F.lit(seed), "label")

    keyed_by_id = pack_rows(docs, F.col("doc_id").cast("long").alias("label"))
    keyed = (
        keyed_by_id
        if n_ids == n_rows
        else _with_unique_labels(docs, 2**matrix_dim_bits)
    )
    rows = keyed.withColumns(
        {
            "block": F.pmod(hash_label("block"), F.lit(2**block_bits)),
            "lot": hash_label("before"),
        }
    )
    sort_keys = materialize(rows.select("block", "lot"), columnar=True)
    bounds = F.transform(F.sequence(F.lit(0), F.lit(2**depth)), bucket_offset)
    matrix = _communication_matrix(
        sort_keys.groupBy("block").count(), block_bits, bounds, depth, seed
    )

    bucketed = _assign_bucket(
        rows.join(F.broadcast(_compute_split_points(matrix, sort_keys)), "block"), depth
    )
    ranked = bucketed.withColumn(
        "rank", _position_in_group("piece", hash_label("after"))
    )
    shard = F.floor(F.col("piece") / buckets_per_shard).cast("int")
    slot = (
        bucket_offset(F.col("piece"))
        - bucket_offset(shard * buckets_per_shard)
        + F.col("rank")
    )
    return unpack_rows(ranked, shard=shard, slot=slot)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one new Parquet partition ``shard=N`` per shard, with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _bits_for(count: int) -> int:
    return (count - 1).bit_length()


def _position_in_group(group_column: str, *order_by: Column | str) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(group_column).orderBy(*order_by))
        .cast("long")
        - 1
    )


def _with_unique_labels(docs: DataFrame, n_groups: int) -> DataFrame:
    """Pack the rows and add a unique surrogate key, ``label``, by numbering them within id hash groups."""

    def assign_group(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n_groups)).alias("group")

    rows = pack_rows(docs, assign_group("doc_id"))
    group_sizes = dict(rows.groupBy("group").count().collect())
    skew_threshold = _CROWDING * sum(group_sizes.values()) / n_groups
    if skewed_groups := [
        group for group, size in group_sizes.items() if size > skew_threshold
    ]:
        # The position only breaks ties between identical rows, so it does not affect the result.
        skewed_rows = rows.filter(F.col("group").isin(skewed_groups)).withColumn(
            "position", F.monotonically_increasing_id()
        )
        numbered = with_row_number(
            materialize(skewed_rows), [], [row_hash(), "position"], "number"
        )
        rows = rows.filter(~F.col("group").isin(skewed_groups)).unionByName(
            numbered.select("row", assign_group("number"))
        )
    return rows.select(
        "row",
        (_position_in_group("group", row_hash()) * n_groups + F.col("group")).alias(
            "label"
        ),
    )


def _communication_matrix(
    block_counts: DataFrame, block_bits: int, bounds: Column, depth: int, seed: int
) -> DataFrame:
    """Sample ``bounds`` for each ``block``: the cumulative row counts it sends to the buckets.

    The first half of the blocks samples its rows from the capacity of all buckets, and the second half
    gets the remainder. This repeats recursively until only single blocks are left.
    """

    def split_blocks(level: int) -> Column:
        n_left = F.ceil(F.size("blocks") / 2).cast("int")
        left = F.slice("blocks", 1, n_left)
        right = F.slice("blocks", n_left + 1, n_left)
        n_draws = F.aggregate(
            left["count"], F.lit(0).cast("long"), lambda total, count: total + count
        )
        split_seed = F.xxhash64(F.lit(seed), F.lit(level), F.col("blocks")[0].block)

        def build_halves(left_bounds: Column) -> Column:
            right_bounds = F.zip_with(
                "bounds", left_bounds, lambda capacity, used: capacity - used
            )
            return F.array(
                F.struct(left.alias("blocks"), left_bounds.alias("bounds")),
                F.struct(right.alias("blocks"), right_bounds.alias("bounds")),
            )

        return bind(
            sample_multivariate_hypergeometric(
                F.col("bounds"), depth, n_draws, split_seed
            ),
            build_halves,
        )

    all_blocks = F.sort_array(F.collect_list(F.struct("block", "count")))
    matrix = (
        block_counts.agg(all_blocks.alias("blocks"))
        .withColumn("bounds", bounds)
        .filter(F.size("blocks") > 0)
    )
    for level in range(block_bits):
        if level and level % _HALVINGS_PER_STAGE == 0:
            matrix = matrix.repartition(2**level)
        matrix = matrix.select(F.inline(split_blocks(level))).filter(
            F.size("blocks") > 0
        )
    return matrix.select(F.get("blocks", 0).block.alias("block"), "bounds")


def _compute_split_points(matrix: DataFrame, sort_keys: DataFrame) -> DataFrame:
    """Convert each block's bounds from ranks to sort keys (``first_lots``); bounds past its last row become null."""
    cells = matrix.select("block", F.posexplode("bounds").alias("piece", "rank"))
    splits = cells.join(
        sort_keys.withColumn("rank", _position_in_group("block", "lot")),
        ["block", "rank"],
        "left",
    )
    return splits.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("piece", "lot"))).lot.alias("first_lots")
    )


def _assign_bucket(rows: DataFrame, depth: int) -> DataFrame:
    """Replace ``first_lots`` with ``piece``, the last bucket whose split point is <= ``lot``, by binary search."""
    rows = rows.withColumn("piece", F.lit(0))
    for level in reversed(range(depth)):
        candidate = F.col("piece") + 2**level
        should_advance = F.col("first_lots")[candidate] <= F.col("lot")
        rows = rows.withColumn(
            "piece", F.when(should_advance, candidate).otherwise(F.col("piece"))
        )
    return rows.drop("first_lots")
