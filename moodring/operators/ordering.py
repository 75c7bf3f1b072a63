"""Top-k, row numbering and lag within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodring.operators.joins import lookup_join
from moodring.workspace import materialize, snapshot

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group and add their ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def assign_range_buckets(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``piece``, a range bucket id that increases with each group's sort order and splits large groups evenly."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return sorted_df.withColumn("piece", F.spark_partition_id())


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties.

    Rows are range-partitioned and sorted once. A row's number is its position in its bucket plus the
    sizes of the group's preceding buckets. Keys must not be null.
    """
    bucketed = assign_range_buckets(df, keys, order_by).withColumn(
        "_slot", F.monotonically_increasing_id()
    )
    materialized = materialize(bucketed, columnar=True)
    sizes = materialized.groupBy(*keys, "piece").agg(
        F.count("*").alias("size"), F.max("_slot").alias("last_slot")
    )
    running_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("piece"))
    offsets = sizes.select(
        *keys, "piece", (running_count - F.col("last_slot")).alias("_shift")
    )
    joined = materialized.join(offsets, [*keys, "piece"])
    return joined.select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias(output_col)
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's non-null ``value_col`` as ``output_col``; null for the first row of each group.

    ``df`` must have a bucket column ``piece`` that increases with ``order_by`` and splits each group into
    buckets of bounded size. ``df`` is read twice, to carry each bucket's last value over to the next bucket.
    """
    last_values = df.groupBy(*keys, "piece").agg(
        F.max_by(value_col, order_by).alias("last_value")
    )
    prev_bucket_value = F.lag("last_value").over(
        Window.partitionBy(*keys).orderBy("piece")
    )
    boundary_values = snapshot(
        last_values.select(
            *keys, "piece", prev_bucket_value.alias("_handed_over")
        ).dropna()
    )
    lag_in_bucket = F.lag(value_col).over(
        Window.partitionBy(*keys, "piece").orderBy(order_by)
    )
    joined = lookup_join(df, boundary_values, [*keys, "piece"])
    return joined.select(
        *df.columns, F.coalesce(lag_in_bucket, "_handed_over").alias(output_col)
    )
