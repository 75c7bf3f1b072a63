"""Row-level DataFrame helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES_PER_TASK = 1_000_000


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Catalyst inlines a projected expression into every downstream filter that references it. A single-row
    generator blocks that rewrite while still allowing predicate pushdown on the other columns.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def get_earliest_rows(
    rows: DataFrame, key: str, order_by: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each ``key``. Rows that tie must be exact duplicates.

    Using an aggregation allows column pruning and reduces hot keys before the shuffle.
    """
    values = [
        F.min_by(name, order_by).alias(name)
        for name in rows.columns
        if name not in (key, order_by)
    ]
    return rows.groupBy(key).agg(F.min(order_by).alias(order_by), *values, *aggregates)


def repeat_rows(
    rows: DataFrame, count_col: str, per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, distributing large counts across tasks."""
    chunks = rows.withColumn(
        "_from", F.explode(F.sequence(F.lit(1), count_col, F.lit(per_task)))
    )
    copy_indices = F.sequence(
        "_from", F.least(count_col, F.col("_from") + (per_task - 1))
    )
    partitioned = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    return partitioned.withColumn("_copy", F.explode(copy_indices)).drop(
        "_from", "_copy", count_col
    )
