"""Resample sources to target mixture weights, with a cap on the epochs per source.

The plan is computed from ids and sizes only and has one row per source. It is applied with a lookup join,
so the texts are not shuffled as long as the plan is small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodring.llm.corpus import pack_rows, unpack_rows
from moodring.llm.words import whitespace_tokens
from moodring.operators.joins import lookup_join
from moodring.operators.ordering import with_row_number
from moodring.workspace import Snapshot, materialize, snapshot

_SAMPLE_KEY_BITS = 62
# Each source's sample keys are bucketed into 1,024 ranges. Only the range containing the threshold is sorted.
_RANGE_BITS = _SAMPLE_KEY_BITS - 10


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan: ``whole`` copies per document, plus one if its sample key is below its source's ``cut``."""

    sources: Snapshot
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add ``copies``, and the ``source_size`` and ``target`` of the row's source."""
        output_columns = {
            name: F.col(name) for name in ("source_size", "target", "copies")
        }
        return unpack_rows(self._drawn(docs), **output_columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with the planned number of copies of each row and unchanged columns."""
        return unpack_rows(
            self._drawn(docs).select(
                F.explode(F.array_repeat("row", F.col("copies"))).alias("row")
            )
        )

    def _drawn(self, docs: DataFrame) -> DataFrame:
        joined = lookup_join(
            pack_rows(docs, _source_key(), _sample_key(self.seed)),
            self.sources,
            ["source"],
        )
        extra_copy = F.when(F.col("lot") < F.col("cut"), 1).otherwise(0)
        return joined.withColumn("copies", F.zeroifnull("whole") + extra_copy)


def compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Count the words in each row and materialize ``(doc_id, source, size)``. A null text has size 0."""
    size = F.size(whitespace_tokens("text")).cast("long")
    return materialize(
        docs.select("doc_id", "source", size.alias("size")), columnar=True
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    numbered = with_row_number(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "number"
    )
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Build a sampling plan for ``(doc_id, source, size)`` rows from ``(source, weight)`` rows.

    The budget, ``budget_share`` of the total size, is allocated by weight, with each source capped at
    ``max_epochs`` times its size. Each source is repeated for as many full epochs as fit its target.
    The remainder is sampled in a seeded random order, to within half a document.

    Null is treated as a separate source. Sources with no weight or no size are excluded. If all sources
    reach their cap, the remaining budget is unused. Rows with the same id get the same number of copies.
    The plan depends on the seed and the rows, not on their order or partitioning.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be positive"
        )
    keyed_sizes = sizes.select(
        _source_key(), _sample_key(seed), F.zeroifnull("size").alias("size")
    )
    keyed_sizes = keyed_sizes.withColumn("range", F.shiftright("lot", _RANGE_BITS))
    ranges = materialize(
        keyed_sizes.groupBy("source", "range").agg(F.sum("size").alias("size")),
        columnar=True,
    )
    totals = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(
        weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight")),
        "source",
        "left",
    )
    targets = _allocate_capped_budget(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0))),
        budget_share,
        max_epochs,
    )

    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast(
        "int"
    )
    sources = targets.select(
        "source", "source_size", "target", full_epochs.alias("whole")
    )
    remainders = sources.select(
        "source",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"),
    )
    return MixPlan(
        snapshot(
            sources.join(
                _find_sampling_thresholds(keyed_sizes, ranges, remainders),
                "source",
                "left",
            )
        ),
        seed,
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct("source").alias("source")


def _sample_key(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit("mix"), F.lit(seed), "doc_id"), 64 - _SAMPLE_KEY_BITS
    ).alias("lot")


def _allocate_capped_budget(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the allocation per unit of weight until the budget is used.

    Each iteration caps the sources that reach their limit at the current level and redistributes the
    remaining budget. It collects only three scalars, regardless of the number of sources.
    """
    materialized = materialize(sources)
    size = F.col("source_size").cast("double")
    cap = max_epochs * size
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = level * F.col("weight") >= cap
        n_capped, remaining_budget, uncapped_weight = materialized.agg(
            F.count_if(is_capped),
            budget_share * F.sum(size) - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return materialized.withColumn(
                "target", F.least(level * F.col("weight"), cap)
            )
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _find_sampling_thresholds(
    keyed_sizes: DataFrame, ranges: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find each source's sample key threshold, below which the total size is closest to ``rest``."""

    def preceding_size(order_by: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_by)
        ) - F.col("size")

    range_remainders = ranges.join(remainders, "source").withColumn(
        "rest", F.col("rest") - preceding_size("range")
    )
    boundary_ranges = range_remainders.filter(
        (F.col("rest") > 0) & (F.col("rest") <= F.col("size"))
    ).drop("size")
    boundary_rows = lookup_join(
        keyed_sizes, snapshot(boundary_ranges), ["source", "range"], "inner"
    )
    size_by_key = boundary_rows.groupBy("source", "range", "rest", "lot").agg(
        F.sum("size").alias("size")
    )
    is_sampled = preceding_size("lot") + F.col("size") / 2 < F.col("rest")
    threshold = F.when(is_sampled, F.col("lot") + 1).otherwise(
        F.shiftleft("range", _RANGE_BITS)
    )
    return (
        size_by_key.withColumn("cut", threshold)
        .groupBy("source")
        .agg(F.max("cut").alias("cut"))
    )
