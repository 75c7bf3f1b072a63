"""Multinomial naive Bayes with the model stored as a table, so the vocabulary size is unbounded.

A model has one row per word with its log probability in each class. The log priors are stored under a
sentinel token added once to every text, which reduces classification to one join and one sum. The
``group_cols`` identify each model, so all languages, or all settings, are trained in one pass.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.operators.joins import lookup_join
from moodring.operators.labels import CLASSES
from moodring.operators.words import sum_word_values
from moodring.sinks.versions import VersionedOutput
from moodring.workspace import Snapshot, materialize, snapshot

# Cannot collide with a real token, because tokens contain no spaces.
PRIOR_TOKEN = "<class prior>"

# Log scores within this tolerance are ties: the difference is rounding error from the summation order.
_TIE_TOLERANCE = 1e-10


def _prepend_prior_token(words: Column) -> Column:
    return F.array_prepend(words, PRIOR_TOKEN)


def train(
    examples: DataFrame,
    group_cols: Sequence[str] = ("lang",),
    smoothing: Column | float = 1.0,
) -> DataFrame:
    """Train on rows with ``words`` and ``gold``. A class without examples is never predicted."""
    tokens = examples.select(
        *group_cols,
        "gold",
        F.explode(_prepend_prior_token(F.col("words"))).alias("word"),
    )
    class_counts = [F.count_if(F.col("gold") == name).alias(name) for name in CLASSES]
    counts = materialize(tokens.groupBy(*group_cols, "word").agg(*class_counts))

    is_word = F.col("word") != PRIOR_TOKEN
    n_words = [
        F.sum(F.when(is_word, F.col(name))).alias(f"n_{name}_words") for name in CLASSES
    ]
    totals = snapshot(
        counts.groupBy(*group_cols).agg(
            F.count_if(is_word).alias("n_vocabulary"), *n_words
        )
    )

    def log_probability(name: str) -> Column:
        count = F.col(name)
        likelihood = (count + smoothing) / (
            F.col(f"n_{name}_words") + F.col("n_vocabulary") * smoothing
        )
        prior = count / sum(F.col(other) for other in CLASSES)
        return (
            F.when(is_word, F.log(likelihood))
            .when(count > 0, F.log(prior))
            .otherwise(-math.inf)
            .alias(name)
        )

    return lookup_join(counts, totals, group_cols).select(
        *group_cols, "word", *map(log_probability, CLASSES)
    )


def classify(
    df: DataFrame,
    words: Column,
    model: Snapshot,
    ids: Sequence[str],
    group_cols: Sequence[str] = ("lang",),
) -> DataFrame:
    """Return each row's most probable class as ``predicted`` and its posterior as ``confidence``.

    Unknown words are ignored, ties go to the alphabetically first class, and rows without a model
    are dropped. Rows with the same ``ids`` are deduplicated and counted in ``n_copies``.
    """
    sums = sum_word_values(
        df,
        _prepend_prior_token(words),
        model,
        group_cols,
        ids,
        **{name: F.col(name) for name in CLASSES},
    )
    log_scores = sums.dropna(subset=CLASSES).withColumns(
        {name: F.col(name) / F.col("n_copies") for name in CLASSES}
    )
    max_score = F.greatest(*CLASSES)
    predicted = F.coalesce(
        *(F.when(F.col(name) >= max_score - _TIE_TOLERANCE, name) for name in CLASSES)
    )
    confidence = 1 / sum(F.exp(F.col(name) - max_score) for name in CLASSES)
    return log_scores.select(
        *ids,
        *group_cols,
        "n_copies",
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )


def save_model(model: DataFrame, path: str, **metadata: DataFrame) -> None:
    """Publish a new version of the model to ``path``, with its ``metadata`` tables as JSON."""

    def write(version_dir: str) -> None:
        model.write.parquet(f"{version_dir}/words")
        for name, table in metadata.items():
            table.write.json(f"{version_dir}/{name}")

    VersionedOutput(model.sparkSession, path).publish(write)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest model saved in ``path``."""
    return spark.read.parquet(f"{VersionedOutput(spark, path).current()}/words")
