"""Gold sentiment labels derived from human annotations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.operators.joins import lookup_join
from moodring.operators.posts import (
    SCORED_LANGUAGES,
    deduplicate_posts,
    filter_scored_languages,
)
from moodring.workspace import snapshot

CLASSES = ("negative", "neutral", "positive")


def gold_labels(post_labels: DataFrame) -> DataFrame:
    """Return ``(post_id, gold)`` for posts where one class has a strict majority of the annotations.

    Skipped and duplicate annotations count toward the total.
    """
    majority_labels = [
        F.when(F.count_if(F.col("label") == label) * 2 > F.count("*"), label)
        for label in CLASSES
    ]
    return (
        post_labels.groupBy("post_id")
        .agg(F.coalesce(*majority_labels).alias("gold"))
        .dropna()
    )


def with_gold_label(posts: DataFrame, post_labels: DataFrame) -> DataFrame:
    """Add the ``gold`` label to each delivery, dropping posts that have none."""
    return lookup_join(posts, snapshot(gold_labels(post_labels)), ["post_id"], "inner")


def labelled_posts(
    posts: DataFrame,
    post_labels: DataFrame,
    languages: Mapping[str, str] = SCORED_LANGUAGES,
) -> DataFrame:
    """Return the first delivery of each post with a ``gold`` label, if that delivery is in a scored language."""
    return filter_scored_languages(
        deduplicate_posts(with_gold_label(posts, post_labels)), languages
    )
