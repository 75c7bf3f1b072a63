"""Shared filtering, deduplication and lateness rules for post deliveries.

A delivery is one row of the feed. The service may deliver a post several times; deliveries with the
same ``post_id`` and ``received_at`` are exact duplicates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.functions.clock import MICROS_PER_SECOND, micros_between
from moodring.functions.text import contains_any
from moodring.operators.rows import get_earliest_rows

# Terms tracked by the main job.
TRACKED_TERMS = ("COVID",)

# Maps the feed's code for each scored language to the code used in word lists and reports.
SCORED_LANGUAGES = {"en": "en", "it": "it", "pt": "br"}

UNKNOWN_LANGUAGE = "und"
LATE_AFTER_SECONDS = 120


def filter_tracked_posts(
    posts: DataFrame, terms: Sequence[str] = TRACKED_TERMS
) -> DataFrame:
    """Keep posts whose text contains any of ``terms`` (case-insensitive)."""
    return posts.filter(contains_any("text", terms))


def lexicon_language(
    languages: Mapping[str, str] = SCORED_LANGUAGES, where: Column | None = None
) -> Column:
    """Map the feed's ``lang`` to its word list code; null for unscored languages and rows that fail ``where``."""
    code = F.create_map(
        *(F.lit(code) for entry in languages.items() for code in entry)
    )[F.col("lang")]
    return code if where is None else F.when(where, code)


def filter_scored_languages(
    posts: DataFrame, languages: Mapping[str, str] = SCORED_LANGUAGES
) -> DataFrame:
    """Filter to the scored languages, allowing predicate pushdown, then map ``lang`` to its word list code."""
    return posts.filter(F.col("lang").isin(*languages)).withColumn(
        "lang", lexicon_language(languages)
    )


def language_or_unknown() -> Column:
    """Return the feed's ``lang`` unchanged, or 'und' if it is null."""
    return F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate by ``post_id``, keeping the earliest delivery.

    Deliveries of a post can differ, so apply filters after this step. Reduce the text to scores or
    hashtags before it, to avoid shuffling the text.
    """
    return get_earliest_rows(posts, "post_id", "received_at")


def is_original() -> Column:
    """Return whether a post is an original rather than a repost."""
    return F.col("repost_of_id").isNull()


def delivery_lag() -> Column:
    """Return the microseconds from ``created_at`` to ``received_at``; clock skew can make this negative."""
    return micros_between("created_at", "received_at")


def is_late(threshold_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Return whether a delivery arrived more than ``threshold_seconds`` after the post was created."""
    return delivery_lag() > threshold_seconds * MICROS_PER_SECOND
