"""Rankings of the score-hashtag pairs within each language and window."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.functions.clock import MINUTE
from moodring.functions.formats import format_ranking_header, format_ranking_line
from moodring.operators.ordering import top_k_per_group
from moodring.operators.windows import SlidingWindow

# Maximum number of pairs in a ranking, by language.
RANKING_LENGTHS = {"en": 100}
DEFAULT_RANKING_LENGTH = 10

RANKING_KEY = ("lang", "window_end")


def pair_order() -> list[Column]:
    """Return the sort order for a window's pairs: most frequent first, then by hashtag and score."""
    return [F.desc("n_posts"), F.asc("hashtag"), F.asc("score")]


def get_top_pairs(
    pair_counts: DataFrame, limits: Mapping[str, int] = RANKING_LENGTHS
) -> DataFrame:
    """Return the top pairs for each language and window, with their ``rank`` and formatted ``line``."""
    lang_limits = [
        F.when(F.col("lang") == lang, limit) for lang, limit in limits.items()
    ]
    limit = F.coalesce(*lang_limits, F.lit(DEFAULT_RANKING_LENGTH))
    top_pairs = top_k_per_group(
        pair_counts,
        RANKING_KEY,
        pair_order(),
        max([DEFAULT_RANKING_LENGTH, *limits.values()]),
    )
    return top_pairs.filter(F.col("rank") <= limit).withColumn(
        "line", format_ranking_line()
    )


def rank_top_pairs(
    pair_counts: DataFrame, limits: Mapping[str, int] = RANKING_LENGTHS
) -> DataFrame:
    """Return the result of ``get_top_pairs`` with each window's total pair count, ``n_pairs``.

    ``pair_counts`` is read twice, so that a large window is reduced to its count and its top pairs
    before the shuffle.
    """
    totals = pair_counts.groupBy(*RANKING_KEY).agg(F.count("*").alias("n_pairs"))
    ranked = get_top_pairs(pair_counts, limits).join(totals, list(RANKING_KEY))
    return ranked.select(
        *RANKING_KEY, "rank", "score", "hashtag", "n_posts", "n_pairs", "line"
    )


def format_rankings(rankings: DataFrame, window: SlidingWindow) -> DataFrame:
    """Format rankings as a single text column, each as a header followed by contiguous lines in rank order."""
    header = F.when(
        F.col("rank") == 1, format_ranking_header(window.length_seconds / MINUTE)
    )
    sorted_rankings = rankings.repartition(*RANKING_KEY).sortWithinPartitions(
        "window_end", "lang", "rank"
    )
    return sorted_rankings.select(F.concat_ws("\n", header, "line"))
