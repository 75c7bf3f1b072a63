"""The sliding-window sentiment report over stored posts, and its variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import HOUR
from moodring.functions.formats import format_report_line
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.ordering import with_row_number
from moodring.operators.posts import TRACKED_TERMS, filter_tracked_posts
from moodring.operators.rankings import RANKING_KEY, pair_order, rank_top_pairs
from moodring.operators.scoring import scored_tags
from moodring.operators.terms import TermTable, explode_topics
from moodring.operators.windows import (
    SLIDING_MINUTE,
    SlidingWindow,
    pair_counts,
    window_report,
)
from moodring.sinks.versions import VersionedOutput
from moodring.sources.tables import read_table
from moodring.workspace import materialize, new_scratch_path


def build_tracked_report(
    posts: DataFrame,
    lexicon: Lexicon,
    terms: Sequence[str] = TRACKED_TERMS,
    window: SlidingWindow = SLIDING_MINUTE,
) -> DataFrame:
    """Compute the batch equivalent of the streaming report for posts that mention ``terms``.

    Per language and window, ``n_pairs`` counts the distinct (score, main hashtag) pairs and
    ``score_sum`` adds each pair's score once. Counting distinct pairs prevents bursts of reposts from
    skewing the metrics.
    """
    return window_report(
        filter_tracked_posts(scored_tags(posts, lexicon), terms), "received_at", window
    )


def sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: distinct score-hashtag pairs and their summed score per one-minute sliding window."""
    return build_tracked_report(*read_posts_and_lexicon(spark, data_dir))


def publish_report_lines(report: DataFrame, output_path: str) -> DataFrame:
    """Publish and return report lines in the streaming job's format, partitioned by language and sorted by time."""
    lines = materialize(
        report.select("lang", "window_end", format_report_line().alias("line"))
    )
    sorted_lines = lines.orderBy("lang", "window_end").select("lang", "line")
    VersionedOutput(report.sparkSession, output_path).publish(
        sorted_lines.write.partitionBy("lang").text
    )
    return lines


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main report as text lines in the streaming job's format."""
    return publish_report_lines(
        sentiment_report(spark, data_dir), new_scratch_path(spark, "report-lines")
    )


def build_weighted_report(
    posts: DataFrame, lexicon: Lexicon, window: SlidingWindow = SLIDING_MINUTE
) -> DataFrame:
    """Build the report for all posts, with both per-delivery and distinct-pair metrics."""
    report = window_report(
        scored_tags(posts, lexicon), "received_at", window, count_posts=True
    )
    return report.select(
        "lang", "window_end", "n_posts", "weighted_score", "n_pairs", "score_sum"
    )


def weighted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-minute sliding-window report, counting every delivery."""
    return build_weighted_report(*read_posts_and_lexicon(spark, data_dir))


def long_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with a one-hour window and a five-second slide, for low-volume languages."""
    sliding_hour = SlidingWindow(length_seconds=HOUR)
    return build_weighted_report(
        *read_posts_and_lexicon(spark, data_dir), sliding_hour
    ).drop("weighted_score")


def build_topic_report(
    posts: DataFrame,
    lexicon: Lexicon,
    track_terms: DataFrame,
    window: SlidingWindow = SLIDING_MINUTE,
) -> DataFrame:
    """Report on all tracked topics in one pass; a delivery counts once for each topic it mentions."""
    topic_posts = explode_topics(
        TermTable(track_terms).with_matches(scored_tags(posts, lexicon))
    )
    report = window_report(
        topic_posts, "received_at", window, keys=["topic", "lang"], count_posts=True
    )
    return report.select(
        "topic", "lang", "window_end", "n_posts", "n_pairs", "score_sum"
    )


def topic_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-minute sliding-window report for every tracked topic."""
    return build_topic_report(
        *read_posts_and_lexicon(spark, data_dir),
        read_table(spark, data_dir, "track_terms")
    )


def rank_window_pairs(
    posts: DataFrame, lexicon: Lexicon, window: SlidingWindow = SLIDING_MINUTE
) -> DataFrame:
    """Rank all pairs per language and window, with no top-k limit."""
    counts = pair_counts(scored_tags(posts, lexicon), "received_at", window)
    ranked = with_row_number(counts, RANKING_KEY, pair_order(), "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def rank_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rank of every score-hashtag pair per one-minute sliding window."""
    return rank_window_pairs(*read_posts_and_lexicon(spark, data_dir))


def rank_tracked_pairs(
    posts: DataFrame,
    lexicon: Lexicon,
    terms: Sequence[str] = TRACKED_TERMS,
    window: SlidingWindow = SLIDING_MINUTE,
) -> DataFrame:
    """Compute the batch equivalent of the streaming rankings for posts that mention ``terms``."""
    counts = pair_counts(
        filter_tracked_posts(scored_tags(posts, lexicon), terms), "received_at", window
    )
    return rank_top_pairs(materialize(counts, columnar=True))


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top score-hashtag pairs in stored posts, per language and one-minute sliding window."""
    return rank_tracked_pairs(*read_posts_and_lexicon(spark, data_dir))
