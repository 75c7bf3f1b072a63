"""Score the live feed upstream of windows and other stateful operators.

Scoring always runs on a micro-batch, so a job's sources and state do not depend on the size of the lexicon,
which can therefore grow or shrink between runs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from moodring.operators.lexicon import Lexicon
from moodring.operators.posts import filter_tracked_posts
from moodring.operators.scoring import score_deliveries, scored_tags
from moodring.streaming.feed_clock import reduce_with_watermark
from moodring.streaming.run import LiveRun


def make_tracked_post_scorer(
    lexicon: Lexicon, terms: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps tracked, non-neutral deliveries and adds their ``score`` and main ``hashtag``."""
    return lambda posts_df: scored_tags(filter_tracked_posts(posts_df, terms), lexicon)


def stream_watermarked_scores(
    feed: DataFrame, run: LiveRun, lexicon: Lexicon, step_seconds: int
) -> DataFrame:
    """Stream the ``lang`` and ``score`` of scored deliveries, for windows ending at multiples of ``step_seconds``."""
    schema = "lang STRING, score INT"
    return reduce_with_watermark(
        feed,
        run,
        step_seconds,
        lambda posts_df: score_deliveries(posts_df, lexicon),
        schema,
    )


def stream_watermarked_pairs(
    feed: DataFrame, run: LiveRun, lexicon: Lexicon, step_seconds: int
) -> DataFrame:
    """Like ``stream_watermarked_scores``, but keep non-neutral deliveries with a hashtag and add the main ``hashtag``."""
    schema = "lang STRING, score INT, hashtag STRING"
    return reduce_with_watermark(
        feed, run, step_seconds, lambda posts_df: scored_tags(posts_df, lexicon), schema
    )
