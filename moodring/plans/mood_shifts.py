"""Attribute hour-over-hour sentiment changes to individual words."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import HOUR, time_bucket, tick_start
from moodring.functions.text import lowercase_tokens
from moodring.operators.joins import lookup_join
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.ordering import with_row_number
from moodring.operators.posts import deduplicate_posts, lexicon_language
from moodring.operators.rows import with_columns_computed_once
from moodring.workspace import materialize, snapshot


def decompose_mood_changes(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Decompose each language's hour-over-hour change in mean score into ranked per-word contributions.

    A word's ``shift`` is its polarity times the change in its occurrences per post, so an hour's shifts sum
    to its ``mood_change``. Posts are bucketed by ``created_at``, and both hours must have posts.
    """
    counts = materialize(_count_words_with_previous_hour(posts, lexicon), columnar=True)
    is_word = F.col("word").isNotNull()
    polarity = F.col("polarity")
    hourly_totals = counts.groupBy("lang", "hour").agg(
        F.sum(F.when(~is_word, F.col("n_uses"))).alias("n_posts"),
        F.sum(F.when(~is_word, F.col("n_before"))).alias("n_posts_before"),
        F.sum(polarity * F.col("n_uses")).alias("score"),
        F.sum(polarity * F.col("n_before")).alias("score_before"),
    )
    comparable_hours = snapshot(
        hourly_totals.filter(F.least("n_posts", "n_posts_before") > 0)
    )

    # Integer arithmetic keeps ties exact. Use DECIMAL because the products overflow 64 bits on a high-volume feed.
    n_posts, n_posts_before = (
        F.col(name).cast("DECIMAL(18)") for name in ("n_posts", "n_posts_before")
    )

    def scaled_change(current: str, previous: str) -> Column:
        return (
            F.col(current).cast("DECIMAL(18)") * n_posts_before
            - F.col(previous).cast("DECIMAL(18)") * n_posts
        )

    change = polarity * scaled_change("n_uses", "n_before")
    scale = (n_posts * n_posts_before).cast("double")
    words = lookup_join(
        counts.filter(is_word), comparable_hours, ["lang", "hour"], "inner"
    )
    return with_row_number(
        words, ["lang", "hour"], [F.abs(change).desc(), "word"], "rank"
    ).select(
        "lang",
        tick_start(F.col("hour"), HOUR).alias("hour_start"),
        "word",
        "polarity",
        "n_uses",
        "n_before",
        (change.cast("double") / scale).alias("shift"),
        F.col("rank").cast("int"),
        (scaled_change("score", "score_before").cast("double") / scale).alias(
            "mood_change"
        ),
    )


def _count_words_with_previous_hour(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count ``n_uses`` and ``n_before`` per lexicon word, language and hour; null-word rows hold the post counts."""
    tokens = F.when(F.col("lang").isNotNull(), lowercase_tokens("text"))
    bound, get_weight = lexicon.polar_table.bind(
        posts.withColumn("lang", lexicon_language(lexicon.languages)), tokens
    )
    matched = F.filter(tokens, lambda word: get_weight(word).isNotNull())
    entries = F.transform(
        matched,
        lambda word: F.struct(word.alias("word"), get_weight(word).alias("polarity")),
    )
    deduped = deduplicate_posts(
        with_columns_computed_once(bound, entries=entries)
    ).filter(F.col("lang").isNotNull())
    words = deduped.select(
        "lang",
        time_bucket("created_at", HOUR).alias("hour"),
        F.inline(F.array_append("entries", None)),
    )

    hour = F.col("hour")
    count = F.col("count")
    zero = F.lit(0).cast("long")
    stacked = F.stack(F.lit(2), hour, count, zero, hour + 1, zero, count).alias(
        "hour", "n_uses", "n_before"
    )
    by_word = (
        words.groupBy(*words.columns)
        .count()
        .select("lang", "word", "polarity", stacked)
        .groupBy(*words.columns)
    )
    return by_word.agg(
        F.sum("n_uses").alias("n_uses"), F.sum("n_before").alias("n_before")
    )


def explain_mood_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's contribution to the hourly sentiment change per language."""
    return decompose_mood_changes(*read_posts_and_lexicon(spark, data_dir))
