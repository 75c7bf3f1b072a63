"""Streaming monitors for mood and hashtag activity.

All use built-in aggregate functions, so a hot language or hashtag key is partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    to_epoch_micros,
    from_epoch_micros,
    from_instant,
)
from moodring.operators.lexicon import Lexicon, read_lexicon
from moodring.operators.sketches import HeavyHitters, decode_pair, encode_pair
from moodring.session import session_settings
from moodring.sinks.keyed_table import KeyedTable
from moodring.streaming.replay import replay
from moodring.streaming.run import LiveRun
from moodring.streaming.scoring import (
    stream_watermarked_pairs,
    stream_watermarked_scores,
)

MOOD_MINUTES_SCHEMA = (
    "lang STRING, minute_start TIMESTAMP_NTZ, n_posts BIGINT, mean_score DOUBLE, base_posts BIGINT, "
    "base_mean DOUBLE, base_sd DOUBLE, z DOUBLE, alert STRING"
)
BURSTS_SCHEMA = (
    "lang STRING, hashtag STRING, burst_start TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, n_posts BIGINT, "
    "score_total BIGINT"
)
DECAYED_MOODS_SCHEMA = (
    "lang STRING, hashtag STRING, last_seen TIMESTAMP_NTZ, activity DOUBLE, positive_mass DOUBLE, "
    "negative_mass DOUBLE"
)
HEAVY_PAIRS_SCHEMA = "lang STRING, hour_start TIMESTAMP_NTZ, score INT, hashtag STRING, approx_posts BIGINT, total_posts BIGINT"

# 2**960 fits in a double with headroom for summation, and 2**-960 is close to the smallest representable value.
_HALF_LIVES_PER_ERA = 960


def start_mood_alerts(
    feed: DataFrame,
    run: LiveRun,
    lexicon: Lexicon,
    base_minutes: int = 60,
    min_base_posts: int = 20,
    threshold: float = 2.576,
) -> None:
    """Run a z-test on each language's per-minute mean score against the preceding ``base_minutes``.

    Writes every minute to ``minutes``, and those whose absolute z-score exceeds ``threshold`` also to
    ``alerts``. The default threshold corresponds to a two-sided test at the 1% significance level.
    """
    sums = _compute_minute_and_baseline_sums(
        stream_watermarked_scores(feed, run, lexicon, MINUTE), base_minutes
    )
    base_posts = F.col("base_posts")
    base_total = F.col("base_total")
    # Use exact integer arithmetic so that identical scores give a standard deviation of exactly 0.
    variance_numerator = (
        base_posts.cast("decimal(19,0)") * F.col("base_squares")
        - base_total.cast("decimal(19,0)") * base_total
    )
    stats = sums.select(
        "lang",
        "minute_start",
        "n_posts",
        (F.col("total") / F.col("n_posts")).alias("mean_score"),
        base_posts,
        F.try_divide(base_total, base_posts).alias("base_mean"),
        F.try_divide(F.sqrt(variance_numerator), base_posts).alias("base_sd"),
    )
    scaled_mean_diff = (F.col("mean_score") - F.col("base_mean")) * F.sqrt("n_posts")
    z_scores = stats.withColumn(
        "z",
        F.when(base_posts >= min_base_posts, F.try_divide(scaled_mean_diff, "base_sd")),
    )
    alert = (
        F.when(F.col("z") > threshold, "up")
        .when(F.col("z") < -threshold, "down")
        .otherwise("none")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run.write_batch("minutes", batch_id, batch_df.write.parquet)
        run.write_batch(
            "alerts", batch_id, batch_df.filter(F.col("alert") != "none").write.parquet
        )

    run.each_cached_batch(z_scores.withColumn("alert", alert), "minutes", process_batch)


def _compute_minute_and_baseline_sums(
    scored_df: DataFrame, base_minutes: int
) -> DataFrame:
    """Sum scores per minute, then over a sliding window covering the current minute and its preceding baseline."""
    score = F.col("score").cast("long")
    minute_sums = scored_df.groupBy(
        F.window("event_time", "1 minute").alias("minute"), "lang"
    ).agg(
        F.count("*").alias("n"),
        F.sum(score).alias("total"),
        F.sum(score * score).alias("squares"),
    )
    timestamped_df = minute_sums.withColumns(
        {"start_us": F.unix_micros("minute.start"), "time": F.window_time("minute")}
    )
    sliding_window = F.window("time", f"{base_minutes + 1} minutes", "1 minute")
    windowed_df = timestamped_df.select(
        sliding_window, "lang", "start_us", "n", "total", "squares"
    )
    current_minute_us = F.unix_micros("window.end") - MINUTE * MICROS_PER_SECOND
    is_current_minute = F.col("start_us") == current_minute_us

    def sum_if(condition: Column, col_name: str) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    sums = windowed_df.groupBy("window", "lang").agg(
        sum_if(is_current_minute, "n").alias("n_posts"),
        sum_if(is_current_minute, "total").alias("total"),
        sum_if(~is_current_minute, "n").alias("base_posts"),
        sum_if(~is_current_minute, "total").alias("base_total"),
        sum_if(~is_current_minute, "squares").alias("base_squares"),
    )
    return sums.filter(F.col("n_posts") > 0).withColumn(
        "minute_start", from_epoch_micros(current_minute_us)
    )


def stream_mood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored posts and return each minute's mean score and z-score against the preceding hour."""
    return replay(
        spark, data_dir, start_mood_alerts, read_lexicon(spark, data_dir)
    ).read("minutes", MOOD_MINUTES_SCHEMA)


def start_hashtag_bursts(
    feed: DataFrame, run: LiveRun, lexicon: Lexicon, gap_seconds: int = 300
) -> None:
    """Sessionize posts by main hashtag, appending each session to ``bursts`` once inactivity exceeds ``gap_seconds``."""
    session_window = F.session_window("event_time", f"{gap_seconds} seconds")
    by_session = stream_watermarked_pairs(feed, run, lexicon, step_seconds=1).groupBy(
        "lang", "hashtag", session_window
    )
    bursts = by_session.agg(
        F.min("received_at").alias("burst_start"),
        F.max("received_at").alias("last_seen"),
        F.count("*").alias("n_posts"),
        F.sum("score").alias("score_total"),
    )
    # Without this setting, session windows shuffle every row of a hot hashtag to one task.
    with session_settings(
        run.spark,
        {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"},
    ):
        run.append_table(bursts.drop("session_window"), "bursts")


def stream_hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored posts and return each main hashtag's activity bursts."""
    return replay(
        spark, data_dir, start_hashtag_bursts, read_lexicon(spark, data_dir)
    ).read("bursts", BURSTS_SCHEMA)


def _get_latest_moods(moods: DataFrame) -> DataFrame:
    """Return the latest row per language and hashtag; each new post increases ``last_seen`` or else ``activity``."""
    latest = F.max(
        F.struct("last_seen", "activity", "positive_mass", "negative_mass")
    ).alias("latest")
    return (
        moods.groupBy("lang", "hashtag")
        .agg(latest)
        .select("lang", "hashtag", "latest.*")
    )


def decayed_mood_table(run: LiveRun) -> KeyedTable:
    """Return the mood table maintained by ``start_decayed_moods``."""
    return KeyedTable(
        run.spark, run.path("moods"), DECAYED_MOODS_SCHEMA, _get_latest_moods
    )


def start_decayed_moods(
    feed: DataFrame, run: LiveRun, lexicon: Lexicon, half_life_seconds: int = HOUR
) -> None:
    """Maintain each main hashtag's exponentially decayed mood as of its latest post.

    Every micro-batch upserts the changed hashtags into ``moods``.

    Uses forward decay (Cormode et al., 2009): weights grow from a fixed landmark, which makes the
    state a plain sum, and are normalized by the latest weight on output. To prevent overflow, sums
    run over sliding windows of two eras with the landmark at the midpoint. Posts that precede a
    window are more than one era old and would have a weight below 1e-288.
    """
    era_seconds = half_life_seconds * _HALF_LIVES_PER_ERA
    decay_window = F.window(
        "event_time", f"{2 * era_seconds} seconds", f"{era_seconds} seconds"
    )
    pairs = stream_watermarked_pairs(feed, run, lexicon, era_seconds)
    windowed_df = pairs.select(decay_window, "lang", "hashtag", "score", "received_at")
    landmark_us = F.unix_micros("window.end") - era_seconds * MICROS_PER_SECOND
    weight = F.pow(
        2.0,
        (to_epoch_micros("received_at") - landmark_us)
        / (half_life_seconds * MICROS_PER_SECOND),
    )
    by_hashtag = windowed_df.withColumn("weight", weight).groupBy(
        "window", "lang", "hashtag"
    )

    def decayed_sum(value: Column) -> Column:
        return F.sum(F.col("weight") * F.greatest(value, F.lit(0))) / F.max("weight")

    moods = by_hashtag.agg(
        F.max("received_at").alias("last_seen"),
        decayed_sum(F.lit(1)).alias("activity"),
        decayed_sum(F.col("score")).alias("positive_mass"),
        decayed_sum(-F.col("score")).alias("negative_mass"),
    )
    full_history_moods = moods.filter(to_epoch_micros("last_seen") >= landmark_us).drop(
        "window"
    )
    run.each_cached_batch(
        full_history_moods, "moods", decayed_mood_table(run).upsert, mode="update"
    )


def stream_decayed_hashtag_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored posts and return each main hashtag's exponentially decayed mood."""
    return decayed_mood_table(
        replay(spark, data_dir, start_decayed_moods, read_lexicon(spark, data_dir))
    ).read()


def start_heavy_pairs(
    feed: DataFrame,
    run: LiveRun,
    lexicon: Lexicon,
    share: float = 0.01,
    tolerance: float = 0.002,
) -> None:
    """Append each hour's heavy-hitter score-hashtag pairs to ``heavy_pairs``.

    The state is one sketch per language and open hourly window; see ``HeavyHitters``.
    """
    sketch = HeavyHitters(share, tolerance)
    by_hour = stream_watermarked_pairs(feed, run, lexicon, HOUR).groupBy(
        F.window("event_time", "1 hour"), "lang"
    )
    hourly_top_pairs = by_hour.agg(
        sketch.top(encode_pair()).alias("top"), F.count("*").alias("total_posts")
    )
    heavy_hitters = hourly_top_pairs.select(
        "*",
        F.inline(sketch.heavy(F.col("top"), F.col("total_posts"))).alias(
            "item", "approx_posts"
        ),
    )
    hour_start = from_instant("window.start").alias("hour_start")
    run.append_table(
        heavy_hitters.select(
            "lang", hour_start, *decode_pair("item"), "approx_posts", "total_posts"
        ),
        "heavy_pairs",
    )


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored posts and return the pairs with at least 1% of their language's hourly count."""
    return replay(
        spark, data_dir, start_heavy_pairs, read_lexicon(spark, data_dir)
    ).read("heavy_pairs", HEAVY_PAIRS_SCHEMA)
