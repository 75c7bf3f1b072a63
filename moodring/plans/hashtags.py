"""Per-hashtag volume, sentiment and trend metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodring.functions.clock import HOUR, time_bucket, tick_start
from moodring.functions.hashtags import distinct_hashtags, has_hashtag, hashtags
from moodring.functions.text import lowercase_tokens
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.ordering import top_k_per_group
from moodring.operators.posts import filter_scored_languages, language_or_unknown
from moodring.operators.rows import with_columns_computed_once
from moodring.operators.scoring import scored_posts, total_weight, with_main_hashtag
from moodring.sources.tables import read_table


def count_hashtags(posts: DataFrame) -> DataFrame:
    """Count occurrences, distinct posts and distinct authors per language and hashtag, over all deliveries."""
    occurrences = posts.select(
        language_or_unknown(),
        F.explode(hashtags("text")).alias("hashtag"),
        "post_id",
        "user_id",
        "created_at",
    )
    return occurrences.groupBy("lang", "hashtag").agg(
        F.count("*").alias("n_uses"),
        F.count_distinct("post_id").alias("n_posts"),
        F.count_distinct("user_id").alias("n_authors"),
        F.min("created_at").alias("first_used"),
        F.max("created_at").alias("last_used"),
    )


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occurrence, post and author counts per language and hashtag."""
    return count_hashtags(read_table(spark, data_dir, "posts"))


def _explode_scored_hashtags(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Explode each scored post into one row per distinct ``hashtag``."""
    tagged = scored_posts(
        posts.withColumn("tags", distinct_hashtags("text")),
        lexicon,
        where=has_hashtag("text"),
    )
    return tagged.withColumn("hashtag", F.explode("tags"))


def compare_languages(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each hashtag's post count and mean score, pivoted by language.

    ``controversy`` ranges from 0, when all non-neutral posts have the same sign, to 1 for an even split.
    """
    score = F.col("score")
    scores_by_lang = {
        lang: F.when(F.col("lang") == lang, score) for lang in lexicon.list_languages
    }
    n_minority = F.least(F.count_if(score > 0), F.count_if(score < 0))
    by_hashtag = _explode_scored_hashtags(posts, lexicon).groupBy("hashtag")
    return by_hashtag.agg(
        *(
            F.count(scores).alias(f"n_{lang}")
            for lang, scores in scores_by_lang.items()
        ),
        *(
            F.avg(scores).alias(f"mean_{lang}")
            for lang, scores in scores_by_lang.items()
        ),
        F.try_divide(2 * n_minority, F.count_if(score != 0)).alias("controversy"),
    )


def hashtag_sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's sentiment per language and its controversy score."""
    return compare_languages(*read_posts_and_lexicon(spark, data_dir))


def explain_hashtag_scores(
    posts: DataFrame, lexicon: Lexicon, n_words: int = 5
) -> DataFrame:
    """Return the most frequent positive and negative words in the deliveries of each main hashtag."""
    words = lowercase_tokens("text")
    tagged = filter_scored_languages(
        posts.filter(has_hashtag("text")), lexicon.languages
    )
    bound, weight_of = lexicon.polar_table.bind(tagged, words)
    matched = with_columns_computed_once(
        bound, words=F.filter(words, lambda word: weight_of(word).isNotNull())
    )
    non_neutral = with_main_hashtag(
        matched.filter(total_weight(F.col("words"), weight_of) != 0)
    )
    by_word = non_neutral.withColumn("word", F.explode("words")).groupBy(
        "lang", "hashtag", "word"
    )
    counts = by_word.agg(
        F.count("*").alias("n_uses"),
        F.sum(weight_of(F.col("word"))).alias("contribution"),
    )
    # Skew is bounded after aggregation: even the hottest hashtag has at most one row per lexicon entry.
    totals = counts.withColumn(
        "score_total", F.sum("contribution").over(Window.partitionBy("lang", "hashtag"))
    )
    top_words = top_k_per_group(
        totals, ["lang", "hashtag"], [F.desc("n_uses"), "word"], n_words
    )
    return top_words.select(
        "lang", "hashtag", "rank", "word", "n_uses", "contribution", "score_total"
    )


def hashtag_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lexicon words that most often contribute to each main hashtag's score."""
    return explain_hashtag_scores(*read_posts_and_lexicon(spark, data_dir))


def find_trends(
    posts: DataFrame, lexicon: Lexicon, top_k: int = 10, min_posts: int = 3
) -> DataFrame:
    """Rank hashtags within each language and hour by hour-over-hour growth."""
    n_posts, hour = F.col("n_posts"), F.col("hour")
    by_hour = _explode_scored_hashtags(posts, lexicon).groupBy(
        "lang", "hashtag", time_bucket("created_at", HOUR).alias("hour")
    )
    hourly = by_hour.agg(
        F.count("*").alias("n_posts"), F.avg("score").alias("mean_score")
    )
    window = Window.partitionBy("lang", "hashtag").orderBy(hour)
    n_before = F.when(
        F.lag(hour).over(window) == hour - 1, F.lag(n_posts).over(window)
    ).otherwise(0)
    rising = hourly.withColumn("n_before", n_before).filter(
        (n_posts >= min_posts) & (n_posts > F.col("n_before"))
    )
    with_growth = rising.withColumn("growth", (n_posts + 1) / (F.col("n_before") + 1))
    ranked = top_k_per_group(
        with_growth,
        ["lang", "hour"],
        [F.desc("growth"), n_posts.desc(), "hashtag"],
        top_k,
    )
    output_cols = ["rank", "hashtag", "n_posts", "n_before", "growth", "mean_score"]
    return ranked.select(
        "lang", tick_start(hour, HOUR).alias("hour_start"), *output_cols
    )


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing hashtags per language and hour."""
    return find_trends(*read_posts_and_lexicon(spark, data_dir))
