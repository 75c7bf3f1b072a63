"""Per-post results: words, scores, hashtags, term matches and the one-line export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.formats import sentiment_label
from moodring.functions.hashtags import has_hashtag, hashtags, most_frequent_tag
from moodring.functions.text import plain_words, tokens, without_line_feeds
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.posts import deduplicate_posts, filter_scored_languages
from moodring.operators.rows import with_columns_computed_once, repeat_rows
from moodring.operators.scoring import with_meaningful_words, with_score_and_counts
from moodring.operators.terms import TermTable
from moodring.operators.words import sum_word_values
from moodring.sinks.versions import VersionedOutput
from moodring.sources.tables import read_table, read_tables
from moodring.workspace import new_scratch_path, snapshot


def tokenize_posts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokenize each delivery, remove stop words and drop deliveries with no words left."""
    scorable = filter_scored_languages(posts, lexicon.languages)
    tokenized = with_columns_computed_once(
        scorable, n_tokens=F.size(tokens("text")), plain=plain_words("text")
    )
    filtered = with_meaningful_words(tokenized, lexicon, F.col("plain")).filter(
        F.size("words") > 0
    )
    return filtered.select(
        "post_id", "lang", "n_tokens", F.size("plain").alias("n_words"), "words"
    )


def meaningful_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's lowercased plain words, excluding stop words."""
    return tokenize_posts(*read_posts_and_lexicon(spark, data_dir))


def compute_score_breakdown(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score and label every delivery in a scored language, including the underlying word counts."""
    scored = with_score_and_counts(
        filter_scored_languages(posts, lexicon.languages), lexicon
    )
    label = sentiment_label(F.col("score")).alias("label")
    return scored.select(
        "post_id", "lang", "n_words", "n_positive", "n_negative", "score", label
    )


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's score, sentiment label and word counts."""
    return compute_score_breakdown(*read_posts_and_lexicon(spark, data_dir))


def score_by_join(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score deliveries against a lexicon of any size and keep the non-neutral ones.

    The lexicon stays distributed. Words are joined to it and only sums are shuffled back, so the
    post text is never shuffled.
    """
    weight = F.col("weight")
    sums = sum_word_values(
        filter_scored_languages(posts, lexicon.languages),
        plain_words("text"),
        snapshot(lexicon.weights()),
        by=["lang"],
        ids=["post_id", "received_at"],
        n_words=(~weight.eqNullSafe(0)).cast("int"),
        score=weight,
    )
    per_copy = [
        (F.col(name) / F.col("n_copies")).cast("int").alias(name)
        for name in ("n_words", "score")
    ]
    return repeat_rows(
        sums.filter(F.col("score") != 0).select(
            "post_id", "lang", *per_copy, "n_copies"
        ),
        "n_copies",
    )


def large_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-neutral deliveries scored against the lexicon that is too large for one machine."""
    posts, entries = read_tables(spark, data_dir, "posts", "large_word_lists")
    return score_by_join(posts, Lexicon(entries))


def select_main_hashtags(posts: DataFrame) -> DataFrame:
    """Extract the hashtags of each delivery that has any, and select the most frequent one."""
    tagged = with_columns_computed_once(
        posts.filter(has_hashtag("text")), hashtags=hashtags("text")
    )
    with_main_tag = with_columns_computed_once(
        tagged, hashtag=most_frequent_tag(F.col("hashtags"))
    )
    n_uses = F.size("hashtags") - F.size(F.array_remove("hashtags", F.col("hashtag")))
    n_distinct = F.size(F.array_distinct("hashtags"))
    return with_main_tag.select(
        "post_id",
        "hashtags",
        n_distinct.alias("n_distinct"),
        "hashtag",
        n_uses.alias("n_uses"),
    )


def main_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's hashtags and its most frequent hashtag."""
    return select_main_hashtags(read_table(spark, data_dir, "posts"))


def match_topics(posts: DataFrame, track_terms: DataFrame) -> DataFrame:
    """Return one row per post and matched topic, with the number of matching terms."""
    matched = deduplicate_posts(TermTable(track_terms).with_matches(posts)).select(
        "post_id", F.inline("matches")
    )
    return matched.groupBy("post_id", "topic").agg(
        F.count("*").cast("int").alias("n_terms"),
        F.min("term_id").alias("first_term_id"),
    )


def track_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked topics that each post mentions."""
    return match_topics(*read_tables(spark, data_dir, "posts", "track_terms"))


def export_one_line_texts(posts: DataFrame, output_path: str) -> DataFrame:
    """Publish ``<post_id> TAB <text without line feeds>`` lines and return the exported records."""
    flattened = posts.filter(F.col("text").isNotNull()).withColumn(
        "flat_text", without_line_feeds("text")
    )
    lines = flattened.select(F.concat_ws("\t", "post_id", "flat_text"))
    VersionedOutput(posts.sparkSession, output_path).publish(lines.write.text)
    n_removed = F.octet_length("text") - F.octet_length("flat_text")
    return flattened.select(
        "post_id", "lang", "flat_text", n_removed.alias("n_removed")
    )


def one_line_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export post texts one per line, with line feeds removed."""
    return export_one_line_texts(
        read_table(spark, data_dir, "posts"), new_scratch_path(spark, "text-export")
    )
