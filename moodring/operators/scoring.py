"""Sentiment scoring. A score is the sum of lexicon weights over all word occurrences; null text scores 0.

The ``with_`` functions add columns to rows whose ``lang`` is already mapped to a word list code.
The ``score_`` and ``scored_`` functions take raw posts from the feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.functions.hashtags import has_hashtag, hashtags, most_frequent_tag
from moodring.functions.text import lowercase_tokens, plain_words
from moodring.operators.lexicon import Lexicon
from moodring.operators.posts import (
    deduplicate_posts,
    filter_scored_languages,
    lexicon_language,
)
from moodring.operators.rows import with_columns_computed_once
from moodring.operators.words import ValueLookup


def total_weight(words: Column, get_weight: ValueLookup) -> Column:
    """Sum the weights of ``words``, treating missing weights as 0."""
    return F.aggregate(
        words, F.lit(0), lambda acc, word: acc + F.coalesce(get_weight(word), F.lit(0))
    )


def with_score(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the ``score`` of ``text``. If ``lang`` is null, the score is null and the text is not tokenized."""
    words = lowercase_tokens("text")
    bound, get_weight = lexicon.polar_table.bind(df, words)
    score = F.when(F.col("lang").isNotNull(), total_weight(words, get_weight))
    return with_columns_computed_once(bound, score=score).select(*df.columns, "score")


def with_score_and_counts(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` and the word counts ``n_words`` (excluding stop words), ``n_positive`` and ``n_negative``."""
    words = plain_words("text")
    bound, get_weight = lexicon.table.bind(df, words)
    weighted = with_columns_computed_once(
        bound, _weights=F.transform(words, get_weight)
    )

    def count_excluding(weight: int) -> Column:
        return F.size(F.array_remove("_weights", weight))

    n_positive, n_negative = (
        F.size("_weights") - count_excluding(weight) for weight in (1, -1)
    )
    return weighted.select(
        *df.columns,
        count_excluding(0).alias("n_words"),
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        (n_positive - n_negative).alias("score"),
    )


def with_meaningful_words(
    df: DataFrame, lexicon: Lexicon, words: Column | None = None
) -> DataFrame:
    """Add ``words``: the plain words in text order, with stop words removed.

    Pass ``words`` if the text has already been tokenized into plain words.
    """
    words = plain_words("text") if words is None else words
    bound, get_weight = lexicon.table.bind(df, words)
    non_stop_words = F.filter(words, lambda word: ~get_weight(word).eqNullSafe(0))
    return with_columns_computed_once(bound, words=non_stop_words).select(
        *df.columns, "words"
    )


def with_score_and_unlisted_words(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` and ``words``: the plain words missing from the language's lexicon, in text order.

    Both columns are null if ``lang`` is null.
    """
    tokenized = with_columns_computed_once(
        df, _plain=F.when(F.col("lang").isNotNull(), plain_words("text"))
    )
    bound, get_weight = lexicon.table.bind(tokenized, F.col("_plain"))
    unlisted = F.filter("_plain", lambda word: get_weight(word).isNull())
    scored = with_columns_computed_once(
        bound, score=total_weight(F.col("_plain"), get_weight), words=unlisted
    )
    return scored.select(*df.columns, "score", "words")


def with_main_hashtag(df: DataFrame) -> DataFrame:
    """Add the text's most frequent ``hashtag``, breaking ties by first occurrence; null if there is none."""
    tagged = with_columns_computed_once(df, _tags=hashtags("text"))
    return with_columns_computed_once(
        tagged, hashtag=most_frequent_tag(F.col("_tags"))
    ).drop("_tags")


def filter_tagged_opinions(scored: DataFrame) -> DataFrame:
    """Keep the rows included in the report (non-zero score, at least one hashtag) and add the main ``hashtag``."""
    return with_main_hashtag(scored.filter(has_hashtag("text") & (F.col("score") != 0)))


def score_deliveries(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score every delivery in a scored language, and drop the others."""
    return with_score(filter_scored_languages(posts, lexicon.languages), lexicon)


def score_deliveries_or_null(
    posts: DataFrame, lexicon: Lexicon, where: Column | None = None
) -> DataFrame:
    """Score all deliveries, with null ``lang`` and ``score`` for unscored languages and rows that fail ``where``."""
    return with_score(
        posts.withColumn("lang", lexicon_language(lexicon.languages, where)), lexicon
    )


def score_first_deliveries(
    posts: DataFrame, lexicon: Lexicon, where: Column | None = None
) -> DataFrame:
    """Return each post's first delivery, with ``lang`` and ``score`` from ``score_deliveries_or_null``."""
    codes = F.lit(lexicon.list_languages)
    # Encode the language as an integer: aggregating a string makes Spark sort on both sides of the shuffle.
    encoded = score_deliveries_or_null(posts, lexicon, where).withColumn(
        "lang", F.array_position(codes, F.col("lang"))
    )
    return deduplicate_posts(encoded).withColumn(
        "lang", F.get(codes, F.col("lang").cast("int") - 1)
    )


def scored_posts(
    posts: DataFrame, lexicon: Lexicon, where: Column | None = None
) -> DataFrame:
    """Score each post's first delivery, keeping it only if it is in a scored language and matches ``where``.

    Unlike a downstream filter, ``where`` avoids scoring the deliveries that do not match.
    """
    return score_first_deliveries(posts, lexicon, where).filter(
        F.col("score").isNotNull()
    )


def scored_tags(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the deliveries included in the report, with ``score`` and the main ``hashtag``."""
    return filter_tagged_opinions(
        score_deliveries(posts.filter(has_hashtag("text")), lexicon)
    )


def sentiment_counts() -> list[Column]:
    """Return the aggregate expressions ``n_positive`` and ``n_negative``, which count rows by the sign of ``score``."""
    score = F.col("score")
    return [
        F.count_if(score > 0).alias("n_positive"),
        F.count_if(score < 0).alias("n_negative"),
    ]
