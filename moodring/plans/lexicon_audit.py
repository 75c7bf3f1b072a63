"""Evaluate lexicon quality and identify missing words."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodring.functions.formats import sentiment_label
from moodring.functions.text import (
    is_plain_word,
    lenient_words,
    lowercase_tokens,
    plain_words,
)
from moodring.operators.joins import lookup_join
from moodring.operators.labels import with_gold_label
from moodring.operators.lexicon import (
    Lexicon,
    aggregate_memberships,
    read_posts_and_lexicon,
    word_weight,
)
from moodring.operators.posts import (
    deduplicate_posts,
    filter_scored_languages,
    is_original,
    language_or_unknown,
    lexicon_language,
)
from moodring.operators.rows import with_columns_computed_once
from moodring.operators.scoring import (
    score_deliveries,
    scored_posts,
    sentiment_counts,
    total_weight,
    with_score_and_unlisted_words,
)
from moodring.operators.vocabulary import count_word_occurrences, mark_duplicates
from moodring.operators.words import WordTable
from moodring.sources.tables import read_table
from moodring.sources.word_lists import KINDS
from moodring.workspace import materialize, snapshot


def count_words(posts: DataFrame) -> DataFrame:
    """Count plain words for every language in the feed, over all deliveries and including stop words."""
    flagged = mark_duplicates(posts.select("post_id", language_or_unknown(), "text"))
    counts = materialize(count_word_occurrences(flagged, plain_words("text")))
    totals = snapshot(counts.groupBy("lang").agg(F.sum("n_uses").alias("total")))
    return (
        lookup_join(counts, totals, ["lang"])
        .withColumn("share", F.col("n_uses") / F.col("total"))
        .drop("total")
    )


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's vocabulary with occurrence counts, post counts and relative frequencies."""
    return count_words(read_table(spark, data_dir, "posts"))


def profile_word_lists(entries: DataFrame) -> DataFrame:
    """Count each list's entries, distinct words, matchable words and words overridden by a higher-precedence list."""
    words = (
        entries.filter(F.col("kind").isin(*KINDS))
        .groupBy("lang", "word", "kind")
        .count()
    )
    precedence = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    ranked = words.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("lang", "word").orderBy(precedence)),
    )
    matchable = is_plain_word(F.col("word"))
    return ranked.groupBy("lang", "kind").agg(
        F.sum("count").alias("n_entries"),
        F.count("*").alias("n_distinct"),
        F.count_if(matchable).alias("n_matchable"),
        F.count_if(matchable & (F.col("rank") > 1)).alias("n_overruled"),
        F.count_if(matchable & (F.col("rank") == 1)).alias("n_effective"),
    )


def lexicon_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each word list's size, duplicates and unmatchable or overridden entries."""
    return profile_word_lists(read_table(spark, data_dir, "word_lists"))


def compute_lexicon_usage(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute occurrences and total score contribution per positive or negative entry, including unused ones."""
    sentiment_words = aggregate_memberships(lexicon.entries).filter(
        F.col("is_pos") | F.col("is_neg")
    )
    entries = sentiment_words.select("lang", "word", word_weight().alias("weight"))
    flagged = mark_duplicates(filter_scored_languages(posts, lexicon.languages))
    tokens = lowercase_tokens("text")
    bound, weight_of = WordTable(
        entries.filter(is_plain_word(F.col("word"))), "weight"
    ).bind(flagged, tokens)
    counts = count_word_occurrences(
        bound, F.filter(tokens, lambda token: weight_of(token).isNotNull())
    )
    usage = entries.join(counts, ["lang", "word"], "left").fillna(0)
    return usage.withColumn("contribution", F.col("n_uses") * F.col("weight")).drop(
        "weight"
    )


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score contribution of each positive or negative lexicon entry."""
    return compute_lexicon_usage(*read_posts_and_lexicon(spark, data_dir))


def compare_tokenization_rules(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Cross-tabulate delivery labels under strict and lenient (punctuation- and accent-tolerant) tokenization."""
    words = lenient_words("text")
    all_entries = WordTable(
        lexicon.weights(plain_only=False).filter(F.col("weight") != 0), "weight"
    )
    strict, weight_of = all_entries.bind(score_deliveries(posts, lexicon), words)
    scored = with_columns_computed_once(
        strict, lenient_score=total_weight(words, weight_of)
    )
    by_labels = scored.groupBy(
        "lang",
        sentiment_label(F.col("score")).alias("strict_label"),
        sentiment_label(F.col("lenient_score")).alias("lenient_label"),
    )
    return by_labels.agg(
        F.count("*").alias("n_rows"),
        F.sum("score").alias("strict_total"),
        F.sum("lenient_score").alias("lenient_total"),
    )


def lenient_scoring_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sentiment that strict tokenization misses because of punctuation, line breaks and accents."""
    return compare_tokenization_rules(*read_posts_and_lexicon(spark, data_dir))


def evaluate_against_labels(
    posts: DataFrame, lexicon: Lexicon, post_labels: DataFrame
) -> DataFrame:
    """Build a confusion matrix per language; on the diagonal, the two shares are recall and precision."""
    labelled = scored_posts(with_gold_label(posts, post_labels), lexicon)
    by_classes = labelled.groupBy(
        "lang", "gold", sentiment_label(F.col("score")).alias("predicted")
    )
    confusion_matrix = by_classes.agg(F.count("*").alias("n_posts"))
    shares = {
        f"share_of_{label_col}": F.col("n_posts")
        / F.sum("n_posts").over(Window.partitionBy("lang", label_col))
        for label_col in ("gold", "predicted")
    }
    return confusion_matrix.withColumns(shares)


def lexicon_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lexicon-based predictions with human labels."""
    return evaluate_against_labels(
        *read_posts_and_lexicon(spark, data_dir),
        read_table(spark, data_dir, "post_labels"),
    )


def propose_lexicon_words(
    posts: DataFrame, lexicon: Lexicon, min_posts: int = 10, min_ratio: int = 2
) -> DataFrame:
    """Propose out-of-lexicon words that are at least ``min_ratio`` times as frequent in one class as in the other.

    The classes are original posts with positive and negative scores; frequencies use add-one smoothing.
    """
    originals = posts.withColumn(
        "lang", lexicon_language(lexicon.languages, where=is_original())
    )
    is_polar = F.col("score") != 0
    # Other deliveries are still needed for deduplication, but their words need not be shuffled.
    scored = with_score_and_unlisted_words(originals, lexicon).withColumn(
        "words", F.when(is_polar, F.col("words"))
    )
    non_neutral = deduplicate_posts(scored).filter(is_polar)
    # Add an empty-string sentinel to every post; its counts give the size of each class.
    occurrences = non_neutral.withColumn(
        "word", F.explode(F.array_union("words", F.array(F.lit(""))))
    )
    counts = materialize(occurrences.groupBy("lang", "word").agg(*sentiment_counts()))
    class_totals = (
        counts.filter(F.col("word") == "")
        .drop("word")
        .toDF("lang", "all_positive", "all_negative")
    )
    candidates = counts.filter(
        (F.col("word") != "") & (F.col("n_positive") + F.col("n_negative") >= min_posts)
    )

    positive = (F.col("n_positive") + 1.0) * (F.col("all_negative") + 2)
    negative = (F.col("n_negative") + 1.0) * (F.col("all_positive") + 2)
    kind = F.when(positive >= negative * min_ratio, "pos").when(
        negative >= positive * min_ratio, "neg"
    )
    proposals = lookup_join(candidates, snapshot(class_totals), ["lang"]).filter(
        kind.isNotNull()
    )
    ratio = (positive / negative).alias("ratio")
    return proposals.select(
        "lang", "word", kind.alias("kind"), "n_positive", "n_negative", ratio
    )


def expand_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new positive and negative words based on the sentiment of the posts they occur in."""
    return propose_lexicon_words(*read_posts_and_lexicon(spark, data_dir))
