"""Count occurrences and distinct posts per word.

A plain distinct count of ``post_id`` would shuffle a row for every word of every post. That is only
needed for the few posts with duplicate deliveries; all other posts are aggregated map-side, in the
task that tokenises their text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.operators.joins import lookup_join
from moodring.operators.rows import with_columns_computed_once
from moodring.workspace import snapshot


def mark_duplicates(posts: DataFrame) -> DataFrame:
    """Add ``repeated_id``, set to ``post_id`` for duplicated posts and null otherwise."""
    duplicates = posts.groupBy("post_id").count().filter(F.col("count") > 1)
    duplicate_ids = duplicates.select("post_id", F.col("post_id").alias("repeated_id"))
    return lookup_join(posts, snapshot(duplicate_ids), ["post_id"])


def count_word_occurrences(marked_posts: DataFrame, words: Column) -> DataFrame:
    """Aggregate ``words`` over the output of ``mark_duplicates`` into ``(lang, word, n_uses, n_posts)``."""
    with_sorted_words = with_columns_computed_once(
        marked_posts, words=F.sort_array(words)
    )
    occurrences = with_sorted_words.select(
        "*", F.posexplode("words").alias("position", "word")
    )
    is_first_in_row = ~F.col("word").eqNullSafe(F.get("words", F.col("position") - 1))
    counts = occurrences.groupBy("lang", "word", "repeated_id").agg(
        F.count("*").alias("n_uses"), F.count_if(is_first_in_row).alias("n_rows")
    )
    n_posts = F.when(F.col("repeated_id").isNull(), F.col("n_rows")).otherwise(1)
    return counts.groupBy("lang", "word").agg(
        F.sum("n_uses").alias("n_uses"), F.sum(n_posts).alias("n_posts")
    )
