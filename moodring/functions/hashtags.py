"""Hashtag extraction from raw post text, preserving case and punctuation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashtags(text: Column | str) -> Column:
    """Return the space-separated tokens that start with '#', in order and including duplicates."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit("#(?<![^ ]#)[^ ]*"), 0
    )


def distinct_hashtags(text: Column | str) -> Column:
    """Return the distinct hashtags in the text."""
    return F.array_distinct(hashtags(text))


def has_hashtag(text: Column | str) -> Column:
    """Check whether the text contains a hashtag without extracting it. Return null for null input."""
    return F.startswith(text, F.lit("#")) | F.contains(text, F.lit(" #"))


def most_frequent_tag(tags: Column) -> Column:
    """Return the most frequent element of ``tags``, breaking ties by first occurrence; null if empty."""
    # Fast path: the first tag is the result unless another tag is repeated, which is rare.
    first_tag = F.get(tags, 0)
    other_tags = F.array_remove(tags, first_tag)
    use_first_tag = (F.size(tags) <= 2) | (
        F.size(F.array_distinct(other_tags)) == F.size(other_tags)
    )
    return F.when(use_first_tag, first_tag).otherwise(_most_frequent_by_sort(tags))


def _most_frequent_by_sort(tags: Column) -> Column:
    """Sort by tag and descending position, then find the tag with the maximum (count, -position) in one pass."""
    occurrences = F.transform(
        tags,
        lambda tag, position: F.struct(
            tag.alias("tag"), (-position).alias("earliness")
        ),
    )
    empty_run = F.expr("named_struct('n', 0, 'earliness', 0, 'tag', '')")

    def accumulate(acc: Column, occurrence: Column) -> Column:
        run_length = F.when(occurrence.tag == acc.run.tag, acc.run.n + 1).otherwise(1)
        run = F.struct(
            run_length.alias("n"),
            occurrence.earliness.alias("earliness"),
            occurrence.tag.alias("tag"),
        )
        return F.struct(run.alias("run"), F.greatest(run, acc.best).alias("best"))

    initial = F.struct(empty_run.alias("run"), empty_run.alias("best"))
    return F.aggregate(F.sort_array(occurrences), initial, accumulate).best.tag
