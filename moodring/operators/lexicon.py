"""Sentiment lexicon built from the word lists, with one weight per language and word.

Entries are matched exactly. A stop word has weight 0 even if it is also listed as positive or
negative, and positive takes precedence over negative.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.text import is_plain_word
from moodring.operators.posts import SCORED_LANGUAGES
from moodring.operators.words import WordTable
from moodring.sinks.versions import VersionedOutput
from moodring.sources.tables import is_table, read_table, read_table_at
from moodring.sources.word_lists import KINDS, read_word_lists


def aggregate_memberships(entries: DataFrame) -> DataFrame:
    """Aggregate ``(lang, kind, word)`` rows to ``is_stop``, ``is_pos`` and ``is_neg`` flags per language and word."""
    valid_entries = entries.filter(
        F.col("kind").isin(*KINDS) & F.col("word").isNotNull()
    )
    flags = [F.bool_or(F.col("kind") == kind).alias(f"is_{kind}") for kind in KINDS]
    return valid_entries.groupBy("lang", "word").agg(*flags)


def polarity() -> Column:
    """Return +1, -1 or 0 from the ``aggregate_memberships`` flags, ignoring the stop list."""
    return F.when(F.col("is_pos"), 1).when(F.col("is_neg"), -1).otherwise(0)


def word_weight() -> Column:
    """Return a word's score contribution per occurrence, from the ``aggregate_memberships`` flags."""
    return F.when(F.col("is_stop"), 0).otherwise(polarity())


class Lexicon:
    """The active word lists and the feed languages they apply to.

    ``entries`` has the columns ``lang``, ``kind`` and ``word``; a missing list is treated as empty.
    ``languages`` maps feed language codes to word list language codes.
    """

    def __init__(
        self, entries: DataFrame, languages: Mapping[str, str] = SCORED_LANGUAGES
    ):
        self.entries = entries
        self.languages = dict(languages)
        self.list_languages = list(dict.fromkeys(languages.values()))

    def weights(self, plain_only: bool = True) -> DataFrame:
        """Return ``(lang, word, weight)`` for the listed words. The weight is 0 for stop words and no others."""
        filtered = self.entries.filter(F.col("lang").isin(self.list_languages))
        if plain_only:
            filtered = filtered.filter(is_plain_word(F.col("word")))
        return aggregate_memberships(filtered).select(
            "lang", "word", word_weight().alias("weight")
        )

    @cached_property
    def table(self) -> WordTable:
        """Lazily loaded lookup table of plain word weights."""
        return WordTable(self.weights(), "weight")

    @cached_property
    def polar_table(self) -> WordTable:
        """Like ``table``, but without stop words, which are the most frequent words and do not affect scores."""
        return WordTable(self.weights().filter(F.col("weight") != 0), "weight")


def load_lexicon(spark: SparkSession, path: str) -> Lexicon:
    """Load the word lists from a directory of list files, a published lexicon, or a table named ``*.parquet``.

    Raises ``ValueError`` if the path has no entries, since every post would score 0.
    """
    if is_table(path):
        entries = read_table_at(spark, path, "word_lists")
    elif versions := VersionedOutput(spark, path).folders():
        entries = _read_published_entries(spark, versions[-1].path)
    else:
        entries = read_word_lists(spark, path)
    if entries.filter(F.col("kind").isin(*KINDS)).isEmpty():
        raise ValueError(f"{path} holds no word list")
    return Lexicon(entries)


def _read_published_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read a published lexicon and unpivot its ``aggregate_memberships`` flags to ``(lang, kind, word)`` rows."""
    flags_ddl = ", ".join(f"is_{kind} BOOLEAN" for kind in KINDS)
    kinds = F.array_compact(
        F.array(*(F.when(F.col(f"is_{kind}"), kind) for kind in KINDS))
    )
    table = spark.read.schema(f"lang STRING, word STRING, {flags_ddl}").parquet(path)
    return table.select("lang", F.explode(kinds).alias("kind"), "word")


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Read the lexicon from the ``word_lists`` table in ``data_dir``."""
    return Lexicon(read_table(spark, data_dir, "word_lists"))


def read_posts_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lexicon]:
    """Read the posts and the lexicon, the inputs to most jobs, from ``data_dir``."""
    return read_table(spark, data_dir, "posts"), read_lexicon(spark, data_dir)
