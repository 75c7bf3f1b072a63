"""Text signals used by the quality rules. All are computed during the scan, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.functions.arrays import bind
from moodring.llm.arrays import merged_spans, total_length
from moodring.llm.corpus import doc_key
from moodring.llm.words import ngram_hashes, or_empty, whitespace_tokens
from moodring.workspace import materialize

# Base rules, which need no labels: a minimum word count and a cap on words in repeated n-grams.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

SYMBOL_PATTERN = "[#*$%&|<>]"

# Each calibrated rule thresholds a ratio, given as (numerator column, denominator column).
RULE_RATIOS = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def compute_text_signals(
    docs: DataFrame, strata: Sequence[str] = ("lang",)
) -> DataFrame:
    """Compute quality signals for every row, materialized for reuse by calibration and filtering.

    Returns ``doc_id``, ``doc_key``, ``stratum`` (a struct of the ``strata`` columns, with null treated as
    its own value), the counts named in ``RULE_RATIOS``, the ratio map ``shares`` and ``base_failed``.
    Words are split on whitespace and blank lines are ignored. A null or empty text has zero counts and
    fails the base rules.
    """
    signals = docs.select(
        "doc_id",
        doc_key(),
        F.struct(*strata).alias("stratum"),
        bind(whitespace_tokens("text"), _word_counts).alias("words"),
        bind(
            F.filter(F.split(or_empty("text"), "\n"), lambda line: line.rlike(r"\S")),
            _line_counts,
        ).alias("lines"),
        _count_matching_chars(SYMBOL_PATTERN).alias("n_symbols"),
        _count_matching_chars(r"\p{Lu}").alias("n_capitals"),
        _count_matching_chars(r"\d").alias("n_digits"),
    )
    counts = (
        materialize(signals, columnar=True)
        .select("*", "words.*", "lines.*")
        .drop("words", "lines")
    )
    ratios = [
        F.zeroifnull(F.try_divide(numerator, denominator))
        for numerator, denominator in RULE_RATIOS.values()
    ]
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return counts.withColumns(
        {
            "shares": F.map_from_arrays(F.lit(list(RULE_RATIOS)), F.array(*ratios)),
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
        }
    )


def _counts_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_matching_chars(pattern: str) -> Column:
    return F.regexp_count(or_empty("text"), F.lit(pattern)).cast("long")


def _line_counts(lines: Column) -> Column:
    return _counts_struct(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _word_counts(words: Column) -> Column:
    # If all hashes are distinct, no n-gram repeats, so most texts can skip the n-gram sort.
    may_repeat = (
        F.size(F.array_distinct(ngram_hashes(words, REPEAT_WINDOW)))
        <= F.size(words) - REPEAT_WINDOW
    )
    return _counts_struct(
        n_words=F.size(words),
        word_chars=F.length(F.concat_ws("", words)),
        n_repeat_words=F.when(may_repeat, _count_repeated_ngram_words(words)).otherwise(
            0
        ),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting by text makes duplicates adjacent."""

    def ngram_at(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def find_repeated_spans(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.text == F.get(ngrams, i - 1).text) | (
                ngram.text == F.get(ngrams, i + 1).text
            )

        starts = F.filter(ngrams, is_duplicate).start
        return F.transform(
            starts,
            lambda start: F.struct(
                start.alias("start"), (start + REPEAT_WINDOW).alias("end")
            ),
        )

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), ngram_at)
    )
    return total_length(bind(bind(sorted_ngrams, find_repeated_spans), merged_spans))
