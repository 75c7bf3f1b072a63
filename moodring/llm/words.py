"""Ways to split a text into words, as JVM expressions. A null text has no words."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodring.functions.arrays import bind

_ASCII_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def whitespace_tokens(text: Column | str) -> Column:
    """Split at ASCII white space and change nothing else."""
    return F.regexp_extract_all(or_empty(text), F.lit(r"\S+"), 0)


def plain_words(text: Column | str) -> Column:
    """Lower-case A-Z and split at every ASCII character that is no letter or digit.

    Turning the separators into spaces first is three times as fast as matching the words.
    """
    replaced = string.ascii_uppercase + _ASCII_SEPARATORS
    folded = F.translate(
        or_empty(text), replaced, string.ascii_lowercase.ljust(len(replaced))
    )
    return F.array_remove(F.split(folded, " "), "")


def unicode_words(text: Column | str) -> Column:
    """Lower-case all scripts and take the runs of letters, marks and digits."""
    return F.regexp_extract_all(
        F.lower(or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def ngram_hashes(words: Column, length: int) -> Column:
    """Hash every run of ``length`` consecutive words, in order, by pairing the hashes of shorter runs."""
    if length == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    shift = length // 2

    def pair_up(parts: Column) -> Column:
        count = F.greatest(F.size(parts) - shift, F.lit(0))
        return F.zip_with(
            F.slice(parts, 1, count),
            F.slice(parts, shift + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    return bind(words if length == 2 else ngram_hashes(words, length - shift), pair_up)
