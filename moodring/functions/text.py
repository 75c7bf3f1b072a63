"""Tokenization, word extraction and previews for post text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PREVIEW_LENGTH = 144
LENIENT_WORD_PATTERN = r"[\p{L}\p{M}'-]+"


def tokens(text: Column | str) -> Column:
    """Split on spaces and drop empty tokens. Tabs and line breaks are not delimiters."""
    return F.array_remove(F.split(text, " "), "")


def _lower_or_empty(text: Column | str) -> Column:
    return F.coalesce(F.lower(text), F.lit(""))


def lowercase_tokens(text: Column | str) -> Column:
    """Lowercase the text and split on spaces, without filtering the tokens.

    This is a cheap tokenizer for lookups against a table of plain words, where other tokens cannot match.
    """
    return F.split(_lower_or_empty(text), " ")


def is_plain_word(word: Column) -> Column:
    """Check that the word consists only of one or more letters a-z. A trailing line break is rejected."""
    return word.rlike(r"\A[a-z]+\z")


def plain_words(text: Column | str) -> Column:
    """Return the lowercased tokens that contain only letters a-z; other tokens are dropped, not cleaned."""
    return F.regexp_extract_all(
        _lower_or_empty(text), F.lit("(?<![^ ])[a-z]++(?![^ ])"), 0
    )


def lenient_words(text: Column | str) -> Column:
    """Return the lowercased sequences of Unicode letters, combining marks, hyphens and apostrophes."""
    return F.regexp_extract_all(_lower_or_empty(text), F.lit(LENIENT_WORD_PATTERN), 0)


def contains_any(text: Column | str, terms: Sequence[str]) -> Column:
    """Check whether the text contains any of a small set of literal terms, ignoring case. Never null."""
    pattern = "|".join(re.escape(term.lower()) for term in terms if term)
    return _lower_or_empty(text).rlike(pattern) if pattern else F.lit(False)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def without_line_feeds(text: Column | str) -> Column:
    """Remove all line feeds without inserting a separator."""
    return F.replace(text, F.lit("\n"), F.lit(""))


def preview(text: Column | str) -> Column:
    """Return the first line truncated to ``PREVIEW_LENGTH`` characters, always followed by '...'."""
    return F.concat(
        F.substring(F.substring_index(text, "\n", 1), 1, PREVIEW_LENGTH), F.lit("...")
    )


def safe_folder_name(value: Column, fallback: str) -> Column:
    """Return ``value`` if it is a portable directory name, otherwise ``fallback``."""
    return F.when(value.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z"), value).otherwise(
        fallback
    )
