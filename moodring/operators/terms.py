"""Match posts against a table of tracked terms."""

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodring.limits import INLINE_ROWS
from moodring.operators.joins import lookup_join
from moodring.workspace import snapshot

MATCHES_TYPE = "ARRAY<STRUCT<topic: STRING, term_id: BIGINT>>"

# Terms up to this length are their own join key. Longer terms are joined on a prefix and then verified.
_SHORT_TERM_LENGTH = 8


class TermTable:
    """Matches text against tracked ``(term_id, topic, term)`` rows.

    Terms are matched as literal, case-insensitive substrings. Duplicates within a topic are removed,
    keeping the lowest id. Null and empty terms never match.

    Up to ``INLINE_ROWS`` terms are matched in a single pass over each text, without a shuffle. Larger
    tables use a distributed join, which requires a batch DataFrame.
    """

    def __init__(self, track_terms: DataFrame):
        by_term = track_terms.filter(F.col("term") != "").groupBy(
            F.lower("term").alias("term"), "topic"
        )
        self._terms = by_term.agg(F.min("term_id").alias("term_id"))
        limit = INLINE_ROWS.of(track_terms.sparkSession)
        self._listed = self._terms.limit(limit + 1).collect()
        self.is_inline = len(self._listed) <= limit

    def with_matches(self, posts: DataFrame) -> DataFrame:
        """Add a ``matches`` array with a ``(topic, term_id)`` struct for each term found in ``text``."""
        if not self.is_inline:
            return _join_terms(posts, self._terms)
        return posts.withColumn(
            "matches", _search_terms(self._listed) if self._listed else _empty_matches()
        )


def explode_topics(matched_posts: DataFrame) -> DataFrame:
    """Explode ``matches`` into one row per post and distinct ``topic``."""
    return matched_posts.withColumn(
        "topic", F.explode(F.array_distinct("matches.topic"))
    )


def _empty_matches() -> Column:
    return F.array().cast(MATCHES_TYPE)


def _search_terms(terms: list[Row]) -> Column:
    """Match terms with Aho-Corasick in an Arrow UDF, since Spark has no built-in multi-pattern search."""
    automaton = ahocorasick.Automaton()
    for index, row in enumerate(terms):
        automaton.add_word(row.term, (*automaton.get(row.term, ()), index))
    automaton.make_automaton()
    matches = pa.array([{"topic": row.topic, "term_id": row.term_id} for row in terms])

    @F.arrow_udf(MATCHES_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        hits_per_text = [
            {i for _, hits in automaton.iter(text or "") for i in hits}
            for text in texts.to_pylist()
        ]
        indices = pa.array(hits_per_text, pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(indices.offsets, matches.take(indices.values))

    return search(F.lower("text"))


def _join_terms(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Join text substrings to term prefixes, then verify each candidate against the full term."""
    # Powers of two limit the number of distinct prefix lengths. Covering over half of each term keeps the
    # join key selective for terms that start alike, such as URLs.
    prefix_length = F.greatest(
        F.pow(2, F.floor(F.log2(F.length("term")))).cast("int"),
        F.lit(_SHORT_TERM_LENGTH),
    )
    by_prefix = terms.groupBy(F.left("term", prefix_length).alias("anchor"))
    prefix_lookup = snapshot(
        by_prefix.agg(
            F.collect_list(F.struct("term", "topic", "term_id")).alias("terms")
        ),
        lengths=F.collect_set(F.length("anchor")),
    )
    keyed_posts = posts.withColumn("_text", F.sha2("text", 256))
    texts = (
        keyed_posts.select("_text", F.lower("text").alias("lowered"))
        .filter(F.col("lowered") != "")
        .distinct()
    )
    with_lengths = texts.withColumn(
        "length", F.explode(F.lit(list(prefix_lookup.totals["lengths"])))
    )
    substrings = F.regexp_extract_all(
        "lowered", F.format_string("(?s)(?=(.{%d})).", "length"), 1
    )
    ngrams = with_lengths.select(
        "_text", F.explode(F.array_distinct(substrings)).alias("anchor")
    )
    candidates = lookup_join(ngrams, prefix_lookup, ["anchor"], "inner")
    by_text = candidates.groupBy("_text").agg(
        F.flatten(F.collect_list("terms")).alias("terms")
    )
    matched_terms = F.filter(
        "terms", lambda entry: F.col("lowered").contains(entry.term)
    )
    matches = F.transform(matched_terms, lambda entry: entry.dropFields("term")).alias(
        "matches"
    )
    match_lookup = snapshot(
        by_text.join(texts, "_text").select("_text", matches), columnar=True
    )
    joined = lookup_join(keyed_posts, match_lookup, ["_text"])
    return joined.select(
        *posts.columns, F.coalesce("matches", _empty_matches()).alias("matches")
    )
