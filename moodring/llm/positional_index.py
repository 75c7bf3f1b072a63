"""A persistent positional inverted index of a corpus, for phrase and proximity search.

The index is a Parquet table of ``(term, address, position)`` postings, one for every word of every
document. Each task writes a segment for its own documents, sorted by term, so the build needs no
shuffle and a frequent term's posting list is spread across all segments. Terms are hashed, so matches
are verified against the original words.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.llm.corpus import doc_address, with_passages
from moodring.llm.joins import materialize_and_join
from moodring.llm.words import plain_words
from moodring.operators.joins import SkewAwareLookup, lookup_join
from moodring.workspace import Snapshot, materialize, snapshot

# Sized to fit a segment's distinct terms; Parquet falls back to plain encoding if the dictionary overflows.
_DICTIONARY_BYTES = 16 * 2**20


class PositionalIndex:
    """The postings of a corpus. Build the index once and reuse it across benchmarks."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(
            "term BIGINT, address BIGINT, position INT"
        ).parquet(path)
        self._by_term = SkewAwareLookup(self.postings, ["term"])

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Tokenize ``docs`` with ``plain_words`` and write the postings to a new directory."""
        # Project the address first; in the same select as the generator, it would be rehashed for every word.
        texts = docs.select(doc_address(), "text")
        words = texts.select(
            "address", F.posexplode(plain_words("text")).alias("position", "word")
        )
        postings = words.select(
            F.xxhash64("word").alias("term"), "address", "position"
        ).sortWithinPartitions("term")
        postings.write.option(
            "parquet.dictionary.page.size", _DICTIONARY_BYTES
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def search(
        self, phrases: DataFrame, docs: DataFrame, slop: int = 0, n_lists: int = 2
    ) -> DataFrame:
        """Find all occurrences of the distinct ``(phrase, words)`` rows in the indexed ``docs``.

        Returns ``doc_key``, ``phrase``, ``start``, ``end`` and ``distance``. A phrase matches at ``start``
        if each word occurs at its expected position or up to ``slop`` words later, and at least one is at
        its expected position. ``distance`` is the largest displacement, so 0 is an exact match.

        Only the posting lists of each phrase's ``n_lists`` rarest words are intersected, which avoids
        shuffling the long lists of common words. ``n_lists`` affects performance, not the result.
        """
        if slop < 0 or n_lists < 1:
            raise ValueError("slop must not be negative and n_lists must be positive")
        phrases = snapshot(phrases.select("phrase", "words"), columnar=True)
        plans = materialize(self._plan(phrases.rows, n_lists), columnar=True)
        anchors = self._intersect(
            plans.select("probe", "terms").distinct(), slop, n_lists
        )

        phrases_by_probe = _listed(plans, "probe", "phrase", "anchor_offset", "length")
        candidates = materialize_and_join(anchors, phrases_by_probe, "probe").select(
            "*", F.inline("entries")
        )
        latest_start = F.col("position") - F.col("anchor_offset")
        starts = candidates.withColumn(
            "start", F.explode(F.sequence(latest_start - slop, latest_start))
        )
        spans = starts.select(
            "address",
            "phrase",
            "start",
            (F.col("start") + F.col("length") + slop).alias("end"),
        )
        return _verify_candidates(
            materialize_and_join(with_passages(spans, docs), phrases, "phrase"), slop
        )

    def _plan(self, phrases: DataFrame, n_lists: int) -> DataFrame:
        """Build a ``probe`` for each phrase: its rarest ``terms``, with offsets relative to the rarest one.

        Overlapping phrases often have the same probe and share its intersection. Phrases containing a word
        that is not in the corpus are dropped.
        """
        words = phrases.select("phrase", F.posexplode("words").alias("offset", "word"))
        query_terms = words.select("phrase", "offset", F.xxhash64("word").alias("term"))
        postings = self._by_term.join(
            snapshot(query_terms.select("term").distinct()), "left_semi"
        )
        term_counts = lookup_join(
            query_terms, snapshot(postings.groupBy("term").count()), ["term"]
        )
        by_frequency = F.sort_array(
            F.collect_list(
                F.struct(F.zeroifnull("count").alias("uses"), "offset", "term")
            )
        )
        sorted_terms = term_counts.groupBy("phrase").agg(by_frequency.alias("slots"))
        rarest = F.col("slots")[0]

        def to_relative_offset(entry: Column) -> Column:
            return F.struct(
                entry.term.alias("term"), (entry.offset - rarest.offset).alias("offset")
            )

        plans = sorted_terms.filter(rarest.uses > 0).select(
            "phrase",
            rarest.offset.alias("anchor_offset"),
            F.size("slots").alias("length"),
            F.transform(F.slice("slots", 1, n_lists), to_relative_offset).alias(
                "terms"
            ),
        )
        return plans.withColumn("probe", F.xxhash64("terms"))

    def _intersect(self, probes: DataFrame, slop: int, n_lists: int) -> DataFrame:
        """Keep postings of each probe's rarest term where its other terms occur within ``slop`` of their offsets."""

        def get_aligned_postings(rank: int, output_col: str) -> DataFrame:
            # A probe with fewer than n_lists terms reuses its last term.
            entry = F.col("terms")[F.least(F.lit(rank), F.size("terms") - 1)]
            probe_terms = probes.select(
                "probe", entry.term.alias("term"), entry.offset.alias("offset")
            )
            postings = self._by_term.join(
                _listed(probe_terms, "term", "probe", "offset"), "inner"
            )
            occurrences = postings.select("address", "position", F.inline("entries"))
            return occurrences.select(
                "probe",
                "address",
                (F.col("position") - F.col("offset")).alias(output_col),
            )

        anchors = get_aligned_postings(0, "position")
        nearby_pos = F.explode(
            F.sequence(F.col("position") - slop, F.col("position") + slop)
        )
        for rank in range(1, n_lists):
            next_postings = get_aligned_postings(rank, "near").hint("merge")
            matched = anchors.withColumn("near", nearby_pos).join(
                next_postings, ["probe", "address", "near"], "left_semi"
            )
            anchors = matched.drop("near").distinct()
        return anchors


def _listed(df: DataFrame, key: str, *columns: str) -> Snapshot:
    """Build a lookup table that collects ``columns`` into an ``entries`` array per key."""
    return snapshot(
        df.groupBy(key).agg(F.collect_list(F.struct(*columns)).alias("entries"))
    )


def _verify_candidates(candidates: DataFrame, slop: int) -> DataFrame:
    """Verify each ``passage`` against its phrase's ``words``; a missing word has displacement -1."""

    def displacement(word: Column, i: Column) -> Column:
        return F.array_position(F.slice("passage", i + 1, slop + 1), word) - 1

    with_displacements = candidates.withColumn(
        "displacements", F.transform("words", displacement)
    )
    matches = with_displacements.filter(F.array_min("displacements") == 0)
    distance = F.array_max("displacements").cast("int")
    end = F.col("start") + F.size("words") + distance
    return matches.select(
        "doc_key", "phrase", "start", end.alias("end"), distance.alias("distance")
    ).distinct()
