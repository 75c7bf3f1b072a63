"""Detect training documents that overlap with a benchmark, to prevent test data leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodring.functions.arrays import bind
from moodring.llm.arrays import merged_spans
from moodring.llm.corpus import drop_rejected
from moodring.llm.joins import materialize_and_join
from moodring.llm.positional_index import PositionalIndex
from moodring.llm.words import plain_words
from moodring.workspace import materialize, new_scratch_path, snapshot

NGRAM_WORDS = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Search ``docs`` for every n-gram of ``ngram_size`` plain words in the ``(item_id, text)`` benchmark.

    Returns one row per document with a match: ``doc_key``; ``hits``, the merged ``(start, end)`` word
    spans of exact matches; ``items``, the sorted ids of the exactly matched items; and ``near_items``, those
    whose n-grams match only with words displaced by up to ``slop``. Pass an ``index`` of the same
    documents to reuse it; otherwise one is built in the shared scratch directory.

    An item shorter than ``ngram_size`` is matched in full. Null and empty texts match nothing, on either side.
    Duplicate documents and items count once. An item with a null id produces hits but is not listed.
    """
    index = index or PositionalIndex.build(
        docs, new_scratch_path(docs.sparkSession, "postings")
    )
    ngrams = materialize(_windows(benchmark, ngram_size), columnar=True)
    matches = index.search(ngrams.select("phrase", "words").distinct(), docs, slop)
    items_by_phrase = snapshot(
        ngrams.groupBy("phrase").agg(F.collect_set("item_id").alias("item_ids"))
    )
    item_matches = materialize_and_join(matches, items_by_phrase, "phrase").withColumn(
        "item_id", F.explode_outer("item_ids")
    )

    is_exact = F.col("distance") == 0
    exact_items = F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id"))))
    return item_matches.groupBy("doc_key").agg(
        merged_spans(F.collect_set(F.when(is_exact, F.struct("start", "end")))).alias(
            "hits"
        ),
        exact_items.alias("items"),
        F.array_except(F.sort_array(F.collect_set("item_id")), exact_items).alias(
            "near_items"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_WORDS
) -> DataFrame:
    """Drop every row that contains an exact benchmark n-gram; all other rows are unchanged."""
    return drop_rejected(docs, find_contamination(docs, benchmark, ngram_size))


def _windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's distinct n-grams as ``words``, with their content hash in ``phrase``."""

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(words, start, ngram_size))

    ngrams = benchmark.select(
        "item_id", F.explode(bind(plain_words("text"), build_ngrams)).alias("words")
    )
    phrase_hash = F.unhex(F.md5(F.array_join("words", " ")))
    return (
        ngrams.filter(F.size("words") > 0).withColumn("phrase", phrase_hash).distinct()
    )
