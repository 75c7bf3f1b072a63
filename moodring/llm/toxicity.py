"""Toxicity scoring with k-nearest neighbours (kNN). The nearest labelled examples are returned as evidence.

Texts are compared by exact cosine similarity of their TF-IDF vectors. Over the full vocabulary, similarity would
reflect topic and language, so the vectors have one dimension per term associated with toxic examples, plus one
shared dimension for all other words. This makes the score sensitive to the density of toxic terms.

Spark samples the examples, selects the terms and computes their document frequencies over the whole corpus. The
example index is bounded in size and shipped with the tasks, so scoring needs no shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from moodring.functions.arrays import bind
from moodring.llm.corpus import doc_key, drop_rejected
from moodring.llm.neighbour_vote import KnnClassifier, TfIdf
from moodring.llm.words import or_empty, unicode_words
from moodring.operators.ordering import top_k_per_group
from moodring.workspace import materialize

MAX_EXAMPLES = 20_000
N_NEIGHBOURS = 10
REJECT_THRESHOLD = 0.3

# A toxic term is at least this many times as common in toxic examples as in clean ones, at p < 0.001 (G-test).
MIN_LIFT = 20
MIN_G_STATISTIC = 10.83

_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "similarity": pa.float64(), "toxic_share": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "evidence": pa.list_(_NEIGHBOUR_TYPE)}
)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Materialize ``(doc_id, text, toxic)`` for a deterministic sample of at most ``max_examples`` labelled ids.

    Labels with a null id or a null ``toxic`` are ignored. If an id has several texts, the first in sort order
    is used. Duplicate texts are merged into one example, which is toxic if any of their labels is 1.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.max(F.col("toxic") == 1).alias("toxic")).dropna()
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", or_empty("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    deduplicated = top_k_per_group(texts, ["doc_id"], ["text"], 1)
    examples = deduplicated.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return materialize(examples, columnar=True)


def score_toxicity(
    docs: DataFrame, examples: DataFrame, n_neighbours: int = N_NEIGHBOURS
) -> DataFrame:
    """Return ``doc_key``, the toxicity probability ``score`` and ``evidence`` for each row.

    The evidence lists the nearest examples as ``(doc_id, similarity, toxic_share)``; those with identical vectors
    appear once, under their smallest id. Identical texts get the same score, and null or empty text scores like
    any other text without toxic terms. If there are no toxic examples, all scores are 0.
    """
    terms = _select_toxic_terms(examples)
    corpus = materialize(
        docs.select(doc_key(), _extract_term_features(terms)), columnar=True
    )
    doc_freqs = (
        corpus.select(F.explode(F.array_distinct("uses.telling")).alias("term"))
        .groupBy("term")
        .count()
    )
    tfidf = TfIdf(terms, dict(doc_freqs.collect()), corpus.count())
    example_rows = examples.select(
        "doc_id", "toxic", _extract_term_features(terms)
    ).collect()
    knn = KnnClassifier(
        [(tfidf.vector(*row.uses), row.doc_id, row.toxic) for row in example_rows],
        n_neighbours,
    )

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(features: pa.Array) -> pa.Array:
        vector_index = {}
        indices = [
            vector_index.setdefault(tfidf.vector(**row), len(vector_index))
            for row in features.to_pylist()
        ]
        return pa.array(map(knn.judge, vector_index), _PREDICTION_TYPE).take(indices)

    # Mark the UDF as nondeterministic so that a filter on the score does not evaluate it a second time.
    prediction = predict.asNondeterministic()("uses")
    return corpus.withColumn("verdict", prediction).select("doc_key", "verdict.*")


def drop_toxic(
    docs: DataFrame, examples: DataFrame, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Drop rows with a toxicity score of at least ``threshold``, leaving the others unchanged."""
    return drop_rejected(
        docs, score_toxicity(docs, examples).where(F.col("score") >= threshold)
    )


def _select_toxic_terms(examples: DataFrame) -> list[str]:
    """Return the words significantly associated with toxic examples, by descending G-statistic."""
    label_counts = [
        F.count_if("toxic").alias("n_toxic"),
        F.count_if(~F.col("toxic")).alias("n_clean"),
    ]
    total_toxic, total_clean = examples.agg(*label_counts).first()
    if not (total_toxic and total_clean):
        return []
    words = examples.select(
        "toxic", F.explode(F.array_distinct(unicode_words("text"))).alias("word")
    )
    toxic, clean = F.col("n_toxic"), F.col("n_clean")

    def log_likelihood_ratio(n_toxic: Column, n_clean: Column) -> Column:
        rate = (n_toxic + n_clean) / (total_toxic + total_clean)
        cells = ((n_toxic, total_toxic), (n_clean, total_clean))
        return sum(
            F.zeroifnull(observed * F.log(F.try_divide(observed, rate * total)))
            for observed, total in cells
        )

    g = 2 * (
        log_likelihood_ratio(toxic, clean)
        + log_likelihood_ratio(total_toxic - toxic, total_clean - clean)
    )
    is_toxic_term = (toxic * total_clean >= MIN_LIFT * clean * total_toxic) & (
        g >= MIN_G_STATISTIC
    )
    toxic_terms = words.groupBy("word").agg(*label_counts).where(is_toxic_term)
    return [row.word for row in toxic_terms.orderBy(g.desc(), "word").collect()]


def _extract_term_features(terms: Sequence[str]) -> Column:
    """Build a struct of the text's occurrences of ``terms`` (``telling``, duplicates included) and ``n_words``."""

    def to_struct(words: Column) -> Column:
        return F.struct(
            F.filter(words, lambda word: word.isin(terms)).alias("telling"),
            F.size(words).alias("n_words"),
        )

    return bind(unicode_words("text"), to_struct).alias("uses")
