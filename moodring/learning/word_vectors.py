"""Word vectors learned from the posts, used to suggest lexicon entries.

Each word is represented by its observed versus expected co-occurrence with a fixed number of
contexts, and PCA reduces the dimensionality (after Lebret and Collobert, 2014). Unlike Word2Vec, this
needs only aggregations, so no single machine has to hold the vocabulary.

Every neighbouring word is a context. Positive and negative lexicon words map to one context each, which
separates antonyms with otherwise similar usage; non-lexicon words are hashed into the remaining contexts.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.learning.neighbours import find_nearest_words
from moodring.operators.joins import lookup_join
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.posts import filter_scored_languages
from moodring.operators.rows import with_columns_computed_once
from moodring.operators.scoring import with_meaningful_words
from moodring.workspace import materialize, snapshot

VECTORS_SCHEMA = (
    "lang STRING, word STRING, weight INT, n_uses BIGINT, vector ARRAY<DOUBLE>"
)

N_CONTEXTS = 256
VECTOR_SIZE = 32
COOCCURRENCE_WINDOW = 5

# Reserved (unhashed) context ids: any negative word, any positive word, and no neighbouring word.
_NEGATIVE, _POSITIVE, _ALONE, _FIRST_HASHED = range(4)


def learn_vectors(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute a ``vector`` and ``n_uses`` for every meaningful word; ``weight`` is null for non-lexicon words.

    Texts are deduplicated so that frequent reposts do not inflate co-occurrence counts.
    """
    tokenized = with_meaningful_words(
        filter_scored_languages(posts, lexicon.languages), lexicon
    )
    texts = materialize(tokenized.select("lang", "words").distinct(), columnar=True)
    by_word = texts.select("lang", F.explode("words").alias("word")).groupBy(
        "lang", "word"
    )
    vocabulary = by_word.agg(F.count("*").alias("n_uses")).join(
        lexicon.weights(), ["lang", "word"], "left"
    )
    cooccurrences = materialize(_count_cooccurrences(texts, lexicon), columnar=True)
    profiles = materialize(_build_context_profiles(cooccurrences, vocabulary))
    axes = _principal_axes(profiles)

    def project_profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words in batch.groupby("lang"):
                yield words.drop(columns="profile").assign(
                    vector=list(np.stack(words["profile"]) @ axes[lang])
                )

    return profiles.mapInPandas(project_profiles, VECTORS_SCHEMA)


def _principal_axes(profiles: DataFrame) -> dict[str, np.ndarray]:
    """Compute each language's principal axes in one pass, collecting only its ``N_CONTEXTS`` x ``N_CONTEXTS`` Gram matrix.

    MLlib's PCA would require one fit per language, and its SVD has proved unreliable here.
    """

    def accumulate_gram_matrices(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        gram_matrices = {}
        for batch in batches:
            for lang, words in batch.groupby("lang"):
                matrix = np.stack(words["profile"])
                gram_matrices[lang] = gram_matrices.get(lang, 0) + matrix.T @ matrix
        for lang, gram in gram_matrices.items():
            yield pd.DataFrame(
                {"lang": lang, "cell": np.arange(gram.size), "total": gram.ravel()}
            )

    partial_sums = profiles.select("lang", "profile").mapInPandas(
        accumulate_gram_matrices, "lang STRING, cell BIGINT, total DOUBLE"
    )
    totals = (
        partial_sums.groupBy("lang", "cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .to_pandas()
    )
    return {
        lang: np.linalg.eigh(group["total"].to_numpy().reshape(N_CONTEXTS, N_CONTEXTS))[
            1
        ][:, -VECTOR_SIZE:]
        for lang, group in totals.sort_values("cell").groupby("lang")
    }


def _count_cooccurrences(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count word-context co-occurrences within the window: ``(lang, word, context, n)``."""
    bound_texts, get_weight = lexicon.polar_table.bind(texts, F.col("words"))

    def get_context_id(word: Column) -> Column:
        hashed = _FIRST_HASHED + F.pmod(F.hash(word), F.lit(N_CONTEXTS - _FIRST_HASHED))
        return (
            F.when(get_weight(word).isNull(), hashed)
            .when(get_weight(word) > 0, _POSITIVE)
            .otherwise(_NEGATIVE)
        )

    contexts = F.transform("words", get_context_id)
    padded = F.when(F.size("words") == 1, F.array_append(contexts, _ALONE)).otherwise(
        contexts
    )
    with_contexts = with_columns_computed_once(bound_texts, contexts=padded)
    tokens = with_contexts.select(
        "lang", "contexts", F.posexplode("words").alias("position", "word")
    )
    offsets = F.lit(
        [
            offset
            for offset in range(-COOCCURRENCE_WINDOW, COOCCURRENCE_WINDOW + 1)
            if offset
        ]
    )
    context = F.get("contexts", F.col("position") + F.col("step")).alias("context")
    pairs = (
        tokens.withColumn("step", F.explode(offsets))
        .select("lang", "word", context)
        .dropna()
    )
    return pairs.groupBy("lang", "word", "context").agg(F.count("*").alias("n"))


def _build_context_profiles(
    cooccurrences: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build each word's ``profile`` of Freeman-Tukey residuals, which are stable for small counts."""

    def collect_context_counts(counts: DataFrame, *keys: str) -> DataFrame:
        count_map = F.map_from_entries(F.collect_list(F.struct("context", "n")))
        return counts.groupBy(*keys).agg(
            count_map.alias("counts"), F.sum("n").alias("total")
        )

    def get_count(context: Column) -> Column:
        return F.zeroifnull(F.col("counts")[context])

    def residual(n: Column, share: Column) -> Column:
        return F.sqrt(n) + F.sqrt(n + 1) - F.sqrt(4 * F.col("total") * share + 1)

    context_ids = F.sequence(F.lit(0), F.lit(N_CONTEXTS - 1))
    lang_counts = collect_context_counts(
        cooccurrences.groupBy("lang", "context").agg(F.sum("n").alias("n")), "lang"
    )
    shares = lang_counts.select(
        "lang",
        F.transform(context_ids, lambda i: get_count(i) / F.col("total")).alias(
            "shares"
        ),
    )
    word_counts = collect_context_counts(cooccurrences, "lang", "word").join(
        vocabulary, ["lang", "word"]
    )
    words = lookup_join(word_counts, snapshot(shares), ["lang"])
    profile = F.zip_with(F.transform(context_ids, get_count), "shares", residual)
    return words.select("lang", "word", "weight", "n_uses", profile.alias("profile"))


def suggest_neighbours(
    posts: DataFrame, lexicon: Lexicon, per_entry: int = 5
) -> DataFrame:
    """List the non-lexicon words whose vectors are closest to each positive or negative entry.

    Every entry that occurs gets neighbours. ``n_uses`` and ``neighbour_uses`` are the occurrence counts
    supporting a pair; the vector of a word seen only once is unreliable.
    """
    kind = F.when(F.col("weight") > 0, "pos").otherwise("neg").alias("kind")
    nearest = find_nearest_words(learn_vectors(posts, lexicon), per_entry)
    return nearest.select(
        "lang",
        "word",
        kind,
        "n_uses",
        "rank",
        "neighbour",
        "neighbour_uses",
        "similarity",
    )


def similar_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five non-lexicon words most similar in usage to each positive or negative entry."""
    return suggest_neighbours(*read_posts_and_lexicon(spark, data_dir))
