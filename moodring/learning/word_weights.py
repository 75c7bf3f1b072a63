"""Learn real-valued word weights from human labels using L2-regularised logistic regression."""

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodring.learning.per_language import fit_per_language
from moodring.operators.joins import SkewAwareLookup
from moodring.operators.labels import labelled_posts
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.scoring import with_meaningful_words
from moodring.sinks.versions import VersionedOutput
from moodring.sources.tables import read_table
from moodring.workspace import materialize, new_scratch_path, snapshot

WEIGHTS_SCHEMA = "lang STRING, word STRING, n_posts BIGINT, weight DOUBLE"
BIAS_TOKEN = "<bias>"
TOLERANCE = 0.005

# Words below this document frequency slow MLlib's solver down, and converge in one or two gradient descent steps.
COMMON_SHARE = 0.003


def fit_word_weights(
    posts: DataFrame,
    lexicon: Lexicon,
    post_labels: DataFrame,
    min_posts: int = 3,
    penalty: float = 0.005,
    common_share: float = COMMON_SHARE,
) -> DataFrame:
    """Learn, per language, a weight for each word in at least ``min_posts`` positive or negative posts.

    The weights minimise the mean logistic loss plus ``penalty`` times their sum of squares; the token
    '<bias>' holds the intercept. A language that lacks either class is skipped.

    MLlib stores its coefficients in one vector, so it fits only words in at least ``common_share`` of the
    posts. This caps the feature count at the mean words per post divided by that share, for any number of posts.
    Rarer words start at 0, and a few gradient descent steps built from joins and sums then refine all weights.
    """
    polar_posts = labelled_posts(posts, post_labels, lexicon.languages).filter(
        F.col("gold") != "neutral"
    )
    label = (F.col("gold") == "positive").cast("double").alias("label")
    examples = materialize(
        with_meaningful_words(polar_posts, lexicon).select(
            "lang", "post_id", "words", label
        )
    )
    lang_stats = examples.groupBy("lang").agg(
        F.count("*").alias("n"), F.avg("label").alias("positive_share")
    )
    example_counts = {
        row.lang: row.n for row in lang_stats.collect() if 0 < row.positive_share < 1
    }

    def fit(lang: str) -> DataFrame:
        lang_examples = examples.filter(F.col("lang") == lang)
        n_examples = example_counts[lang]
        common_weights = _fit_common_words(
            lang_examples, max(min_posts, math.ceil(n_examples * common_share)), penalty
        )
        tokens = lang_examples.select(
            "post_id",
            "label",
            F.explode(F.array_append("words", BIAS_TOKEN)).alias("word"),
        )
        counts = tokens.groupBy("word").agg(
            F.count_distinct("post_id").alias("n_posts")
        )
        features = counts.filter(
            (F.col("n_posts") >= min_posts) | (F.col("word") == BIAS_TOKEN)
        )
        initial_weights = features.join(common_weights, "word", "left").fillna(
            {"weight": 0.0}
        )
        return _run_gradient_descent(
            tokens, initial_weights, n_examples, penalty
        ).withColumn("lang", F.lit(lang))

    return fit_per_language(posts.sparkSession, example_counts, fit, WEIGHTS_SCHEMA)


def _fit_common_words(examples: DataFrame, min_posts: int, penalty: float) -> DataFrame:
    """Return ``(word, weight)`` for the words in at least ``min_posts`` examples and for the bias."""
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", minDF=float(min_posts)
    ).fit(examples)
    vocabulary = vectorizer.vocabulary
    if vocabulary:
        estimator = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-4
        )
        model = estimator.fit(vectorizer.transform(examples))
        weights = [*model.coefficients.toArray(), model.intercept]
    else:
        positive_share = examples.agg(F.avg("label")).first()[0]
        weights = [math.log(positive_share / (1 - positive_share))]
    return examples.sparkSession.createDataFrame(
        pa.table({"word": [*vocabulary, BIAS_TOKEN], "weight": weights})
    )


def _run_gradient_descent(
    tokens: DataFrame, initial_weights: DataFrame, n_examples: int, penalty: float
) -> DataFrame:
    """Update ``(word, n_posts, weight)`` until the objective is within a relative ``TOLERANCE`` of its minimum.

    The loss curvature is at most 1/4 per occurrence and per word of the same post. This bound lets all
    weights update simultaneously without overshooting. For a rare word the penalty dominates the curvature,
    so one step almost reaches its optimum. The penalty also bounds the optimality gap: the squared
    gradient norm divided by four times the penalty.
    """
    post_window = Window.partitionBy("post_id")
    is_bias = F.col("word") == BIAS_TOKEN
    label = F.col("label")
    margin = F.col("margin")
    weight = F.col("weight")
    word_penalty = F.when(is_bias, 0.0).otherwise(penalty)
    loss = (
        F.greatest(margin, F.lit(0.0)) - margin * label + F.log1p(F.exp(-F.abs(margin)))
    )
    lookup = SkewAwareLookup(tokens, ["word"])
    weights = snapshot(initial_weights)
    while True:
        scored = lookup.join(weights, "inner").withColumns(
            {
                "margin": F.sum(weight).over(post_window),
                "n_words": F.count("*").over(post_window),
            }
        )
        gradients = scored.groupBy("word", "n_posts", "weight").agg(
            (
                F.sum(1 / (1 + F.exp(-margin)) - label) / n_examples
                + 2 * word_penalty * weight
            ).alias("gradient"),
            (F.sum("n_words") / 4 / n_examples + 2 * word_penalty).alias("curvature"),
            F.when(is_bias, F.avg(loss))
            .otherwise(penalty * weight * weight)
            .alias("cost"),
        )
        weights = snapshot(
            gradients.withColumn(
                "weight", weight - F.col("gradient") / F.col("curvature")
            ),
            objective=F.sum("cost"),
            left_to_gain=F.sum(F.col("gradient") ** 2) / (4 * penalty),
        )
        if weights.totals["left_to_gain"] <= TOLERANCE * weights.totals["objective"]:
            return weights.rows.select(*initial_weights.columns)


def learn_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn real-valued word weights from the human labels and publish them as a lexicon table."""
    weights = fit_word_weights(
        *read_posts_and_lexicon(spark, data_dir),
        read_table(spark, data_dir, "post_labels")
    )
    return VersionedOutput(
        spark, new_scratch_path(spark, "word-weights")
    ).publish_table(weights)
