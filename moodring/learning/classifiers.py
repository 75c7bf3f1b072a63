"""Sentiment classifiers trained on human labels. Posts are deduplicated, keeping the first delivery."""

import math
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.text import lenient_words, lowercase_tokens, plain_words
from moodring.learning.naive_bayes import classify, load_model, save_model, train
from moodring.operators.joins import lookup_join
from moodring.operators.labels import labelled_posts
from moodring.operators.lexicon import Lexicon, read_posts_and_lexicon
from moodring.operators.ordering import with_row_number
from moodring.operators.posts import deduplicate_posts, filter_scored_languages
from moodring.operators.scoring import with_meaningful_words
from moodring.sources.tables import read_table, read_tables
from moodring.workspace import materialize, new_scratch_path, snapshot

TOKENIZERS = {"plain": plain_words, "lenient": lenient_words}


class Hyperparams(NamedTuple):
    """Training hyperparameters: a key of ``TOKENIZERS`` and the additive smoothing applied to word counts."""

    tokenizer: str
    smoothing: float


BASELINE_PARAMS = Hyperparams("plain", 1.0)
PARAM_GRID = [Hyperparams(*values) for values in product(TOKENIZERS, (1.0, 0.3, 3.0))]

# Hold out the latest 1/N of the posts for testing, and the latest 1/N of the remainder for validation.
HOLDOUT_DIVISOR = 5


def train_on_labels(
    posts: DataFrame, lexicon: Lexicon, post_labels: DataFrame
) -> DataFrame:
    """Train one naive Bayes model per language on the meaningful words of the labelled posts."""
    return train(
        with_meaningful_words(
            labelled_posts(posts, post_labels, lexicon.languages), lexicon
        )
    )


def classify_posts(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Classify every post in a language that has a model.

    Deliveries are classified in their input partitions, then deduplicated to the first delivery per post.
    """
    join_keys = ["post_id", "received_at"]
    predictions = classify(
        filter_scored_languages(posts),
        lowercase_tokens("text"),
        snapshot(model),
        ids=join_keys,
    )
    deduplicated = predictions.join(
        deduplicate_posts(posts.select(*join_keys)), join_keys, "left_semi"
    )
    return deduplicated.select("post_id", "lang", "predicted", "confidence")


def naive_bayes_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's sentiment with a naive Bayes model trained on human labels."""
    posts, lexicon = read_posts_and_lexicon(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    save_model(
        train_on_labels(posts, lexicon, read_table(spark, data_dir, "post_labels")),
        model_path,
    )
    return classify_posts(posts, load_model(spark, model_path))


def split_by_time(labelled: DataFrame) -> DataFrame:
    """Add ``part``, a chronological split per language into 'fit' (train), 'choose' (validation) and 'test'."""
    numbered = with_row_number(
        labelled, ["lang"], ["created_at", "post_id"], "position"
    )
    with_counts = lookup_join(
        numbered, snapshot(numbered.groupBy("lang").count()), ["lang"]
    )
    n_train_val = F.col("count") - F.floor(F.col("count") / HOLDOUT_DIVISOR)
    n_train = n_train_val - F.floor(n_train_val / HOLDOUT_DIVISOR)
    split = (
        F.when(F.col("position") > n_train_val, "test")
        .when(F.col("position") > n_train, "choose")
        .otherwise("fit")
    )
    return with_counts.select(*labelled.columns, split.alias("part"))


def evaluate_param_grid(splits: DataFrame) -> DataFrame:
    """Train each candidate on 'fit' and validate on 'choose'; return ``(tokenizer, smoothing, n_posts, accuracy)``."""
    param_cols = list(Hyperparams._fields)
    grid = F.array(*(F.struct(*map(F.lit, params)) for params in PARAM_GRID))
    words = F.coalesce(
        *(
            F.when(F.col("tokenizer") == name, tokenize("text"))
            for name, tokenize in TOKENIZERS.items()
        )
    )
    examples = splits.select("*", F.inline(grid).alias(*param_cols)).withColumn(
        "words", words
    )
    keys = ["lang", *param_cols]
    models = snapshot(
        train(examples.filter(F.col("part") == "fit"), keys, F.col("smoothing"))
    )
    predictions = classify(
        examples.filter(F.col("part") == "choose"),
        F.col("words"),
        models,
        ["post_id", "gold"],
        keys,
    )
    return _accuracy(predictions, *param_cols)


def _accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    is_correct = (F.col("predicted") == F.col("gold")).cast("int")
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_posts"), F.avg(is_correct).alias("accuracy")
    )


def select_best_params(grid_metrics: DataFrame) -> Hyperparams:
    """Return the most accurate candidate if it beats the baseline by over one standard error, else the baseline."""
    results = {
        Hyperparams(row.tokenizer, row.smoothing): row for row in grid_metrics.collect()
    }
    if not results:
        return BASELINE_PARAMS
    best_params = max(PARAM_GRID, key=lambda params: results[params].accuracy)
    baseline = results[BASELINE_PARAMS]
    standard_error = math.sqrt(
        baseline.accuracy * (1 - baseline.accuracy) / baseline.n_posts
    )
    return (
        best_params
        if results[best_params].accuracy > baseline.accuracy + standard_error
        else BASELINE_PARAMS
    )


def validate_model(
    posts: DataFrame, post_labels: DataFrame, model_path: str
) -> DataFrame:
    """Tune hyperparameters on earlier labelled posts and return predictions for the latest fifth (the test set).

    The model is saved with the grid search metrics, the selected hyperparameters and its test accuracy.
    """
    labelled = labelled_posts(posts, post_labels).select(
        "post_id", "lang", "created_at", "text", "gold"
    )
    splits = materialize(split_by_time(labelled))
    grid_metrics = materialize(evaluate_param_grid(splits))
    params = select_best_params(grid_metrics)

    is_test = F.col("part") == "test"
    words = TOKENIZERS[params.tokenizer]("text")
    model = snapshot(
        train(
            splits.filter(~is_test).withColumn("words", words),
            smoothing=params.smoothing,
        )
    )
    predictions = materialize(
        classify(splits.filter(is_test), words, model, ["post_id", "gold"])
    )
    test_metrics = _accuracy(predictions).withColumns(
        {name: F.lit(value) for name, value in params._asdict().items()}
    )
    save_model(model.rows, model_path, compared=grid_metrics, chosen=test_metrics)
    return predictions.select("post_id", "lang", "gold", "predicted")


def validate_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a tuned classifier's predictions on a held-out test set of the latest labelled posts."""
    return validate_model(
        *read_tables(spark, data_dir, "posts", "post_labels"),
        new_scratch_path(spark, "model")
    )
