"""Streaming inference on the live feed with a saved classifier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.folders import Folder
from moodring.functions.clock import MINUTE, time_bucket, tick_start
from moodring.functions.text import lowercase_tokens
from moodring.learning.classifiers import train_on_labels
from moodring.learning.naive_bayes import classify, load_model, save_model
from moodring.operators.labels import CLASSES
from moodring.operators.lexicon import read_posts_and_lexicon
from moodring.operators.posts import filter_scored_languages
from moodring.sinks.keyed_table import KeyedTable
from moodring.sinks.versions import write_once
from moodring.sources.feed import deliveries
from moodring.sources.tables import read_table
from moodring.streaming.replay import replay
from moodring.streaming.run import LiveRun
from moodring.workspace import new_scratch_path, snapshot

CLASS_COUNTS_SCHEMA = "lang STRING, minute_start TIMESTAMP_NTZ, n_positive BIGINT, n_neutral BIGINT, n_negative BIGINT"


def _class_count_column(name: str) -> Column:
    return (
        F.when(F.col("predicted") == name, F.col("n_copies"))
        .otherwise(0)
        .alias(f"n_{name}")
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(f"n_{name}").alias(f"n_{name}") for name in reversed(CLASSES)]
    return counts.groupBy("lang", "minute_start").agg(*sums)


def class_count_table(run: LiveRun) -> KeyedTable:
    """Return the class count table maintained by ``start_classification``."""
    return KeyedTable(
        run.spark, run.path("class_counts"), CLASS_COUNTS_SCHEMA, _merge_counts
    )


def start_classification(feed: DataFrame, run: LiveRun, model_path: str) -> None:
    """Classify every incoming post with the saved model and count the classes per language and minute.

    The first run copies the model next to the checkpoint. A resumed run uses that copy, even if a
    newer model has been saved in the meantime.
    """
    spark = run.spark

    def copy_model(path: str) -> None:
        load_model(spark, model_path).write.parquet(path)

    model = snapshot(
        spark.read.parquet(
            write_once(Folder(spark, run.path("model")), "in_use", copy_model)
        )
    )
    table = class_count_table(run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = classify(
            batch_df, lowercase_tokens("text"), model, ids=["post_id", "received_at"]
        )
        minute_start = tick_start(time_bucket("received_at", MINUTE), MINUTE).alias(
            "minute_start"
        )
        table.upsert(
            predictions.select(
                "lang", minute_start, *map(_class_count_column, CLASSES)
            ),
            batch_id,
        )

    posts = filter_scored_languages(deliveries(feed)).select(
        "post_id", "received_at", "lang", "text"
    )
    run.each_batch(posts, "class_counts", process_batch)


def stream_model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier, replay stored posts and return predicted class counts per language and minute."""
    model_path = new_scratch_path(spark, "model")
    labels = read_table(spark, data_dir, "post_labels")
    save_model(
        train_on_labels(*read_posts_and_lexicon(spark, data_dir), labels), model_path
    )
    return class_count_table(
        replay(spark, data_dir, start_classification, model_path)
    ).read()
