"""Registry of the tables maintained by jobs, with a reader for each table's current snapshot."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodring.plans.archive import IngestedArchive, open_report_table
from moodring.plans.corrections import PostStore, PublishedReport
from moodring.plans.word_lists import ScoreStore, WordListStore
from moodring.sinks.keyed_table import KeyedTable
from moodring.streaming.classification import class_count_table
from moodring.streaming.monitors import decayed_mood_table
from moodring.streaming.retractions import retracted_total_table
from moodring.streaming.run import LiveRun
from moodring.streaming.upserts import hashtag_total_table, scored_post_table

LIVE_TABLES: dict[str, Callable[[LiveRun], KeyedTable]] = {
    "scored-posts": scored_post_table,
    "hashtag-totals": hashtag_total_table,
    "retractions": retracted_total_table,
    "decayed-moods": decayed_mood_table,
    "class-counts": class_count_table,
}


def _read_live_table(name: str, spark: SparkSession, path: str) -> DataFrame:
    return LIVE_TABLES[name](LiveRun(spark, path)).read()


STORED_TABLES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    **{name: partial(_read_live_table, name) for name in LIVE_TABLES},
    "ingested-posts": lambda spark, path: IngestedArchive(spark, path).posts(),
    "quarantine": lambda spark, path: IngestedArchive(spark, path).quarantine(),
    "backfilled-report": lambda spark, path: open_report_table(spark, path).read(),
    "published-report": lambda spark, path: PublishedReport(spark, path).read(),
    "posts": lambda spark, path: PostStore(spark, path).read(),
    "scores": lambda spark, path: ScoreStore(spark, path).read(),
    "word-lists": lambda spark, path: WordListStore(spark, path).entries(),
}
