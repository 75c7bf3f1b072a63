"""Load and edit the word lists, and keep stored scores in sync with them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.text import is_plain_word
from moodring.operators.edits import (
    ENTRY_STATE_SCHEMA,
    apply_word_list_edits,
    states_from_edits,
    latest_states,
    states_from_lists,
)
from moodring.operators.lexicon import (
    Lexicon,
    aggregate_memberships,
    polarity,
    read_posts_and_lexicon,
    word_weight,
)
from moodring.operators.posts import filter_scored_languages
from moodring.operators.scoring import score_first_deliveries, with_score
from moodring.sinks.keyed_table import KeyedTable
from moodring.sinks.versions import VersionedOutput
from moodring.sources.tables import read_table, read_tables
from moodring.sources.word_lists import KINDS, write_word_lists
from moodring.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


def build_lexicon_table(entries: DataFrame) -> DataFrame:
    """Return each word's list memberships, polarity, weight and whether a token can match it."""
    matchable = is_plain_word(F.col("word"))
    weight = F.when(matchable, word_weight()).otherwise(0)
    return aggregate_memberships(entries).withColumns(
        {"matchable": matchable, "polarity": polarity(), "weight": weight}
    )


def find_missing_lists(
    lexicon: DataFrame, languages: list[str]
) -> list[tuple[str, str]]:
    """Return the ``(lang, kind)`` pairs with no entries, for ``languages`` and the languages in the table."""
    kind_flags = lexicon.groupBy("lang").agg(
        *(F.bool_or(f"is_{kind}").alias(kind) for kind in KINDS)
    )
    present = {
        (row.lang, kind) for row in kind_flags.collect() for kind in KINDS if row[kind]
    }
    expected = {*languages, *(lang for lang, _ in present)}
    return [
        (lang, kind)
        for lang in sorted(expected)
        for kind in KINDS
        if (lang, kind) not in present
    ]


def publish_lexicon(lexicon: Lexicon, output_path: str) -> DataFrame:
    """Replace the lexicon table at ``output_path`` and return it. Missing lists are logged as warnings."""
    stored = VersionedOutput(lexicon.entries.sparkSession, output_path).publish_table(
        build_lexicon_table(lexicon.entries)
    )
    for lang, kind in find_missing_lists(stored, lexicon.list_languages):
        log.warning("language %r has no %s list; it counts as empty", lang, kind)
    return stored


class WordListStore:
    """Stores the word lists in an editable table and publishes them as files for the jobs to read."""

    def __init__(self, spark: SparkSession, path: str):
        self._states = KeyedTable(
            spark, f"{path}/entries", ENTRY_STATE_SCHEMA, latest_states
        )
        self._files = VersionedOutput(spark, f"{path}/files")

    def add_lists(self, word_lists: DataFrame) -> None:
        self._states.upsert(states_from_lists(word_lists))

    def apply_edits(self, edits: DataFrame) -> None:
        """Upsert edits. The operation is idempotent and order-independent."""
        self._states.upsert(states_from_edits(edits))

    def entries(self) -> DataFrame:
        """Return the active entries, each with the edit that determined its state, if any."""
        return self._states.read().filter("present").drop("present")

    def publish_files(self) -> str:
        """Write the active entries as files with one word per line and return their directory."""
        return self._files.publish(
            lambda folder: write_word_lists(self.entries(), folder)
        )


def merge_word_list_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log of additions and removals and return the updated word lists."""
    word_lists, edits = read_tables(spark, data_dir, "word_lists", "word_list_edits")
    store = WordListStore(spark, new_scratch_path(spark, "word-lists"))
    store.add_lists(word_lists)
    store.apply_edits(edits)
    store.publish_files()
    return store.entries()


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    latest = [
        F.max_by(name, "revision").alias(name)
        for name in ("received_at", "lang", "score")
    ]
    return scores.groupBy("post_id").agg(*latest, F.max("revision").alias("revision"))


class ScoreStore:
    """Stores the score of each post's first delivery. ``revision`` is incremented on every update."""

    SCHEMA = "post_id BIGINT, received_at TIMESTAMP_NTZ, lang STRING, score INT, revision INT"

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self.SCHEMA, _get_latest_scores)

    def add_posts(self, posts: DataFrame, lexicon: Lexicon) -> None:
        """Upsert posts that are new or were received earlier than the stored delivery.

        Posts in unscored languages are stored too, since they are needed to deduplicate later deliveries.
        """
        stored = self._table.read().select(
            "post_id", F.col("received_at").alias("stored_at"), "revision"
        )
        joined = score_first_deliveries(posts, lexicon).join(stored, "post_id", "left")
        changes = joined.filter(
            F.col("stored_at").isNull() | (F.col("received_at") < F.col("stored_at"))
        )
        self._table.upsert(
            changes.withColumn("revision", F.zeroifnull(F.col("revision") + 1))
        )

    def rescore(
        self, posts: DataFrame, lexicon: Lexicon, edits: DataFrame | None = None
    ) -> DataFrame:
        """Rescore the stored deliveries with ``lexicon``; upsert and return only those whose score changed.

        Given the ``edits`` made since the scores were stored, only posts with an edited word are joined.
        """
        old_score = F.col("old_score")
        new_score = F.col("score")
        join_keys = ["post_id", "received_at"]
        candidates = filter_scored_languages(posts, lexicon.languages)
        if edits is not None:
            edited_words = Lexicon(
                edits.withColumn("kind", F.lit("pos")), lexicon.languages
            )
            candidates = (
                with_score(candidates, edited_words).filter(new_score > 0).drop("score")
            )
        stored = self.read().select(
            *join_keys,
            new_score.alias("old_score"),
            (F.col("revision") + 1).alias("revision"),
        )
        rescored = (
            with_score(candidates, lexicon)
            .select(*join_keys, "lang", "score")
            .distinct()
            .join(stored, join_keys)
        )
        changed = materialize(rescored.filter(old_score != new_score))
        self._table.upsert(changed)
        sign_changed = (F.signum(old_score) != F.signum(new_score)).alias(
            "sign_changed"
        )
        return changed.select(
            "post_id", "lang", old_score, new_score.alias("new_score"), sign_changed
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(F.col("score").isNotNull())


def rescore_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts whose stored score changes after applying the word list edits."""
    posts, lexicon = read_posts_and_lexicon(spark, data_dir)
    edits = read_table(spark, data_dir, "word_list_edits")
    store = ScoreStore(spark, new_scratch_path(spark, "scores"))
    store.add_posts(posts, lexicon)
    return store.rescore(
        posts, Lexicon(apply_word_list_edits(lexicon.entries, edits)), edits
    )
