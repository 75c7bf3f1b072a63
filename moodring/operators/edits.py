"""Change log processing for the word lists. Each entry takes its latest edit, by timestamp and then edit id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodring.functions.clock import to_epoch_micros
from moodring.functions.text import is_plain_word
from moodring.operators.lexicon import aggregate_memberships, word_weight
from moodring.sources.word_lists import KINDS

ENTRY_KEY = ["lang", "kind", "word"]

# An entry's initial state (``is_new`` false, no edit) or its state after an edit. Removed entries are
# kept as tombstones, so that an older, late-arriving addition cannot restore them.
ENTRY_STATE_SCHEMA = (
    "lang STRING, kind STRING, word STRING, is_new BOOLEAN, last_edit_id BIGINT, edited_at TIMESTAMP_NTZ, "
    "present BOOLEAN"
)


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Keep add and remove operations, and set ``present`` to whether the entry exists after the edit."""
    operation = F.col("edit_op")
    return edits.filter(operation.isin("add", "remove")).withColumn(
        "present", operation == "add"
    )


def states_from_lists(word_lists: DataFrame) -> DataFrame:
    """Convert the unedited word lists to ``ENTRY_STATE_SCHEMA``."""
    return word_lists.select(
        *ENTRY_KEY,
        F.lit(False).alias("is_new"),
        F.lit(None).cast("long").alias("last_edit_id"),
        F.lit(None).cast("timestamp_ntz").alias("edited_at"),
        F.lit(True).alias("present"),
    )


def states_from_edits(edits: DataFrame) -> DataFrame:
    """Convert add and remove operations to ``ENTRY_STATE_SCHEMA``."""
    return filter_valid_edits(edits).select(
        *ENTRY_KEY,
        F.lit(True).alias("is_new"),
        F.col("edit_id").alias("last_edit_id"),
        "edited_at",
        "present",
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each entry. Null timestamps sort first, so any edit overrides the initial state."""
    latest = F.max(F.struct("edited_at", "last_edit_id", "present")).alias("latest")
    aggregated = states.groupBy(*ENTRY_KEY).agg(
        F.bool_and("is_new").alias("is_new"), latest
    )
    return aggregated.select(
        *ENTRY_KEY,
        "is_new",
        "latest.last_edit_id",
        "latest.edited_at",
        "latest.present",
    )


def apply_word_list_edits(word_lists: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the entries that are present after all edits."""
    states = states_from_lists(word_lists).unionByName(states_from_edits(edits))
    return latest_states(states).filter("present").drop("present")


def weight_changes(word_lists: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the non-zero weight deltas from edits to plain words, as ``(lang, word, since_us, change)``."""
    scoring_edits = filter_valid_edits(edits).filter(
        F.col("kind").isin(*KINDS) & is_plain_word(F.col("word"))
    )
    initial_state = scoring_edits.join(
        aggregate_memberships(word_lists), ["lang", "word"], "left"
    )
    word_window = Window.partitionBy("lang", "word").orderBy("edited_at", "edit_id")

    def is_on_list(kind: str):
        last_edit = F.last(
            F.when(F.col("kind") == kind, F.col("present")), ignorenulls=True
        ).over(word_window)
        return F.coalesce(last_edit, f"is_{kind}")

    edited_state = initial_state.withColumn("listed_weight", word_weight())
    edited_state = edited_state.withColumns(
        {f"is_{kind}": is_on_list(kind) for kind in KINDS}
    )
    delta = word_weight() - F.coalesce(
        F.lag(word_weight()).over(word_window), "listed_weight"
    )
    deltas = edited_state.select(
        "lang",
        "word",
        to_epoch_micros("edited_at").alias("since_us"),
        delta.alias("change"),
    )
    return deltas.filter(F.col("change") != 0)
