"""Look up each post's words in a table keyed by language and word."""

import json
import uuid
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType

from moodring.limits import INLINE_ROWS
from moodring.operators.joins import SkewAwareLookup, lookup_join
from moodring.operators.rows import with_columns_computed_once
from moodring.workspace import Snapshot, snapshot

ValueLookup = Callable[[Column], Column]


class WordTable:
    """Looks up one ``column`` of a table by ``lang`` and ``word``, for use inside array expressions.

    Tables with up to ``INLINE_ROWS`` rows are inlined into the query plan as literals, so a lookup is a
    plain expression that needs no shuffle or streaming state. Larger tables use a distributed join,
    which requires a batch DataFrame; streaming jobs run it inside each micro-batch.
    """

    def __init__(self, table: DataFrame, column: str):
        # Tokenised words never contain commas, and the inline lookup uses a comma as its delimiter.
        table = table.select("lang", "word", F.col(column).alias("value")).filter(
            ~F.col("word").contains(",")
        )
        limit = INLINE_ROWS.of(table.sparkSession)
        entries = table.withColumn("hash", F.hash("word")).limit(limit + 1).toArrow()
        self.is_inline = entries.num_rows <= limit
        if self.is_inline:
            self._words = _InlineWords(
                entries.to_pylist(), table.schema["value"].dataType
            )
        else:
            self._words = _JoinedWords(snapshot(table))

    def bind(self, rows: DataFrame, words: Column) -> tuple[DataFrame, ValueLookup]:
        """Prepare ``rows``, which must have a ``lang`` column, for looking up the elements of ``words``.

        Returns the DataFrame to select from and a function that maps a word to its value, or null if missing.
        """
        return self._words.bind(rows, words, f"_lookup_{uuid.uuid4().hex}")


class _InlineWords:
    """A hash table of small buckets built from array literals, since Spark's map lookup is a linear scan.

    The language id is XORed into the hash so that the same word gets a different bucket in each language.
    """

    def __init__(self, entries: list[dict], value_type: DataType):
        lang_ids = {
            lang: lang_id
            for lang_id, lang in enumerate(
                sorted({entry["lang"] for entry in entries}), 1
            )
        }
        self._mask = 2 ** max(len(entries) // 2, len(lang_ids)).bit_length() - 1
        buckets = [{} for _ in range(self._mask + 1)]
        for entry in entries:
            buckets[(entry["hash"] ^ lang_ids[entry["lang"]]) & self._mask][
                entry["word"]
            ] = entry["value"]
        self._languages = _array_literal(list(lang_ids), StringType())
        self._lists = _array_literal(
            [",".join(bucket) or None for bucket in buckets], StringType()
        )
        self._values = _array_literal(
            [value for bucket in buckets for value in bucket.values()], value_type
        )
        self._list_starts = _array_literal(
            [0, *accumulate(map(len, buckets))], IntegerType()
        )
        # find_in_set is 1-based and returns 0 when the word is not found.
        self._offsets = _array_literal(
            [None, *range(max(map(len, buckets)))], IntegerType()
        )

    def bind(
        self, rows: DataFrame, words: Column, temp_col: str
    ) -> tuple[DataFrame, ValueLookup]:
        def lookup_value(word: Column) -> Column:
            bucket_index = (
                F.hash(word).bitwiseXOR(F.col(temp_col)).bitwiseAND(self._mask)
            )
            offset = self._offsets[F.find_in_set(word, self._lists[bucket_index])]
            return self._values[offset + self._list_starts[bucket_index]]

        return (
            with_columns_computed_once(
                rows,
                **{
                    temp_col: F.array_position(self._languages, F.col("lang")).cast(
                        "int"
                    )
                },
            ),
            lookup_value,
        )


def _array_literal(items: list, item_type: DataType) -> Column:
    """Build an array from one JSON string, which Catalyst constant-folds far faster than thousands of literals."""
    return F.from_json(
        F.lit(json.dumps(items, separators=(",", ":"))), ArrayType(item_type)
    )


class _JoinedWords:
    """A join-based lookup that adds a map of matched words to each row. Identical texts share one map."""

    def __init__(self, table: Snapshot):
        self._table = table

    def bind(
        self, rows: DataFrame, words: Column, temp_col: str
    ) -> tuple[DataFrame, ValueLookup]:
        keyed_rows = rows.withColumn(
            "_text", F.sha2(F.concat_ws(" ", "lang", words), 256)
        )
        matched = _word_lookup(
            keyed_rows, F.array_distinct(words), ["lang"], ["_text"]
        ).join(self._table, "inner")
        value_map = F.map_from_entries(F.collect_set(F.struct("word", "value"))).alias(
            temp_col
        )
        maps_by_text = snapshot(matched.groupBy("_text").agg(value_map), columnar=True)
        return (
            lookup_join(keyed_rows, maps_by_text, ["_text"]).drop("_text"),
            lambda word: F.col(temp_col)[word],
        )


def _word_lookup(
    rows: DataFrame, words: Column, by: Sequence[str], ids: Sequence[str]
) -> SkewAwareLookup:
    """Build a skew-aware lookup on ``by`` and ``word``, exploding ``words`` into ``position`` and ``word``."""
    exploded_words = F.posexplode(words).alias("position", "word")
    return SkewAwareLookup(
        rows, [*by, "word"], expand=lambda df: df.select(*ids, *by, exploded_words)
    )


def sum_word_values(
    rows: DataFrame,
    words: Column,
    table: Snapshot,
    by: Sequence[str],
    ids: Sequence[str],
    **values: Column,
) -> DataFrame:
    """Sum ``values`` over each row's words, using a lookup table of any size.

    The table is keyed by ``by`` and ``word``; in ``values``, its columns are null for unmatched words.
    Rows with the same ``ids`` and ``by`` must be exact duplicates. They produce one output row, with
    sums across all duplicates and their count in ``n_copies``. Rows without words are dropped.
    """
    joined = _word_lookup(rows, words, by, ids).join(table)
    sums = [F.sum(value).alias(name) for name, value in values.items()]
    return joined.groupBy(*ids, *by).agg(
        F.count_if(F.col("position") == 0).alias("n_copies"), *sums
    )
