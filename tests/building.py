"""Helpers for building small test tables. All posts, words and labels are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodring.sources.tables import SCHEMAS, table_path

START = datetime(2021, 3, 28, 2, 0)

# The test posts arrive during the hour that this zone skips for daylight saving time.
NON_UTC_TIME_ZONE = "Europe/Rome"


def make_word_list_rows(word_lists: dict[tuple[str, str], list[str]]) -> list[dict]:
    return [
        {"lang": lang, "kind": kind, "word": word, "line_no": line_no}
        for (lang, kind), words in word_lists.items()
        for line_no, word in enumerate(words, 1)
    ]


# "like" is both positive and a stop word, "sharp" both positive and negative; Italian has no negative list.
WORD_LISTS = make_word_list_rows(
    {
        ("en", "stop"): ["the", "like", "not", "the", ""],
        ("en", "pos"): [
            "good",
            "kind",
            "like",
            "sharp",
            "good",
            "all-round",
            "Great",
            "café",
            "fine ",
        ],
        ("en", "neg"): ["bad", "awful", "sharp", "can't"],
        ("en", "slang"): ["meh"],
        ("it", "stop"): ["il"],
        ("it", "pos"): ["bello", "bad"],
        ("br", "stop"): ["de"],
        ("br", "pos"): ["bom", "ótimo"],
        ("br", "neg"): ["ruim", "good"],
        ("es", "pos"): ["good"],
    }
)

SENTENCE_MODEL = [
    {"lang": "en", "word": word, "word_role": role, "valence": valence}
    for role, valences in {
        "plain": {"good": 100, "bad": -30, "café": 7, "all-round": 3, "the": 0},
        "negator": {"not": 0, "can't": -1},
        "booster": {"very": 0, "sharp": 5},
        "contrast": {"but": 0, "like": 11},
    }.items()
    for word, valence in valences.items()
]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def post(
    post_id: int, text: str | None = "covid good #a", second: float = 0, **columns
) -> dict:
    """Build a post record created and received ``second`` seconds after ``START``."""
    timestamps = {"created_at": at(second), "received_at": at(second)}
    return {
        "post_id": post_id,
        "user_id": 1,
        "lang": "en",
        "text": text,
        **timestamps,
        **columns,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_text_lines(directory: Path | str) -> list[str]:
    """Read the lines of all text part files under a directory, in path order."""
    files = sorted(Path(str(directory).removeprefix("file:")).rglob("part-*.txt"))
    return [
        line for file in files for line in file.read_bytes().decode().split("\n")[:-1]
    ]
