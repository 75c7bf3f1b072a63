"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = (
    "row doc_key address text_hash block rank number piece bounds lot cut size whole blob path places start end "
    "words terms term position fingerprint leader occurrence digest stratum shares template label score a.b"
).split()

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
        | dict.fromkeys(CLASHING_COLUMNS, pa.string())
    ),
    "labels": pa.schema(
        {
            "doc_id": pa.int64(),
            "quality": pa.int32(),
            "toxic": pa.int32(),
            "text": pa.string(),
        }
    ),
    "benchmark": pa.schema(
        {"item_id": pa.int64(), "text": pa.string(), "words": pa.string()}
    ),
}


def prose(seed: object, n_words: int) -> str:
    """Generate deterministic random text whose words are unlikely to occur under another seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    defaults = {
        "lang": "en",
        "source": "web",
        "n_chars": len(text or ""),
    } | dict.fromkeys(CLASHING_COLUMNS, "extra")
    return {"doc_id": doc_id, "text": text} | defaults | overrides


def documents(texts: list[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and a duplicate ID."""
    return [
        make_document(900_001, None),
        make_document(900_002, ""),
        make_document(900_003, " \t\n\x0b\x0c\r "),
        make_document(900_004, prose("long", 30_000)),
        make_document(900_005, "x" * 50_000),
        make_document(
            900_006,
            "İK Straße ÉTÉ \U0001f600\x00日本語 \x85end",
            lang=None,
            source=None,
            n_chars=None,
        ),
        *[make_document(900_007, prose("repeated row", 60))] * 3,
        make_document(900_008, prose("one id", 70)),
        make_document(900_008, prose("two texts", 70)),
        make_document(None, prose("no id", 80)),
        make_document(-(2**63), prose("lowest id", 25)),
        dict.fromkeys(SCHEMAS["documents"].names),
    ]


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every corpus table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def sort_rows(rows: DataFrame | list) -> list[tuple]:
    """Convert a DataFrame, dicts or tuples to sorted tuples for order-independent comparison."""
    records = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        (
            tuple(row.values()) if isinstance(row, dict) else tuple(row)
            for row in records
        ),
        key=repr,
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def plain(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
