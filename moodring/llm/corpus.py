"""Read the corpus tables and join narrow results back to their source documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.folders import Folder
from moodring.functions.arrays import bind
from moodring.llm.joins import join_texts
from moodring.llm.words import plain_words
from moodring.sources.tables import table_path
from moodring.workspace import snapshot

# Typical size of a Parquet row group, which cannot be split across tasks.
_BYTES_PER_CORE = 128 * 2**20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` with all columns present in the files.

    Text processing costs far more than a shuffle, so documents in a few small files are repartitioned across all cores.
    """
    path = table_path(data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    table = spark.read.parquet(path)
    is_underpartitioned = (
        len(table.inputFiles()) < cores
        and Folder(spark, path).size() < cores * _BYTES_PER_CORE
    )
    return (
        table.repartition(cores)
        if name == "documents" and is_underpartitioned
        else table
    )


def doc_key() -> Column:
    """Build the document join key. It is a struct, so it matches even when the id is null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key")


def doc_address() -> Column:
    """Hash a document to a single lookup key, for candidates that are later verified against its text."""
    return F.xxhash64("doc_id", "text").alias("address")


def pack_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in the struct ``row`` to avoid name collisions with the working ``columns``."""
    return docs.select(F.struct("*").alias("row"), *columns)


def row_hash() -> Column:
    """Hash a whole row from ``pack_rows``, of any column types, to break ties deterministically across retries."""
    return F.xxhash64(F.col("row").cast("string"))


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Undo ``pack_rows`` and add ``results``, which replace columns of the same name."""
    row = F.col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_key`` is in ``rejected``."""
    keys = snapshot(rejected.select("doc_key").distinct(), columnar=True)
    return unpack_rows(
        join_texts(pack_rows(docs, doc_key()), keys, "doc_key", "left_anti")
    )


def with_passages(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``doc_key`` and ``passage`` for each ``(address, start, end, ...)`` span.

    The passage holds the plain words in ``[start, end)``, with null for each out-of-bounds
    position. Only the referenced documents are tokenized, once each.
    """
    by_document = spans.groupBy("address").agg(
        F.collect_list(F.struct("*").dropFields("address")).alias("places")
    )
    texts = docs.select(doc_address(), doc_key(), "text")
    matched_docs = join_texts(
        texts, snapshot(by_document, columnar=True), "address", "inner"
    )

    def add_passages(words: Column) -> Column:
        def extract_passage(span: Column) -> Column:
            return F.transform(
                F.sequence(span.start, span.end - 1),
                lambda position: F.get(words, position),
            )

        return F.transform(
            "places", lambda span: span.withField("passage", extract_passage(span))
        )

    return matched_docs.select(
        "doc_key", F.inline(bind(plain_words("text"), add_passages))
    )
