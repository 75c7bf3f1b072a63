"""Schemas and readers for the service's Parquet tables. All timestamps are UTC, stored without a time zone."""

from pyspark.sql import DataFrame, SparkSession

POSTS = (
    "post_id BIGINT, created_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, user_id BIGINT, lang STRING, "
    "text STRING, followers INT, repost_of_id BIGINT, repost_of_user_id BIGINT, reply_to_id BIGINT, "
    "client_app STRING, place STRUCT<country_code: STRING, town: STRING>"
)

SCHEMAS = {
    "posts": POSTS,
    "archive_lines": "line_id BIGINT, file_name STRING, payload STRING",
    "word_lists": "word STRING, lang STRING, kind STRING, line_no BIGINT",
    "large_word_lists": "word STRING, lang STRING, kind STRING",
    "word_list_edits": (
        "edit_id BIGINT, edited_at TIMESTAMP_NTZ, lang STRING, kind STRING, word STRING, edit_op STRING"
    ),
    "track_terms": "term_id BIGINT, topic STRING, term STRING",
    "post_labels": "post_id BIGINT, rater_id BIGINT, label STRING, labeled_at TIMESTAMP_NTZ",
    "post_deletions": "post_id BIGINT, user_id BIGINT, notified_at TIMESTAMP_NTZ",
    "capture_runs": "run_id BIGINT, site STRING, started_at TIMESTAMP_NTZ",
    "console_lines": "run_id BIGINT, line_no BIGINT, line STRING",
    "sentence_model": "word STRING, lang STRING, word_role STRING, valence INT",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def is_table(path: str) -> bool:
    """Check by extension whether ``path`` is a Parquet table rather than a directory of text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the declared schema of table ``name``, avoiding file reads for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_table_at(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]
