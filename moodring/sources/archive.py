"""Read and parse the raw archive: one JSON post per line, using the posting service's field names."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from moodring.functions.clock import from_epoch_micros
from moodring.functions.json_values import cast_variant_strict, parse_json_strict
from moodring.functions.text import is_blank
from moodring.operators.joins import lookup_join
from moodring.operators.rows import with_columns_computed_once
from moodring.sources.tables import is_table, read_table_at
from moodring.workspace import snapshot

# The declared schema. Values stay VARIANT until their JSON type has been validated.
ARCHIVED_POST_SCHEMA = (
    "STRUCT<id: VARIANT, createdAt: VARIANT, lang: VARIANT, text: VARIANT, user: STRUCT<id: VARIANT>, "
    "retweetedStatus: STRUCT<id: VARIANT>, place: STRUCT<countryCode: VARIANT>>"
)
LATEST_CREATED_MS = 4_000_000_000_000


def load_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive from a directory of text files, or from a ``*.parquet`` table of lines."""
    return (
        read_table_at(spark, path, "archive_lines")
        if is_table(path)
        else read_archive_files(spark, path)
    )


def read_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read plain or compressed text files as ``(line_id, file_name, line_no, payload)``.

    ``line_no`` starts at 1 in each file and forms a stable key with ``file_name``. ``line_id`` is
    sequential across files in name order, so it changes when files are added or removed. A first pass
    counts the lines in each file block, so lines are numbered without shuffling or copying payloads.
    """
    lines = spark.read.text(archive_dir, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("payload"),
    )
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("position").alias("first"), F.count("*").alias("n_lines")
    )

    def count_preceding_lines(window_spec: WindowSpec) -> Column:
        return F.sum("n_lines").over(window_spec) - F.col("n_lines")

    offsets = {
        "in_folder": count_preceding_lines(
            Window.partitionBy(F.lit(0)).orderBy("file_name", "block")
        ),
        "in_file": count_preceding_lines(
            Window.partitionBy("file_name").orderBy("block")
        ),
    }
    with_offsets = lookup_join(
        lines, snapshot(blocks.withColumns(offsets)), ["file_name", "block"]
    )
    block_line_no = F.col("position") - F.col("first") + 1
    validated_line_no = F.when(
        block_line_no.between(1, F.col("n_lines")), block_line_no
    ).otherwise(
        F.raise_error(
            "the archive's files were split differently between two passes; run the job again"
        )
    )
    line_id, line_no = (validated_line_no + F.col(offset) for offset in offsets)
    return with_offsets.select(
        line_id.alias("line_id"), "file_name", line_no.alias("line_no"), "payload"
    )


def parse_archive(lines: DataFrame) -> DataFrame:
    """Add a ``status`` and the typed post columns, which are null unless the status is 'ok'.

    The other statuses are 'blank', 'malformed' (not one complete JSON object), 'bad_id' and
    'bad_time'. Lines are read as VARIANT because Spark's struct reader coerces numbers and objects
    to strings and cannot distinguish a type mismatch from a corrupt record. A line with duplicate keys
    is malformed unless ``allow_duplicate_keys`` is in effect.
    """
    parsed = _with_parsed_post(lines).withColumns(
        {
            "post_id": _get_integer_field("id"),
            "created_ms": _get_integer_field("createdAt"),
        }
    )
    status = (
        F.when(is_blank("payload"), "blank")
        .when(F.col("_post").isNull(), "malformed")
        .when(F.col("post_id").isNull(), "bad_id")
        .when(F.col("created_ms").between(0, LATEST_CREATED_MS), "ok")
        .otherwise("bad_time")
    )
    fields = {
        "post_id": F.col("post_id"),
        "created_at": from_epoch_micros(F.col("created_ms") * 1000),
        "user_id": _get_integer_field("user.id"),
        "lang": _get_string_field("lang"),
        "text": _get_string_field("text"),
        "repost_of_id": _get_integer_field("retweetedStatus.id"),
        "country_code": _get_string_field("place.countryCode"),
    }
    typed_cols = [
        F.when(F.col("status") == "ok", value).alias(name)
        for name, value in fields.items()
    ]
    return parsed.withColumn("status", status).select(
        *lines.columns, "status", *typed_cols
    )


def _with_parsed_post(lines: DataFrame) -> DataFrame:
    """Parse the payload into ``_post`` using ``ARCHIVED_POST_SCHEMA``, if it is exactly one JSON object."""
    return with_columns_computed_once(
        lines, _post=parse_json_strict(F.col("payload"), ARCHIVED_POST_SCHEMA)
    )


def _get_integer_field(path: str) -> Column:
    return cast_variant_strict(F.col(f"_post.{path}"), "BIGINT")


def _get_string_field(path: str) -> Column:
    return cast_variant_strict(F.col(f"_post.{path}"), "STRING")
