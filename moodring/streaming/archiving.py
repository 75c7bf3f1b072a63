"""Streaming jobs that archive tracked raw posts from the live feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.clock import from_epoch_micros, time_bucket, time_literal
from moodring.functions.formats import BATCH_NAME, fill_template
from moodring.functions.json_values import (
    extract_field_types,
    cast_variant_strict,
    parse_json_strict,
    allow_duplicate_keys,
)
from moodring.operators.posts import TRACKED_TERMS, filter_tracked_posts
from moodring.operators.rows import with_columns_computed_once
from moodring.sinks.versions import VersionedOutput
from moodring.sources.archive import parse_archive
from moodring.sources.feed import (
    JSON_OPTIONS,
    SERVICE_POST_SCHEMA,
    deliveries,
    from_service_fields,
    to_service_fields,
)
from moodring.sources.tables import POSTS, read_table
from moodring.streaming.replay import Recording, replay, replay_streams
from moodring.streaming.run import BATCH_SECONDS, LiveRun
from moodring.workspace import materialize


def start_json_archive(
    feed: DataFrame, run: LiveRun, terms: Sequence[str] = TRACKED_TERMS
) -> None:
    """Append every tracked post to ``archive`` as gzip-compressed JSON Lines.

    Records use the service's field names so the archive jobs can read them, and include full-precision timestamps.
    """
    writer = to_service_fields(
        filter_tracked_posts(deliveries(feed), terms)
    ).writeStream.format("json")
    run.start(
        writer.options(path=run.path("archive"), compression="gzip", **JSON_OPTIONS),
        "archive",
    )


def read_json_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived posts exactly as they were delivered, failing on malformed records."""
    return from_service_fields(
        spark.read.schema(SERVICE_POST_SCHEMA)
        .options(mode="FAILFAST", **JSON_OPTIONS)
        .json(path)
    )


def archive_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored posts into a JSON archive and return the tracked posts read back from it."""
    archived = read_json_archive(
        spark, replay(spark, data_dir, start_json_archive).path("archive")
    )
    return archived.select(
        "*", F.col("place").isNotNull().alias("has_place"), "place.*"
    ).drop("place")


def start_raw_archive(
    raw_feed: DataFrame, run: LiveRun, terms: Sequence[str] = TRACKED_TERMS
) -> None:
    """Append the full raw JSON payload of every valid, tracked post to ``archive``, gzip-compressed."""
    # Line breaks are safe to replace: in valid JSON they only occur as whitespace.
    single_line_payload = F.translate("payload", "\r\n", "  ")
    with allow_duplicate_keys(run.spark):
        writer = (
            filter_tracked_posts(parse_archive(raw_feed.select("payload")), terms)
            .select(single_line_payload)
            .writeStream.format("text")
        )
        run.start(
            writer.options(path=run.path("archive"), compression="gzip"), "archive"
        )


def describe_archived_posts(lines: DataFrame) -> DataFrame:
    """Profile each archived post's completeness: its text fields, top-level ``field_names`` and ``n_values``."""
    top_level_fields = F.col("post").cast("MAP<STRING, VARIANT>")
    non_null_fields = F.map_filter(
        top_level_fields, lambda _, value: ~F.is_variant_null(value)
    )
    scalar_fields = F.filter(
        extract_field_types(F.col("payload")),
        lambda field: ~field.json_type.isin("object", "array", "null"),
    )
    with allow_duplicate_keys(lines.sparkSession):
        profile_df = with_columns_computed_once(
            parse_archive(lines), post=parse_json_strict(F.col("payload"))
        ).select(
            "post_id",
            "created_at",
            "text",
            cast_variant_strict(
                F.variant_get("post", "$.user.screenName", "VARIANT"), "STRING"
            ).alias("screen_name"),
            cast_variant_strict(
                F.variant_get("post", "$.retweetedStatus.text", "VARIANT"), "STRING"
            ).alias("original_text"),
            F.sort_array(F.map_keys(non_null_fields)).alias("field_names"),
            F.size(scalar_fields).alias("n_values"),
        )
        return materialize(profile_df, columnar=True)


def archive_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the service's JSON lines into a raw archive and profile the tracked posts read back from it."""
    run = replay_streams(
        [Recording(read_table(spark, data_dir, "archive_lines"), F.col("line_id"))],
        start_raw_archive,
    )
    return describe_archived_posts(spark.read.text(run.path("archive")).toDF("payload"))


def _hour_partition(timestamp: Column) -> Column:
    """Return the hourly partition value as a yyyyMMddHH integer."""
    return (
        (F.year(timestamp).cast("long") * 100 + F.month(timestamp)) * 100
        + F.dayofmonth(timestamp)
    ) * 100 + F.hour(timestamp)


def start_batch_dump(
    feed: DataFrame, run: LiveRun, terms: Sequence[str] = TRACKED_TERMS
) -> None:
    """Append every tracked post to ``dump`` as the line ``<batch name> TAB <post_id> TAB <post as JSON>``.

    A batch is a five-second bucket of arrival time, independent of the trigger that read it, and is named
    by its end in epoch milliseconds. Output is partitioned by hour, since partitioning by batch would
    create 17,280 directories a day.
    """
    batch_name = fill_template(
        BATCH_NAME,
        (time_bucket("received_at", BATCH_SECONDS) + 1) * (BATCH_SECONDS * 1000),
    )
    line = F.concat_ws(
        "\t", batch_name, "post_id", F.to_json(F.struct(*feed.columns), JSON_OPTIONS)
    )
    hour = _hour_partition(F.col("received_at"))
    lines = filter_tracked_posts(deliveries(feed), terms).select(
        line.alias("value"), hour.alias("hour")
    )
    run.start(
        lines.writeStream.format("text")
        .partitionBy("hour")
        .option("path", run.path("dump")),
        "dump",
    )


def _read_dump_lines(spark: SparkSession, path: str) -> DataFrame:
    batch_name, post_id, post_json = (
        F.split("value", "\t", 3)[index] for index in range(3)
    )
    fields = {
        "batch_name": batch_name,
        "post_id": post_id.cast("long"),
        "post": F.from_json(post_json, POSTS, JSON_OPTIONS),
    }
    return spark.read.text(path, lineSep="\n").withColumns(fields)


def read_dump(
    spark: SparkSession, path: str, time_range: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Read dumped posts with their ``batch_name``, optionally only those received in ``[start, end)`` (UTC)."""
    lines = _read_dump_lines(spark, path)
    if time_range is not None and "hour" in lines.columns:
        start, end = map(time_literal, time_range)
        partition_filter = F.col("hour").between(
            _hour_partition(start), _hour_partition(end)
        )
        lines = lines.filter(
            partition_filter
            & (F.col("post.received_at") >= start)
            & (F.col("post.received_at") < end)
        )
    return lines.select("batch_name", "post.*")


def publish_manifest(
    spark: SparkSession, dump_path: str, output_path: str
) -> DataFrame:
    """Write per-batch statistics for ``dump_path`` to ``output_path`` and return them, without parsing post JSON."""
    batch_stats = (
        _read_dump_lines(spark, dump_path)
        .groupBy("batch_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("post_id").alias("n_posts"),
            F.min("post_id").alias("min_post_id"),
            F.max("post_id").alias("max_post_id"),
        )
    )
    end_ms = F.regexp_extract("batch_name", BATCH_NAME % r"(-?\d+)", 1).cast("long")
    manifest = batch_stats.select(
        from_epoch_micros(end_ms * 1000).alias("batch_end"), "*"
    )
    return VersionedOutput(spark, output_path).publish_table(manifest)


def dump_post_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored posts into five-second text batches and return their manifest."""
    run = replay(spark, data_dir, start_batch_dump)
    return publish_manifest(spark, run.path("dump"), run.path("manifest"))
