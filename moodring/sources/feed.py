"""File-based streaming source for the live feed of posts.

A row with a null ``post_id`` is a keep-alive. It signals that everything received before its
``received_at`` has been delivered, which lets windows close while the feed is idle.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from moodring.functions.clock import (
    to_epoch_micros,
    floor_div,
    from_epoch_micros,
    from_instant,
    time_literal,
)
from moodring.sources.tables import POSTS

# "parquet" and "json" use the ``posts`` table schema; "service-json" is JSON Lines in the service's own schema.
FEED_FORMATS = ("parquet", "json", "service-json")

# The service's fields, plus the full-precision creation and arrival timestamps that a collector may add.
SERVICE_POST_SCHEMA = (
    "id BIGINT, createdAt BIGINT, lang STRING, text STRING, source STRING, inReplyToStatusId BIGINT, "
    "user STRUCT<id: BIGINT, followersCount: INT>, place STRUCT<countryCode: STRING, name: STRING>, "
    "retweetedStatus STRUCT<id: BIGINT, user: STRUCT<id: BIGINT>>, created_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
)

# Spark's default JSON timestamp format only has millisecond precision.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# End-of-stream sentinel: a keep-alive with this timestamp closes every window.
END_OF_FEED = datetime(9000, 1, 1)


def read_feed(
    spark: SparkSession,
    source: str,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files in ``source``, oldest first, as a stream of posts and keep-alives."""
    reader = _build_stream_reader(spark, max_files_per_batch)
    if file_format == "service-json":
        return from_service_json(
            reader.text(source).withColumn(
                "timestamp", F.col("_metadata.file_modification_time")
            )
        )
    return reader.schema(POSTS).format(file_format).options(**JSON_OPTIONS).load(source)


def read_raw_feed(
    spark: SparkSession, source: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the service's JSON lines from ``source`` as an unparsed ``payload`` column."""
    return _build_stream_reader(spark, max_files_per_batch).text(source).toDF("payload")


def _build_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader
        if max_files_per_batch is None
        else reader.option("maxFilesPerTrigger", max_files_per_batch)
    )


def from_service_json(messages: DataFrame) -> DataFrame:
    """Parse messages with ``value`` and ``timestamp`` columns, as in Spark's Kafka source, into feed rows.

    A message without a valid id, such as the empty line that keeps a connection open, becomes a keep-alive.
    """
    parsed = F.from_json(
        F.col("value").cast("string"), SERVICE_POST_SCHEMA, JSON_OPTIONS
    )
    service_posts = messages.select(parsed.alias("post"), "timestamp").select(
        "post.*", "timestamp"
    )
    normalized_cols = {
        "received_at": F.coalesce("received_at", from_instant("timestamp")),
        "inReplyToStatusId": F.nullif("inReplyToStatusId", F.lit(-1)),
    }
    return from_service_fields(service_posts.withColumns(normalized_cols))


def from_service_fields(service_posts: DataFrame) -> DataFrame:
    """Map ``SERVICE_POST_SCHEMA`` columns to the ``posts`` table schema."""
    return service_posts.select(
        F.col("id").alias("post_id"),
        F.coalesce(
            "created_at", from_epoch_micros(F.try_multiply("createdAt", F.lit(1000)))
        ).alias("created_at"),
        "received_at",
        F.col("user.id").alias("user_id"),
        "lang",
        "text",
        F.col("user.followersCount").alias("followers"),
        F.col("retweetedStatus.id").alias("repost_of_id"),
        F.col("retweetedStatus.user.id").alias("repost_of_user_id"),
        F.col("inReplyToStatusId").alias("reply_to_id"),
        F.col("source").alias("client_app"),
        F.col("place")
        .cast("STRUCT<country_code: STRING, town: STRING>")
        .alias("place"),
    )


def to_service_fields(posts: DataFrame) -> DataFrame:
    """Map ``posts`` columns to ``SERVICE_POST_SCHEMA``; the inverse of ``from_service_fields``."""
    is_repost = F.coalesce("repost_of_id", "repost_of_user_id").isNotNull()
    post_struct = F.struct(
        "post_id",
        floor_div(to_epoch_micros("created_at"), 1000),
        "lang",
        "text",
        "client_app",
        "reply_to_id",
        F.struct("user_id", "followers"),
        "place",
        F.when(is_repost, F.struct("repost_of_id", F.struct("repost_of_user_id"))),
        "created_at",
        "received_at",
    )
    return posts.select(
        post_struct.cast(StructType.fromDDL(SERVICE_POST_SCHEMA)).alias("post")
    ).select("post.*")


def deliveries(feed: DataFrame) -> DataFrame:
    """Filter out keep-alive rows."""
    return feed.filter(F.col("post_id").isNotNull())


def keep_alive(spark: SparkSession, timestamp: datetime) -> DataFrame:
    """Return a single keep-alive row for the UTC ``timestamp``."""
    return spark.range(1, numPartitions=1).select(
        time_literal(timestamp).alias("received_at")
    )


def send_keep_alive(
    spark: SparkSession, source: str, timestamp: datetime, file_format: str = "parquet"
) -> None:
    """Append a keep-alive for the UTC ``timestamp`` to the feed in ``source``."""
    writer = keep_alive(spark, timestamp).write.format(
        file_format.removeprefix("service-")
    )
    writer.options(**JSON_OPTIONS).mode("append").save(source)
