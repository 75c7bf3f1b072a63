"""Schema inference for the raw JSON archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodring.functions.arrays import bind
from moodring.functions.json_values import (
    MAX_DEPTH,
    extract_field_types,
    nesting_depth,
    allow_duplicate_keys,
)
from moodring.sources.tables import read_table
from moodring.workspace import materialize


def count_fields(lines: DataFrame) -> DataFrame:
    """Count lines per field path and JSON type, including nested fields; skip lines that are not JSON objects.

    Spark's built-in schema inference merges conflicting types and provides no counts. Lines that exceed
    its parser's nesting limit are counted under an empty path with the type 'too_deep'.
    """
    payload = F.col("payload")
    is_too_deep = payload.rlike(r"\A\s*\{") & (nesting_depth(payload) > MAX_DEPTH)
    fallback = F.when(
        is_too_deep,
        F.array(
            F.struct(F.lit("").alias("path"), F.lit("too_deep").alias("json_type"))
        ),
    )
    with allow_duplicate_keys(lines.sparkSession):
        fields = lines.select(
            "line_id",
            F.inline(
                F.coalesce(_distinct_structs(extract_field_types(payload)), fallback)
            ),
        )
        by_field = fields.groupBy("path", "json_type")
        return materialize(
            by_field.agg(
                F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
            )
        )


def _distinct_structs(structs: Column) -> Column:
    """Deduplicate a struct array by sorting, since ``array_distinct`` takes quadratic time on structs."""

    def drop_adjacent_duplicates(sorted_structs: Column) -> Column:
        return F.filter(
            sorted_structs,
            lambda item, i: ~item.eqNullSafe(F.get(sorted_structs, i - 1)),
        )

    return bind(F.sort_array(structs), drop_adjacent_duplicates)


def infer_archive_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field path and type in the raw archive, with its line count and first line id."""
    return count_fields(read_table(spark, data_dir, "archive_lines"))
