"""Parser for console output captured from live report runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodring.operators.rows import with_columns_computed_once

REPORT_MARKER = "####"

_REPORT_LINE_PATTERN = r"\A####[a-z]{2}; \d\d-\d\d-\d\d (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d; \d{1,18};-?\d{1,18}\z"


def parse_report_lines(console_lines: DataFrame) -> DataFrame:
    """Filter to lines containing the report marker and add their parsed fields.

    ``is_valid`` is true if the whole line matches the report format and has a valid date. Otherwise
    ``lang``, ``printed_time``, ``morning_time``, ``n_pairs`` and ``score_sum`` are null.
    ``morning_time`` is the printed 12-hour time interpreted as AM.
    """
    report_lines = console_lines.filter(F.col("line").contains(REPORT_MARKER))
    split_df = with_columns_computed_once(
        report_lines,
        _parts=F.when(
            F.col("line").rlike(_REPORT_LINE_PATTERN), F.split("line", "; ?")
        ),
    )
    prefix, printed_time, n_pairs, score_sum = (
        F.get("_parts", index) for index in range(4)
    )
    am_time_str = F.concat(
        F.lit("20"), F.replace(printed_time, F.lit(" 12:"), F.lit(" 00:"))
    )
    parsed_df = split_df.withColumn(
        "morning_time", am_time_str.try_cast("timestamp_ntz")
    )
    is_valid = F.col("morning_time").isNotNull()
    return parsed_df.select(
        *console_lines.columns,
        is_valid.alias("is_valid"),
        F.when(is_valid, F.right(prefix, F.lit(2))).alias("lang"),
        F.when(is_valid, printed_time).alias("printed_time"),
        "morning_time",
        F.when(is_valid, n_pairs.cast("long")).alias("n_pairs"),
        F.when(is_valid, score_sum.cast("long")).alias("score_sum"),
    )
