"""Array expressions with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodring.functions.arrays import bind


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums. Each pass doubles the stride, which avoids building arrays by appending."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            totals, lambda total, i: total + F.zeroifnull(F.get(totals, i - stride))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return bind(numbers, scan)


def merged_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping ``(start, end)`` spans and return them sorted. Ends are exclusive."""

    def merge(bounds: Column) -> Column:
        # With both arrays sorted, there is a gap wherever the i-th end precedes the next start.
        starts = F.filter(
            bounds.starts,
            lambda start, i: (i == 0) | (F.get(bounds.ends, i - 1) < start),
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: F.coalesce(end < F.get(bounds.starts, i + 1), F.lit(True)),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind(
        F.struct(
            F.sort_array(spans.start).alias("starts"),
            F.sort_array(spans.end).alias("ends"),
        ),
        merge,
    )


def total_length(spans: Column) -> Column:
    """Sum the lengths of ``(start, end)`` spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
