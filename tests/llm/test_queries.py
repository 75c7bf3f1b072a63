"""Invariants shared by all corpus reports."""

import inspect
import re

import pytest
from pyspark.sql import DataFrameWriter

from moodring.limits import BROADCAST_BYTES
from moodring.llm import queries
from moodring.session import session_settings
from moodring.workspace import materialize
from tests.llm.building import sort_rows, write_tables

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


@pytest.mark.parametrize("name", REPORTS)
def test_empty_tables_produce_empty_report(spark, tmp_path, name):
    report = REPORTS[name](spark, write_tables(tmp_path))
    assert report.columns[0] == "doc_id" and report.collect() == []


@pytest.mark.parametrize("name", REPORTS)
def test_results_match_with_broadcast_joins_disabled(spark, sample_dir, name):
    expected = sort_rows(REPORTS[name](spark, sample_dir))
    no_broadcast_conf = {
        BROADCAST_BYTES.key: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, no_broadcast_conf | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert sort_rows(REPORTS[name](spark, sample_dir)) == expected


def test_text_column_is_pruned_from_exploded_rows(spark, sample_dir, monkeypatch):
    """Evaluating an expression on the text after a Generate node would be quadratic in the text length."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    for report in (queries.benchmark_overlap, queries.license_labels):
        materialize(report(spark, sample_dir), columnar=True)
    passthrough_columns = re.findall(
        r"Generate .*, \[(.*?)\], (?:true|false), \[", "\n".join(plans)
    )
    assert passthrough_columns and not any(
        re.search(r"\btext#", columns) for columns in passthrough_columns
    )
