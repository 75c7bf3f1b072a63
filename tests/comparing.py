"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodring.sources.tables import SCHEMAS, table_path
from moodring.statements import with_shared_relations


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query against the shared relations and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(with_shared_relations(query), data_dir).to_pylist()
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Convert list columns to strings and sort by all columns, with floating-point keys last."""
    columns = {
        name: (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_list(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def assert_same_rows(actual_df: DataFrame, expected_table: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a relative tolerance of 1e-9."""
    actual = _sort_table(actual_df.toArrow())
    expected = _sort_table(expected_table)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
