"""Helpers for comparing a job's output with its reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from saletide.plans.sql import get_statement


def run_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL query and return the expected rows."""
    return run_query(data_dir, get_statement(job_name))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order and floating-point rounding."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_list(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        assert actual[name].type.id == expected[name].type.id, name
        if name in float_cols:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-6, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [(left, right) for left, right in pairs if left != right][
                :5
            ] == [], name
