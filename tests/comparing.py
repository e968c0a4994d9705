"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetwear.schemas import TABLES


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{folder}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys, rounded_keys = [], []
    for column in table.columns:
        if pa.types.is_floating(column.type):
            rounded_keys.append(pc.round(column, 5))
        elif pa.types.is_list(column.type):
            rounded_keys.append(
                pa.array(
                    [str(np.round(cell, 5).tolist()) for cell in column.to_pylist()],
                    pa.string(),
                )
            )
        else:
            exact_keys.append(column)
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_keys + rounded_keys)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> int:
    """Assert that column names, types and rows match, ignoring row order, and return the row count."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"lengths of {name}"
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        assert actual_col.is_null().equals(expected_col.is_null()), f"nulls of {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values of {name}"
    return actual.num_rows
