"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from minutebars.plans.sql import prepend_views


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(path.stem)
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by scalar columns, floats last, so that rounding differences cannot reorder rows."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order, with a 1e-9 float tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(expected_column.is_null()), name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_column.equals(expected_column):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {mismatch[0]} instead of {mismatch[1]}"
            )


def query(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB against ``data_dir``. The query may reference the shared views."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_views(sql)).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the result of ``sql`` on ``data_dir`` is non-empty and matches ``actual_df``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(actual_df.toArrow(), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output, which is the executed plan once ``df`` is collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
