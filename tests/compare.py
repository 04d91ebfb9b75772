"""Helpers for comparing job results with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aislewatch.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _strip_timezones(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return pa.table(columns, names=table.column_names)


def _sort_key(row: tuple) -> list:
    non_floats = [
        value for value in row if not isinstance(value, float) and value is not None
    ]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return [[value is None for value in row], non_floats, floats]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*[column.to_pylist() for column in table], strict=True), key=_sort_key
    )


def assert_matches_sql(result: DataFrame | pa.Table, data_dir, query: str) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query, ignoring row order."""
    actual = _strip_timezones(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    expected = _strip_timezones(pa.table(connect_duckdb(data_dir).sql(query)))
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)
