"""Helpers for comparing query results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from fiberbooks.sources.tables import SOURCE_TABLES, HISTORY, PORTS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect(
        config={"memory_limit": "4GB", "max_temp_directory_size": "0B"}
    )
    for table in (*SOURCE_TABLES, PORTS, HISTORY):
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats with a tolerance."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        if not actual[field.name].equals(expected[field.name]):
            values = expected[field.name].to_pylist()
            expected_values = (
                pytest.approx(values, abs=1e-6)
                if pa.types.is_floating(field.type)
                else values
            )
            assert actual[field.name].to_pylist() == expected_values, field.name
