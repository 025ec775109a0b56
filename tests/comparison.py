"""Helpers for comparing Spark results with DuckDB query results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from loadbay.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same column names, column order, types and rows, ignoring row order."""
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    actual_rows = _to_row_counter(actual)
    expected_rows = _to_row_counter(expected)
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _describe_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {describe_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, describe_type(field.type)) for field in schema]


def _to_row_counter(table: pa.Table) -> Counter:
    def normalize_values(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if pa.types.is_list(column.type):
            return [tuple(value) for value in column.to_pylist()]
        return column.to_pylist()

    return Counter(zip(*map(normalize_values, table.columns)))
