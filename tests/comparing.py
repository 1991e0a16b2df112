"""Compare results as multisets of rows, ignoring order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelhouse.sources import tables
from funnelhouse.sources.warehouse import Warehouse
from tests.row_by_row import ModelWarehouse, with_parsed_payloads


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def run_sql(folder: Path, query: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a folder."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in folder.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(query))


def _sort_key(row: dict) -> list[str]:
    return [
        repr(_normalize_value(row[name]))
        for name in sorted(row)
        if not isinstance(row[name], float)
    ]


def _normalize_value(value):
    """Normalize a value so that equal values have the same repr."""
    if hasattr(value, "timestamp"):
        return value.timestamp()
    if hasattr(value, "as_integer_ratio"):
        return value.as_integer_ratio()
    return None if isinstance(value, dict) else value


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring order. Only doubles are compared with a tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, folder: Path, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"\n{_get_column_types(actual)}\n!=\n{_get_column_types(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_tables(warehouse: Warehouse, model: ModelWarehouse) -> None:
    """Assert that all raw, typed, bridge and metrics tables exist and match the reference model."""
    for table in (*tables.RAW_TABLES, *tables.TYPED_TABLES, tables.DEAL_METRICS):
        assert warehouse.is_written(table), f"{table.name} is not written"
        assert_same_rows(
            with_parsed_payloads(collect_rows(warehouse.read(table))), model.rows(table)
        )
