"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as naive UTC datetimes."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in to_records(data)]


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB SQL statement with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | pa.Table | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        sorted(
            to_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str | Path) -> None:
    expected = run_sql(statement, data_dir)
    assert len(expected) > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that rounding errors rarely affect row order."""
    exact = [str(value) for value in row if not isinstance(value, float)]
    rounded = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact, rounded
