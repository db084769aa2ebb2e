"""Helpers for comparing results as multisets of rows, with a tolerance for floats only."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadstead.sources.dataset import TABLES, table_path


def run_sql(dataset_dir: str, sql: str) -> pa.Table:
    """Run `sql` in an in-process DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(dataset_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def fetch_rows(dataset_dir: str, sql: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return [tuple(row.values()) for row in run_sql(dataset_dir, sql).to_pylist()]


def _sort_key(row: Sequence) -> tuple:
    exact_key = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact_key, [
        (1, 0.0) if math.isnan(value) else (0, round(value, 9)) for value in floats
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _values_match(left, right, tolerance)
            for left, right in zip(row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"found {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, dataset_dir: str, sql: str) -> None:
    """Assert that `result` matches the columns, types and rows of `sql` run on the dataset."""
    actual = result.toArrow()
    expected = run_sql(dataset_dir, sql)
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    columns = actual.column_names
    assert_rows(
        *(
            zip(*[table[name].to_pylist() for name in columns])
            for table in (actual, expected)
        )
    )
