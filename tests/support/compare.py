"""Order-insensitive row comparison, with a float tolerance for differences in summation order."""

import math
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from trinket.sources.tables import SCHEMAS, table_path


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(statement: str, data_dir: str):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that DataFrames or lists of tuples or dicts match in any order, counting duplicates."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert is_close(left, right, tolerance), f"{left} is not {right}"
    assert len(actual) == len(expected)


def is_close(left, right, tolerance) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def _to_tuples(rows) -> list[tuple]:
    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def _sort_key(row: tuple):
    """Sort by exact values, then rounded floats, so floating-point error does not reorder rows."""
    values = [v.timestamp() if isinstance(v, datetime) else v for v in row]
    return (
        repr(
            [
                value
                for value in values
                if not isinstance(value, (list, float)) or value is None
            ]
        ),
        repr([f"{value:.12g}" for value in values if isinstance(value, float)]),
    )
