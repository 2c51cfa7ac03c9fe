"""Helpers for comparing a job's output with a DuckDB reference query or another run."""

import inspect
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def get_sql_path(job: Callable) -> Path:
    """Return the path of the reference SQL for ``job``. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(
            left, right, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring order.

    The non-float, non-nested columns are used as sort keys and must uniquely identify each row.
    """
    assert sorted(actual.column_names) == sorted(expected.column_names), set(
        actual.column_names
    ) ^ set(expected.column_names)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        mismatches = [pair for pair in pairs if not _is_close(*pair)]
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
