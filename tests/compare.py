"""Helpers for comparing Spark results with DuckDB query results or expected rows."""

import math
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from gripewatch.extract import TABLE_SCHEMAS


def run_sql(sql: str, extract_dir: str) -> list[dict[str, Any]]:
    """Run a DuckDB query against an extract's tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(
                str(Path(extract_dir) / f"{name}.parquet")
            ).create_view(name)
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def as_dicts(rows: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame as a list of plain Python dicts."""
    return [row.asDict(recursive=True) for row in rows.collect()]


def as_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def assert_same_rows(
    actual: list[dict[str, Any]],
    expected: list[dict[str, Any]],
    *,
    ordered: bool = False,
) -> None:
    """Assert that rows, column names and column order match, comparing floats within a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_non_float_sort_key)
        expected = sorted(expected, key=_non_float_sort_key)
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"{got!r:.600} is not {wanted!r:.600}"


def _non_float_sort_key(row: dict[str, Any]) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _values_match(got: Any, wanted: Any) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, dict):
        return list(got) == list(wanted) and _values_match(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(got, float)
        else got == wanted
    )
