"""Helpers for comparing results with expected rows or reference SQL, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelscope.definitions import get_job_sql, with_shared_ctes
from tests.support.tables import TABLES


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(source) / f"{table}.parquet"
            connection.read_parquet(
                f"{path}/*" if path.is_dir() else str(path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def query_with_definitions(source: str, query: str) -> list[dict]:
    """Run a query with the SQL definitions' shared CTEs in scope and return its rows."""
    return run_sql(source, with_shared_ctes(query)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(
    rows: DataFrame | pa.Table | list, *columns: str
) -> list[tuple]:
    """Return the rows as a sorted list of tuples."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    tuples = (
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    )
    return sorted(tuples, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_tuples(actual)
    expected = collect_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_definition(result_df: DataFrame, source: str, job: str) -> None:
    """Assert that the result's column names, types and rows match the job's SQL definition."""
    actual = result_df.toArrow()
    expected = run_sql(source, get_job_sql(job))
    actual_schema, expected_schema = (
        {f.name: f.type for f in table.schema} for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected.select(actual.column_names))


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return (1, value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
