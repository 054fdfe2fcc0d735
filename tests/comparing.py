"""Helpers for comparing a job's output with its reference SQL."""

import math
from collections import defaultdict
from datetime import datetime

import duckdb

from salesmart.definitions import with_dependencies
from salesmart.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def run_sql(query, data_dir):
    """Run a DuckDB query over ``data_dir`` and return its schema, in Spark ``dtypes`` format, and its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(query, data_dir):
    """Return the rows of a query that may reference the raw tables and any of the library's SQL definitions."""
    return run_sql(with_dependencies(query), data_dir)[1]


def files_by_year(table):
    files = defaultdict(set)
    for path in table.inputFiles():
        files[path.split("/year=")[1].partition("/")[0]].add(path)
    return files


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows are equal as multisets, or as sequences if ``ordered``. Floats are compared with a tolerance."""
    actual, expected = (
        [tuple(map(_normalize_value, row)) for row in rows]
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, query, data_dir, ordered=False):
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows, ordered)


def _values_match(a, b):
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11) if both_floats else a == b


def _normalize_value(value):
    if isinstance(value, datetime):
        return round(value.timestamp() * 1_000_000).to_bytes(8, "big", signed=True)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row):
    return [
        f"{value + 0.0:.8g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
