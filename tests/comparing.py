"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb

TABLES = (
    "loan_relations",
    "loan_accounts",
    "deposit_accounts",
    "loan_payments",
    "persons",
    "upload_files",
    "run_requests",
    "documents",
    "embeddings",
)

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "INTEGER[]": "array<int>",
    "VARCHAR[]": "array<string>",
}


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def assert_matches_sql(df, data_dir, sql):
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_rows_equal(df, expected_rows)


def assert_rows_equal(df, expected):
    """Assert that ``df`` has the expected rows in any order, within floating-point tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _order(row):
    """Return a sort key with exact values first, so rounding cannot change how rows are paired."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(one, other):
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, (int, float)):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
