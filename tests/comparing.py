"""Helpers for comparing Spark, DuckDB and plain Python results, ignoring row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickstone.functions.times import epoch_us
from tickstone.sources.snapshot import TABLE_SCHEMAS


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in a snapshot directory and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table()


def collect_records(result):
    """Collect rows as dicts, converting timestamps to epoch microseconds and lists to tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = map(_normalize_column, table.columns)
    return [
        dict(zip(table.column_names, row, strict=True))
        for row in zip(*columns, strict=True)
    ]


def rows(result):
    """Convert a DataFrame, Arrow table or list of tuples to a sorted list of normalized tuples."""
    if isinstance(result, DataFrame | pa.Table):
        return sorted(
            (tuple(record.values()) for record in collect_records(result)), key=_order
        )
    return sorted(map(_normalize_value, result), key=_order)


def assert_same_rows(actual, expected):
    """Assert that two results are equal as multisets, comparing doubles to nine significant digits."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def _normalize_column(column):
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us", "UTC")).cast(pa.int64()).to_pylist()
    return (
        map(_normalize_value, column.to_pylist())
        if pa.types.is_nested(column.type)
        else column.to_pylist()
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return epoch_us(value)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _order(row):
    """Return a sort key that compares non-float values first, so rounding errors cannot misalign rows."""
    exact_values = [None if isinstance(value, float) else value for value in row]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return repr(exact_values), float_keys


def _values_match(one, other):
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(one)
            and math.isnan(other)
        )
    return type(one) is type(other) and one == other
