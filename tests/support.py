"""Test helpers for writing input tables and comparing results."""

import math
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tastekin.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def create_arrow_table(rows, schema):
    fields = [
        (name, ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, filling missing trailing fields with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_ratings_df(spark, ratings):
    """Create a ratings DataFrame from ``{(user, movie): rating}``."""
    rows = [(*pair, rating) for pair, rating in ratings.items()]
    return create_df(spark, rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE")


def add_rows(folder, **tables):
    """Append one Parquet file to each named input table, and create other missing tables empty."""
    for name, schema in SCHEMAS.items():
        path = Path(folder) / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            # Write, then rename, so a running stream never reads a partial file.
            temp_path = path / "_draft"
            pq.write_table(create_arrow_table(tables.get(name, []), schema), temp_path)
            temp_path.rename(path / f"{uuid4()}.parquet")
    return str(folder)


def run_sql(query, folder):
    """Run a DuckDB query over the input tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_rows(result):
    return [
        tuple(row)
        for row in (result.collect() if hasattr(result, "collect") else result)
    ]


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of tuples have the same rows, ignoring order.

    Floats are compared to nine significant digits.
    """
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert _values_match(row, expected_row), f"{row} should be {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(value, wanted):
    if isinstance(value, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(value) == len(wanted) and all(map(_values_match, value, wanted))
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
