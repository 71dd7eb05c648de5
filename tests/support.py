"""Shared test data builders and assertion helpers."""

import inspect
import math
import os
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentalscope import domain as d
from rentalscope.runtime import create_local_df

TABLE_NAMES = (
    "rentals",
    "nested_rentals",
    "rental_docs",
    "score_requests",
    "form_requests",
    "saved_models",
)

DEFAULT_RENTAL = {
    d.CUSTOMER: "Ana",
    d.FILM: "F1",
    d.TITLE: "F1",
    d.GENRE: "Drama",
    d.REVENUE: 2.99,
    d.RENTED_AT: datetime(2024, 5, 27),
    d.LENGTH: 90.0,
    d.PRICE: 0.99,
    d.RATING: "G",
    d.RENTAL_DAYS: 3,
    d.REPLACEMENT_COST: 9.99,
    d.CAST: ["X"],
    d.CAST_SIZE: 1.0,
}


def documents(spark, *texts):
    """Create a DataFrame of raw documents with sequential ids starting at 1."""
    return create_local_df(
        spark, enumerate(texts, start=1), "rental_id bigint, doc string"
    )


def write_table(table, data_dir, rows):
    """Write dicts to a source table, with keys starting at 1 and nulls for missing columns."""
    keyed_rows = [{table.key: key, **row} for key, row in enumerate(rows, start=1)]
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(pa.Table.from_pylist(keyed_rows, schema), table.location(data_dir))


def collect_records(df, *order_by):
    """Collect a DataFrame as a list of dicts, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order_by]
    )


def column(df, name, order_by=d.RENTAL_ID):
    """Collect one DataFrame column as a list."""
    return [row[name] for row in collect_records(df, order_by)]


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_public_functions(module):
    """Return a module's public functions keyed by name, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_sql(data_dir, sql):
    """Run a DuckDB query on the source tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = f"{data_dir}/{name}.parquet"
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(pattern).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    row_lists = [
        data if isinstance(data, list) else collect_records(data)
        for data in (actual, expected)
    ]
    actual, expected = (sorted(rows, key=_sort_key) for rows in row_lists)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched_columns = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: got {actual_row}, expected {expected_row}"


def _sort_key(row):
    """Sort by non-float values first, so rounding error at any depth cannot misalign rows."""
    values = list(_leaves(row))
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [value for value in values if isinstance(value, float)]


def _leaves(value):
    if isinstance(value, (dict, list)):
        for item in value.values() if isinstance(value, dict) else value:
            yield from _leaves(item)
    else:
        yield value


def _is_close(actual, expected, tolerance):
    if isinstance(actual, dict) and isinstance(expected, dict):
        values = list(actual.values()), list(expected.values())
        return list(actual) == list(expected) and _is_close(*values, tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected, strict=True)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
