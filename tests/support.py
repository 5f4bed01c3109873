"""Helpers for building small tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark import inheritable_thread_target
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmlake.operators.bounded import create_local_df
from filmlake.sources.tables import SCHEMAS


def make_table(spark, table_name, records):
    """Build a DataFrame with the named table's schema from dictionaries, filling missing columns with null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    return create_local_df(
        spark,
        [[record.get(column) for column in columns] for record in records],
        SCHEMAS[table_name],
    )


def apply_column_function(spark, func, values, data_type="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_local_df(
        spark, enumerate(values), f"position int, value {data_type}"
    ).repartition(2)
    return [
        row[1] for row in sorted(df.select("position", func(F.col("value"))).collect())
    ]


def collect_sorted_tuples(frame, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def precompute_concurrently(spark, job, items):
    """Run ``job`` on the items concurrently and return a lookup function that returns an item's result or raises its error."""
    with ThreadPoolExecutor(8) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return lambda item: futures[item].result()


def plan_of(frame):
    """Return the DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(frame, sql, data_dir):
    """Assert that a DataFrame has the columns and rows that DuckDB computes from the same tables."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
        )
    relation = connection.sql(sql)
    assert frame.columns == list(relation.columns)
    actual = collect_sorted_tuples(frame)
    expected = sorted(relation.fetchall(), key=_sort_key)
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    exact_values_first = sorted(
        row, key=lambda value: isinstance(value, float) or value is None
    )
    return [
        (type(value).__name__, value if value is not None else 0)
        for value in exact_values_first
    ]


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
