"""Helpers to compare Spark and DuckDB results by column names, types and rows (in any order)."""

from collections.abc import Callable, Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from weektally.equivalent_sql import equivalent_sql
from weektally.model import TABLES

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# Make small inputs use multiple partitions and shuffle joins, as large inputs would.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def connect_duckdb(folder: str):
    """Return a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
        )
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats may differ slightly, so the sort key excludes them."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(
                approx_row
            ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(spark: SparkSession, query: Callable, folder: str) -> None:
    result = query(spark, folder)
    connection = connect_duckdb(folder)
    expected = connection.sql(equivalent_sql(query))
    dtypes = (str(dtype).lower() for dtype in expected.types)
    schema = [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    assert result.dtypes == schema, f"{result.dtypes} instead of {schema}"
    assert_same_rows(result.collect(), expected.fetchall())
