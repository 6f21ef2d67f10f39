"""Helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carestrata import sql_definitions
from tests.made_up import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


@cache
def expected(data_dir: str, name: str) -> pa.Table:
    """Return the result of running the named SQL definition in DuckDB against a data directory."""
    return (
        connect_duckdb(data_dir)
        .sql(sql_definitions.build_statement(name))
        .to_arrow_table()
    )


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sorted(
        (tuple(record.values()) for record in collect_records(df)), key=_sort_key
    )


def assert_same_rows(
    actual_rows: list[dict], expected_rows: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal ignoring order, comparing floats within a tolerance."""
    assert len(actual_rows) == len(expected_rows)
    if not expected_rows:
        return
    float_columns = {
        name
        for record in expected_rows
        for name, value in record.items()
        if isinstance(value, float)
    }
    columns = sorted(expected_rows[0], key=lambda name: name in float_columns)
    actual_sorted, expected_sorted = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual_rows, expected_rows)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted, strict=True):
        if actual_row != expected_row:
            column_values = zip(columns, actual_row, expected_row, strict=True)
            mismatches = {
                name: (a, b)
                for name, a, b in column_values
                if not _is_close(a, b, tolerance)
            }
            assert (
                not mismatches
            ), f"{mismatches} in {dict(zip(columns, expected_row, strict=True))}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_stats(df: DataFrame) -> list[tuple[str, int]]:
    """Execute the DataFrame once and return the schema and row count of each shuffle."""
    executed_df = df.select("*")
    executed_df.collect()
    return [
        (
            node.schema().catalogString(),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in _walk_plan(executed_df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _walk_plan(plan) -> Iterator:
    yield plan
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for i in range(children.size()):
        yield from _walk_plan(children.apply(i))


def _sort_key(row: Sequence) -> list:
    def to_comparable(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    return [to_comparable(value) for value in row]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
