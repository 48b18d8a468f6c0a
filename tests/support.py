"""Test helpers for comparing results and inspecting query plans."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from waveloom.jobs.specifications import build_specification_sql


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
    )


def collect_sorted_rows(result: DataFrame | Iterable[Iterable[Any]]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, as summation order varies."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_specification(name: str, data_dir: str) -> list[dict[str, Any]]:
    """Run a SQL specification or shared SQL fragment in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(build_specification_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_specification(actual: DataFrame, name: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_specification_sql(name))
        assert actual.columns == expected.columns
        expected_rows = expected.fetchall()
        assert expected_rows, "the data gives this job nothing to return"
        assert_same_rows(actual, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive plan that was executed."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@contextmanager
def settings(spark: SparkSession, values: dict[str, Any]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_spark_jobs(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Return the number of Spark jobs triggered by ``action``."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def capture_physical_plans(spark: SparkSession, action: Callable[[], Any]) -> list[str]:
    """Return the physical plans of all queries run by ``action``, including those run while building a DataFrame."""

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(executions.apply, range(executions.size()))
        }

    last_execution_id = max(get_recent_plans(), default=-1)
    with settings(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": 10_000,
        },
    ):
        action()
    return [
        plan.partition("== Initial Plan ==")[0]
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    ]
