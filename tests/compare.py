"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import io
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from playmart.crosscheck import with_shared_ctes

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB, with the shared CTEs available, and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(statement)).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_operator_row_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Run a query and return the output row count of each operator in its physical plan."""

    def walk_plan(node) -> Iterator[tuple[str, int]]:
        if node.metrics().contains("numOutputRows"):
            yield node.nodeName(), node.metrics().apply("numOutputRows").value()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from walk_plan(child)

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, treating NaN values as equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {list(extra)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names, column order, types and rows match the DuckDB result. Doubles are compared exactly."""
    with connect(data_dir) as connection:
        expected = connection.sql(statement)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result, expected.fetchall())


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Collect I/O metrics for the Spark jobs run inside the block.

    On exit, the yielded counter holds ``shuffled`` and ``written`` (both in bytes) and ``shuffled_rows``.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Some stages may be missing: Spark evicts skipped stages from the status store first.
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        metrics.update(
            shuffled=stage.shuffleWriteBytes(),
            shuffled_rows=stage.shuffleWriteRecords(),
            written=stage.outputBytes(),
        )
