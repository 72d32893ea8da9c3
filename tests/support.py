"""Test helpers for comparing DataFrames with each other and with reference SQL queries."""

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dunlin.sources.raw import RAW_SCHEMAS


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the raw feeds registered as views."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
    return connection


def explain_plan(rows: DataFrame, mode: str = "simple") -> str:
    return rows._sc._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), mode)


def get_executed_plan(rows: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    rows.collect()
    return explain_plan(rows).partition("== Initial Plan ==")[0]


def count_scanned_rows(rows: DataFrame) -> int:
    """Count the rows scanned after data skipping but before row-level filters. The plan must have no shuffles."""
    rows.collect()
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def rows_shuffled(rows: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written. AQE must be disabled."""

    def count_shuffle_records(node) -> int:
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    rows.collect()
    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate losing the worker that holds all shuffle output, once per job inside the `with` block."""
    context = spark.sparkContext._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    stop_event = Event()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                context.dagScheduler().workerRemoved(
                    "worker", host, "removed by a test"
                )
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_job_ids, "no job lost anything"


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Map each file under the directory to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    _assert_equal(result.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    _assert_equal(actual.toArrow(), expected.toArrow())


def _assert_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    # Rows are paired by sort order, so sort by floating-point columns last: they may have rounding differences.
    columns = [
        field.name
        for field in sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        if actual_row != expected_row:
            differences = {
                name: (a, b)
                for name, a, b in zip(columns, actual_row, expected_row)
                if not _is_close(a, b)
            }
            assert (
                not differences
            ), f"(actual, expected) differ in {differences} for {dict(zip(columns, actual_row))}"


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(
        *([_plain(value) for value in table[name].to_pylist()] for name in columns)
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _plain(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _is_close(a: object, b: object) -> bool:
    return a == b or (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-7)
    )
