"""Test helpers for building and comparing DataFrames and running the reference SQL queries."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortsmith import plain_sql
from cohortsmith.config import DEFAULT_CONFIG

Rows = DataFrame | pa.Table | Iterable[tuple]


def table(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows. Single-column rows may be scalars."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def evaluate(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable
) -> list:
    """Evaluate a column expression and return its value for each row."""
    return [
        value
        for (value,) in collect_rows(table(spark, schema, rows).select(expression))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@dataclass
class ExecutionMetrics:
    """Executed plans and input and shuffle row counts for a ``measured`` block."""

    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield Spark execution metrics for the block. They are populated when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    app_store = sc.statusStore()
    sql_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> tuple[int, int]:
        spark.range(1).collect()
        sc.listenerBus().waitUntilEmpty()
        execution = sql_store.executionsList().last()
        return execution.executionId(), execution.stages().head()

    start_execution_id, start_stage_id = run_marker_query()
    yield metrics
    end_execution_id, end_stage_id = run_marker_query()
    # Spark evicts skipped stages from the status store first, so some stage IDs may be missing.
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    for stage in map(
        app_store.lastStageAttempt,
        filter(get_stage_info, range(start_stage_id + 1, end_stage_id)),
    ):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
    for execution in map(
        sql_store.execution, range(start_execution_id + 1, end_execution_id)
    ):
        metrics.plans.append(execution.get().physicalPlanDescription())


class SimulatedInterruption(Exception):
    """Raised by tests to simulate an interrupted run."""


def run_reference_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run a reference SQL query against a registry in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for source in DEFAULT_CONFIG.sources.values():
            table_path = Path(data_dir) / f"{source.table}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(files)).create_view(source.table)
        return conn.sql(plain_sql.build_query(query_name)).to_arrow_table()


def collect_rows(rows: Rows) -> list[tuple]:
    """Collect rows as a list of tuples, preserving their order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[column.to_pylist() for column in rows.columns]))
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, counting duplicates, within floating-point tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_same_value, actual_row, expected_row)
        )
        assert rows_match, f"Found {actual_row!r:.600}\nwanted {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"Found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same column names, types and rows as the reference SQL result."""
    actual = df.toArrow()
    expected = run_reference_sql(query_name, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names}\n{expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types}\n{expected.schema.types}"
    assert_same_rows(actual, expected)


def _is_same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error rarely affects row order."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    float_values = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_values, float_values
