"""Test helpers for building small inputs and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatewright.cli import discover_jobs
from slatewright.sources.schemas import INPUT_SCHEMAS


def day(day_number):
    """Return the date for a day number, where day 1 is 2021-01-01."""
    return date(2020, 12, 31) + timedelta(day_number)


def moment(day_number, hour=0):
    return datetime(2020, 12, 31, hour, tzinfo=UTC) + timedelta(day_number)


def create_arrow_table(schema_ddl, rows):
    """Create an Arrow table from tuples or dicts, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, schema_ddl, rows):
    return spark.createDataFrame(create_arrow_table(schema_ddl, rows))


def write_inputs(folder, **tables):
    """Write the input tables as Parquet. Unspecified tables are empty; pass None to omit one."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in INPUT_SCHEMAS.items():
        if (rows := tables.get(name, [])) is not None:
            pq.write_table(
                create_arrow_table(schema_ddl, rows), f"{folder}/{name}.parquet"
            )
    return str(folder)


def connect_duckdb(folder):
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_sql(folder, sql):
    return pa.table(connect_duckdb(folder).sql(sql))


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def started_jobs(request, run):
    """Submit `run` for each job the fixture's tests request and yield futures by job name.

    The jobs are small, so running them concurrently saves time.
    """
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    dependent_tests = (
        test for test in module_tests if request.fixturename in test.fixturenames
    )
    job_names = [test.callspec.params["job"] for test in dependent_tests]
    executor = ThreadPoolExecutor(3)
    yield {
        name: executor.submit(lambda job: run(job).toArrow(), discover_jobs()[name])
        for name in job_names
    }
    executor.shutdown(cancel_futures=True)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def rows_of(result, *columns):
    """Return sorted tuples from a DataFrame, an Arrow table or any iterable of rows."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(table, pa.Table):
        table = zip(
            *(table[name].to_pylist() for name in columns or table.column_names)
        )
    return sorted(map(tuple, table), key=_row_sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing doubles within `tolerance`."""
    if isinstance(expected, pa.Table):
        actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
        assert actual.column_names == expected.column_names
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _row_sort_key(row):
    """Build a sort key with doubles rounded and last, so float error does not affect order."""
    exact_key = [
        (x is None, 0 if x is None or isinstance(x, float) else x) for x in row
    ]
    return exact_key, [round(x, 5) for x in row if isinstance(x, float)]


def _is_close(a, b, tolerance):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
