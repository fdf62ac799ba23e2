"""Test helpers for creating input tables and comparing results."""

import math
import os
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from runrate.sources.schemas import SCHEMAS
from runrate.sources.scratch import unique_name


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a callable to raise :class:`Stopped` if its positional arguments satisfy ``when``."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise Stopped(f"stopped at {name}")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure):
        yield


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list[JavaObject]]:
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    stages = []
    sc = spark.sparkContext
    job_tag = unique_name("stages")
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Some stages may be missing: Spark evicts skipped stages from the status store first.
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, retained_ids))
    assert stages


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written as Parquet inside the block."""
    written_dfs = []
    original = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def create_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build a raw table from tuples. Dates may be ISO strings; omitted trailing values are null."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of the named raw table."""
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write raw tables as Parquet files and return their directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def backdate_file(path: Path, days: int) -> None:
    """Backdate a file's modification time to simulate a moved or restored file."""
    os.utime(path, (time.time() - days * 86_400,) * 2)


def append_stream_file(
    data_dir: Path, name: str, rows: Iterable[Sequence], days_old: int = 0
) -> str:
    """Append a Parquet file to a streaming source table and return the root data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(name, rows), file_path)
    backdate_file(file_path, days_old)
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a raw table as a list of tuples."""
    return tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*[column.to_pylist() for column in rows.columns]))
    return [tuple(row) for row in rows]


def _normalize_value(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, date) else value


def _sort_key(row: tuple) -> tuple:
    """Build a null-safe sort key, rounding floats so floating-point error cannot reorder rows."""
    rounded = [
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    ]
    return tuple((value is None, value) for value in rounded)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual, expected, ordered: bool = False) -> None:
    """Assert that rows match, with a float tolerance of 1e-9. Expected dates may be ISO strings."""
    actual_rows, expected_rows = (
        [tuple(map(_normalize_value, row)) for row in tuples(rows)]
        for rows in (actual, expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for index, (left, right) in enumerate(zip(actual_rows, expected_rows)):
        rows_match = len(left) == len(right) and all(map(_values_equal, left, right))
        assert rows_match, f"row {index}: got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB reference query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_rows_equal(actual, expected)
