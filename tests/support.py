"""Test helpers for comparing results, inspecting query plans and injecting job failures."""

import io
import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from halfstar.runtime.files import HadoopFileSystem
from halfstar.sources.schemas import TABLE_SCHEMAS
from halfstar.sources.tables import table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the input tables registered as views."""
    with duckdb.connect(config={"threads": 4}) as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}.get
    )
    float_columns = [
        column.name for column in table.schema if pa.types.is_floating(column.type)
    ]
    sorted_index = (
        pdf.round(6)
        .sort_values([*pdf.columns.difference(float_columns), *float_columns])
        .index
    )
    return pdf.loc[sorted_index].reset_index(drop=True)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order, with a 1e-9 tolerance for doubles."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    left = _to_sorted_pandas(actual)
    right = _to_sorted_pandas(expected)
    assert len(left) == len(right)
    for name in left:
        if left[name].dtype == np.float64:
            np.testing.assert_allclose(
                left[name], right[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left[name].equals(
                right[name]
            ), f"{name} differs:\n{left.compare(right).head()}"


def get_query_plan(df: DataFrame) -> str:
    """Return the logical and physical plans as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(extended=True)
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query with adaptive query execution disabled and count the rows output by its file scans."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", False)
    try:
        df.collect()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", True)
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.metrics().contains("numFiles")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Call ``action`` and return Spark's aggregated metrics for each stage it ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage)
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(step: str, occurrence: int = 1) -> Iterator[None]:
    """Inject a crash between a step's table writes and its commit marker, and assert that the job fails there."""
    write_text = HadoopFileSystem.write_text
    counter = itertools.count(1)

    def write_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        if (
            path.split("/")[-2].partition("-")[2].startswith(step)
            and next(counter) == occurrence
        ):
            raise SimulatedCrash(f"stopped at {step}")
        write_text(fs, path, text)

    with mock.patch.object(
        HadoopFileSystem, "write_text", write_or_fail
    ), pytest.raises(Exception, match=f"stopped at {step}"):
        yield
