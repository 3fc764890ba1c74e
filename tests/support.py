"""Helpers for building small inputs and comparing results."""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.operators.ordered import HOT_GROUP_SETTING
from tallyworks.sources.datasets import SCHEMAS, dataset_path

# Settings that make small inputs exercise the code paths intended for large datasets.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLD_SETTINGS = {**NO_COALESCE_SETTINGS, HOT_GROUP_SETTING: "10"}
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shared_data_dir(name: str) -> str:
    """Return the path to a directory of generated tables, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def create_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def with_failing_column(df: DataFrame) -> DataFrame:
    """Replace the last column with an expression that fails any task that evaluates it."""
    last_col = df.columns[-1]
    failure = when(spark_partition_id() >= 0, raise_error("a task failed"))
    return df.withColumn(last_col, failure.otherwise(df[last_col]))


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            dataset_path(str(data_dir), name),
        )
    return str(data_dir)


def write_files(root: Path, files: Mapping[str, str]) -> str:
    """Write text files at paths relative to ``root``, without newline translation."""
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a text output directory in part-file order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )
    return text.split("\n")[:-1]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, converting lists and structs to tuples."""
    table = _sort_rows(_as_arrow(result))
    return [_normalize_value(record) for record in table.to_pylist()]


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing floating-point error."""
    actual = _sort_rows(_as_arrow(actual))
    expected = _sort_rows(_as_arrow(expected))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            first_mismatch = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(first_mismatch, 1).to_pylist()
                == expected.slice(first_mismatch, 1).to_pylist()
            )


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the plans of all queries this thread ran in the block."""
    sc = spark.sparkContext
    job_description = uuid.uuid4().hex
    plans = []
    store = spark._jsparkSession.sharedState().statusStore()
    n_prior_executions = store.executionsCount()
    sc.setJobDescription(job_description)
    try:
        yield plans
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(300_000)
    executions = store.executionsList(n_prior_executions, 2**30).iterator()
    while executions.hasNext():
        if (execution := executions.next()).description() == job_description:
            plans.append(execution.physicalPlanDescription())


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[Any]]:
    """Yield a list populated on exit with the metrics of all stages run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(300_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group_id)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    attempts = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    stages += [stage for stage in attempts if stage.numCompleteTasks()]


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all columns, floats last so rounding error cannot reorder otherwise distinct rows."""
    utc_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order_by = ", ".join(f'"{field.name}" NULLS FIRST' for field in sort_fields)
    with duckdb.connect() as connection:
        relation = connection.from_arrow(table.cast(pa.schema(utc_fields)))
        return relation.order(order_by).to_arrow_table()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(_normalize_value(item) for item in value)
        if isinstance(value, list)
        else value
    )
