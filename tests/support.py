"""Helpers for building test tables, configuring Spark and collecting stage metrics."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.models.fitting import ModelSettings
from ledgerwatch.schemas import TRANSACTION_SCHEMA, to_ddl
from ledgerwatch.sources.tables import TABLE_SCHEMAS

# For testing the pipeline around the models. Model quality tests use the default settings.
SMALL_MODEL_SETTINGS = ModelSettings(
    logistic_iterations=10, forest_trees=5, forest_depth=4, boosting_stages=3
)

_TERM_TYPE = pa.struct(
    {
        "name": pa.string(),
        "weight": pa.float64(),
        "mean": pa.float64(),
        "scale": pa.float64(),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLE_SCHEMAS["model_bundles"]["features"]: pa.list_(_TERM_TYPE),
}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(rows: Iterable[Mapping], schema: Mapping[str, str]) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing keys with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: Mapping[str, str]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), to_ddl(schema))


def create_ledger_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a ledger DataFrame, using defaults for missing transaction IDs, customer IDs and timestamps."""
    defaults = {"customer_id": "A", "transaction_dt": parse_timestamp("2024-01-01")}
    return create_df(
        spark,
        (
            {"transaction_id": f"T{n:05}", **defaults, **row}
            for n, row in enumerate(rows)
        ),
        TRANSACTION_SCHEMA,
    )


def generate_synthetic_ledger(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate ``n_rows`` transactions across one year and 1,000 customers. Every tenth row is a high-value fraud."""
    transactions_df = spark.range(n_rows).selectExpr(
        "format_string('T%07d', id) AS transaction_id",
        "'C' || pmod(hash(id, 1), 1000) AS customer_id",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * pmod(hash(id, 2), 31536000) AS transaction_dt",
        "(pmod(hash(id, 3), 20000) + if(id % 10 = 0, 15000, 0)) / 100 AS amount",
        "int(id % 10 = 0) AS is_fraud",
    )
    return create_ledger_df(spark, []).unionByName(
        transactions_df, allowMissingColumns=True
    )


def append_rows(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, TABLE_SCHEMAS[table_name]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    for table_name, rows in tables.items():
        append_rows(data_dir, table_name, rows)
    return str(data_dir)


def run_selected_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check(name)`` concurrently for all selected tests using a fixture, since one small job leaves most cores idle.

    Each test then calls ``result()`` on its own future, which re-raises any exception from its check.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def count_input_rows(spark: SparkSession, job_group: str) -> int:
    """Count the rows read from files and caches by the completed jobs in a job group."""
    return sum(
        stage.inputRecords() for stage in _get_job_group_stages(spark, job_group)
    )


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    job_group, stages = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages += _get_job_group_stages(spark, job_group)


def _get_job_group_stages(spark: SparkSession, job_group: str) -> list:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_executor_storage_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
