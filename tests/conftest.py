"""The Spark session and the input tables that the tests share."""

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators.customers import (
    BROADCAST_ROWS_SETTING,
    SKEW_THRESHOLD_SETTING,
)
from ledgerwatch.plans import training
from ledgerwatch.plans.catalog import Job
from ledgerwatch.session import build_session
from tests import awkward
from tests.support import configured, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite is thousands of tiny jobs, which spend their time on planning and on compiling generated code.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def full_size(
    spark: SparkSession, medium_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[dict]:
    """Training runs with the default settings: for each job, a future of its result and its output folder."""
    session = spark.newSession()
    jobs = (
        training.train_and_select,
        training.fit_serving_model,
        training.out_of_time_backtest,
    )

    def run(job: Job, folder: Path) -> tuple[DataFrame, Path]:
        return job(session, medium_dir, str(folder)), folder

    with ThreadPoolExecutor() as pool:
        yield {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
            for job in jobs
        }


@pytest.fixture(scope="session", autouse=True)
def early_training(request: pytest.FixtureRequest) -> None:
    """Start the slow ``full_size`` runs at once if a selected test needs them, so that other tests run meanwhile."""
    if any("full_size" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("full_size")


@pytest.fixture(params=["ordinary", "busy"])
def either_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once as it is, and once as if the customers were too many to broadcast and the largest were busy."""
    with configured(
        spark,
        (
            {SKEW_THRESHOLD_SETTING: "0", BROADCAST_ROWS_SETTING: "0"}
            if request.param == "busy"
            else {}
        ),
    ):
        yield
