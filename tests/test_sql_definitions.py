"""Tests that each job with a SQL definition returns the same result as that SQL."""

from functools import partial

import pytest

from ledgerwatch.operators.customers import (
    BROADCAST_ROWS_SETTING,
    SKEW_THRESHOLD_SETTING,
)
from ledgerwatch.plans.catalog import discover_jobs
from ledgerwatch.plans.sql import definition, definition_names
from ledgerwatch.sources.tables import MODEL_BUNDLES
from tests import awkward
from tests.comparison import assert_matches_sql
from tests.support import configured, run_selected_concurrently, write_tables

pytestmark = pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name in definition_names()]
)


def compare(spark, data_dir, name):
    assert_matches_sql(
        discover_jobs()[name](spark, data_dir), data_dir, definition(name)
    )


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, small_dir):
    return run_selected_concurrently(request, partial(compare, spark, small_dir))


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    settings = {
        SKEW_THRESHOLD_SETTING: "60",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with configured(spark, settings):
        return run_selected_concurrently(request, partial(compare, spark, awkward_dir))


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    tables = {
        name: rows if name == MODEL_BUNDLES else []
        for name, rows in awkward.generate_tables().items()
    }
    return run_selected_concurrently(
        request,
        partial(
            compare, spark, write_tables(tmp_path_factory.mktemp("empty"), **tables)
        ),
    )


def test_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


def test_matches_sql_on_edge_cases_with_skew_and_non_default_time_zone(
    on_awkward_tables, name
):
    on_awkward_tables[name].result()


def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
