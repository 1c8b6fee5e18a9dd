"""Check that every job with a reference SQL query returns exactly that query's result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from peerlens.cli import discover_jobs
from peerlens.plans import report, sql
from tests.awkward import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, write_tables

RESULTS = {
    **discover_jobs(),
    "trend_findings": lambda *args: report.trend_insights(*args).drop("commentary"),
    "ranking_findings": lambda *args: report.ranking_insights(*args).drop("commentary"),
}

# Maps each data directory fixture to the Spark conf its jobs run with.
SCENARIOS = {
    "small_sample_dir": {},
    "awkward_dir": CLUSTER_LIKE_CONF,
    "outside_focus_dir": {},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def outside_focus_dir(tmp_path_factory):
    tables = generate_edge_case_tables(seed=2, focus_is_member=False)
    return write_tables(tmp_path_factory.mktemp("outside"), **tables)


@pytest.fixture(scope="module")
def running(spark, request):
    """Run the selected tests' jobs concurrently, since no single job saturates the cores."""

    def run_job(name, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return RESULTS[name](session, data_dir).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, folder): pool.submit(
            run_job, name, request.getfixturevalue(folder), SCENARIOS[folder]
        )
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SCENARIOS)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(running, request, name, folder):
    assert_matches_sql(
        running[name, folder].result(), request.getfixturevalue(folder), name
    )
