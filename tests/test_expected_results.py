"""Compare every job that has reference SQL with the result of running that SQL in DuckDB.

On small tables, Spark query planning dominates the runtime, so the selected jobs run concurrently
up front and each test checks its own job's result.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from circulation.cli import find_jobs
from circulation.expected import load_expected_sql, sql_files
from circulation.sources.folders import Folder
from circulation.sources.scratch import scratch_scope
from circulation.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    collect_as_dicts,
    query_duckdb,
    get_query_plan,
)

JOBS = find_jobs() | {"load_table": load_table}
JOBS_WITH_REFERENCE_SQL = [name for name in sql_files() if name in JOBS]

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Joins that compare every pair of rows, and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df):
    plan = get_query_plan(df)
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS), plan
    return df


def run_selected_jobs(request, spark, root, spark_conf):
    """Return a completed future per selected job. Written tables must pass `assert_scalable_plan`."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    original_write = Folder.write

    def run_job(name):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        with scratch_scope():
            return collect_as_dicts(assert_scalable_plan(JOBS[name](session, root)))

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:
        monkeypatch.setattr(
            Folder,
            "write",
            lambda self, name, df: original_write(self, name, assert_scalable_plan(df)),
        )
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_tiny(request, spark, tiny):
    return run_selected_jobs(request, spark, tiny, {})


@pytest.fixture(scope="module")
def on_odd(request, spark, odd):
    return run_selected_jobs(request, spark, odd, LARGE_SCALE_CONF)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_supplied_tables(tiny, on_tiny, name):
    assert_same_rows(
        on_tiny[name].result(), query_duckdb(tiny, load_expected_sql(name))
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_large_scale_conf(odd, on_odd, name):
    expected = query_duckdb(odd, load_expected_sql(name))
    assert expected, "the odd library should give every job something to do"
    assert_same_rows(on_odd[name].result(), expected)
