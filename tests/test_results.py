"""Compare every exact-result job with its SQL or brute-force reference on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from indexmill.jobs import JOBS
from indexmill.plans import (
    archives_sql,
    audit_sql,
    cleaning_sql,
    files_sql,
    history_sql,
    loading_sql,
    quality_sql,
    querying_sql,
    repair_sql,
    series_sql,
    shop_sql,
)
from indexmill.plans.files import NoUsableFilesError
from indexmill.streaming import rows_sql
from tests.brute_force import Expected
from tests.support import assert_rows, collect_rows, run_sql

SQL_MODULES = (
    archives_sql,
    audit_sql,
    cleaning_sql,
    files_sql,
    history_sql,
    loading_sql,
    quality_sql,
    querying_sql,
    repair_sql,
    rows_sql,
    series_sql,
    shop_sql,
)
SQL_BY_JOB = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.lower() in JOBS
}
BRUTE_FORCE_JOBS = [name for name in JOBS if hasattr(Expected, name)]
JOBS_REQUIRING_USABLE_FILE = ("clean_directory", "load_directory", "refresh_warehouse")

get_expected_results = cache(Expected)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    """Yield the selected jobs' futures by name. Jobs run concurrently because one small job leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_job(name):
        return JOBS[name](spark, tables_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in dict.fromkeys(selected_jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(results, tables_dir, name):
    result = results[name].result()
    expected = run_sql(SQL_BY_JOB[name], tables_dir)
    assert list(zip(result.schema.names, result.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows(result, collect_rows(expected))


@pytest.mark.parametrize("name", BRUTE_FORCE_JOBS)
def test_job_matches_brute_force(results, tables_dir, name):
    expected = get_expected_results(tables_dir)
    if name in JOBS_REQUIRING_USABLE_FILE and not expected.data_files:
        assert isinstance(results[name].exception(), NoUsableFilesError)
        return
    result = results[name].result()
    if "error" in result.column_names:
        assert all(result["error"].to_pylist())
        result = result.drop_columns("error")
    assert_rows(result, getattr(expected, name)())
