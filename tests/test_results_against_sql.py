"""Compare each job that can be fully expressed in SQL against its reference query."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from barloom import plans, sources, streaming
from tests.support import assert_same_rows, collect_rows, sql_rows


def get_jobs_with_sql():
    """Yield each job with its reference query, the constant of the same name in its package's SQL module."""
    for package in (plans, sources, streaming):
        statements = vars(importlib.import_module(f"{package.__name__}.plain_sql"))
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, job in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if job.__module__ == module_info.name and name.upper() in statements:
                    yield pytest.param(job, statements[name.upper()], id=name)


@pytest.fixture(scope="module")
def results(request, spark, odd_folder):
    """Map each selected job to a future of its rows. Jobs run concurrently because planning dominates on small tables."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job):
        return collect_rows(job(spark, odd_folder))

    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job, statement", list(get_jobs_with_sql()))
def test_job_matches_reference_sql_on_edge_case_data(
    results, odd_folder, job, statement
):
    expected = sql_rows(odd_folder, statement)
    assert expected, "the odd market should give every job something to return"
    assert_same_rows(results[job].result(), expected)
