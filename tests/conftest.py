import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from panelcast.jobs import JOBS
from panelcast.session import build_session
from tests.awkward import make_edge_case_tables, write_tables
from tests.plain.expectations import collect_rows, schema_ddl


def pytest_collection_modifyitems(items):
    """Order tests that wait on background jobs last, so other tests run in the meantime."""
    items.sort(key=lambda item: "run" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def start_jobs_early(request):
    if any("run" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("run")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            # Use an unusual UTC offset with DST to check that no result depends on the time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Input directories for the generated sample, the edge-case tables and the empty tables."""
    return {
        "sample": f"{os.environ['TEST_DATA_DIR']}/sf0.001",
        "awkward": write_tables(
            spark, tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
        ),
        "empty": write_tables(spark, tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def run(spark, folders, tmp_path_factory, request):
    """Provide a function that runs a job on one of ``folders``, caching results for the session.

    Scheduling overhead dominates jobs this small, so every ``job`` and ``data`` parameter pair in
    the selected tests is submitted up front and run concurrently.
    """

    def execute_job(job, data, output_dir):
        accepts_output_dir = "output_dir" in inspect.signature(JOBS[job]).parameters
        result = JOBS[job](
            spark, folders[data], *([output_dir] if accepts_output_dir else [])
        )
        rows = collect_rows(result)
        named_rows = [SimpleNamespace(**dict(zip(result.columns, row))) for row in rows]
        return SimpleNamespace(
            rows=rows, named=named_rows, schema=schema_ddl(result), output=output_dir
        )

    def submit_job(job, data):
        if (job, data) not in futures:
            futures[job, data] = pool.submit(
                execute_job, job, data, str(tmp_path_factory.mktemp(job))
            )
        return futures[job, data]

    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        if {"job", "data"} <= parameters.keys():
            submit_job(parameters["job"], parameters["data"])
    yield lambda job, data: submit_job(job, data).result()
    pool.shutdown(cancel_futures=True)
