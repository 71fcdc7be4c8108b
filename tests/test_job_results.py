"""Compare deterministic jobs with their pure Python and SQL reference implementations."""

import importlib
import pkgutil

import duckdb
import pytest

import panelcast
from panelcast.jobs import JOBS
from panelcast.sources.tables import SCHEMAS
from tests.plain import EXPECTED
from tests.plain.expectations import assert_same_rows
from tests.plain.tables import InputTables

SQL_STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(panelcast.__path__, "panelcast.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}


@pytest.mark.parametrize("job", EXPECTED)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_job_matches_python_reference(run, folders, job, data):
    expected, actual = EXPECTED[job], run(job, data)
    assert actual.schema == expected.schema
    assert actual.rows or data == "sample"
    expected_rows = expected.rows(InputTables(folders[data]))
    assert_same_rows(actual.rows, expected_rows, expected.n_keys, expected.tolerance)


@pytest.mark.parametrize("job", SQL_STATEMENTS)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_job_matches_sql_reference(run, folders, job, data):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folders[data]}/{table}.parquet").create_view(
                table
            )
        expected_rows = connection.execute(SQL_STATEMENTS[job]).fetchall()
    assert_same_rows(run(job, data).rows, expected_rows, EXPECTED[job].n_keys, 1e-9)


@pytest.mark.parametrize(
    "job", sorted(JOBS.keys() - {"predict_with_saved_models", "study_csv_files"})
)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_no_rows(run, job, data):
    assert run(job, data).rows == []
