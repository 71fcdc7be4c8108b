import os

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, SCHEMA


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """``EDGE_CASE_ROWS`` with extra columns whose names collide with the operators' columns."""
    path = f"{tmp_path_factory.mktemp('odd')}/documents.parquet"
    df = spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA)
    df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS}).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
