"""Staging and publishing a job's output tables."""

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.session import make_scratch_path
from panelcast.sources import folders

# Directories for staged tables, committed tables awaiting their final move, and backups of
# replaced tables. Spark's readers ignore names that start with an underscore.
STAGING = "_staging"
READY = "_ready"
REPLACED = "_replaced"
# Within those directories, this replaces the slash in table names such as ``csv/model=ols``.
SLASH_REPLACEMENT = "+"

# Parquet is read up to a row group at a time, and by default its size is checked every 100 rows.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


class PartitionedOutput(NamedTuple):
    """An output table that is partitioned by ``column`` on write."""

    rows: DataFrame
    column: str


class OutputDirectory:
    """A job's output directory, with one Parquet table per name. Each run commits atomically.

    Tables are written to a staging directory, so a failed run leaves the previous outputs intact.
    A single rename commits the run, and further renames move its tables to their final paths. If a
    job is interrupted during those moves, ``read`` already returns the new tables, and ``settle``
    or the next run completes the moves. Replaced tables are kept under ``_replaced``; nothing is
    deleted.

    Concurrent writers are not supported. If no ``folder`` is given, tables are written directly to
    a new directory in the session's shared scratch space.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or make_scratch_path(spark, "outputs")
        self._is_scratch = not folder
        self._begin_run()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def staging_path(self, name: str) -> str:
        """Return the staging path for a table in any format. ``publish`` moves it to ``path``."""
        if self._is_scratch:
            return self.path(name)
        return self.path(
            f"{STAGING}/{self._run}/{name.replace('/', SLASH_REPLACEMENT)}"
        )

    def stage(self, name: str, table: DataFrame | PartitionedOutput) -> DataFrame:
        """Write a table to staging and read it back. The result is valid until ``publish``."""
        rows, *partition_cols = (
            table if isinstance(table, PartitionedOutput) else (table,)
        )
        self._schemas[name] = rows.schema
        return _store(rows, self.staging_path(name), partition_cols)

    def publish(self) -> dict[str, DataFrame]:
        """Commit all staged tables, replacing their previous versions, and read them back."""
        if not self._is_scratch:
            self.settle()
            staging_dir, ready_dir = (
                self.path(f"{state}/{self._run}") for state in (STAGING, READY)
            )
            folders.move(self.spark, staging_dir, ready_dir)
            self.settle()
        schemas = self._schemas
        self._begin_run()
        return {
            name: _read_parquet(self.spark, self.path(name), schemas[name])
            for name in schemas
        }

    def write(self, name: str, table: DataFrame | PartitionedOutput) -> DataFrame:
        """Stage a job's last table, publish the run, and return that table."""
        self.stage(name, table)
        return self.publish()[name]

    def write_all(
        self, **tables: DataFrame | PartitionedOutput
    ) -> dict[str, DataFrame]:
        """Stage independent tables as concurrent Spark jobs, then publish the run."""
        run_concurrently(
            self.spark, [partial(self.stage, *item) for item in tables.items()]
        )
        return self.publish()

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from the last committed run, even if publishing was interrupted."""
        pending_paths = self._waiting(name.replace("/", SLASH_REPLACEMENT))
        return self.spark.read.parquet(
            pending_paths[-1] if pending_paths else self.path(name)
        )

    def settle(self) -> None:
        """Move committed tables to their final paths. Idempotent, so it is safe to retry."""
        for pending_path in self._waiting("*"):
            run_id, name = pending_path.split("/")[-2:]
            target_path = self.path(name.replace(SLASH_REPLACEMENT, "/"))
            if folders.exists(self.spark, target_path):
                folders.move(
                    self.spark, target_path, self.path(f"{REPLACED}/{run_id}/{name}")
                )
            folders.move(self.spark, pending_path, target_path)

    def _waiting(self, pattern: str) -> list[str]:
        return folders.glob_paths(self.spark, self.path(f"{READY}/*/{pattern}"))

    def _begin_run(self) -> None:
        self._run = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        self._schemas = {}


def materialise(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Checkpoint rows to shared storage so they are computed once and survive executor loss."""
    options = SMALL_ROW_GROUP_OPTIONS if large_rows else {}
    return _store(rows, make_scratch_path(rows.sparkSession, "stage"), [], **options)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _store(
    rows: DataFrame, path: str, partition_by: list[str], **options: object
) -> DataFrame:
    rows.write.options(**options).partitionBy(partition_by).parquet(path)
    return _read_parquet(rows.sparkSession, path, rows.schema)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(schema.names)
