"""Input, checkpoint and output locations for the streaming queries."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelcast.operators.versions import DEFAULT_NUM_BATCHES, arrival_batch
from panelcast.session import temporarily
from panelcast.sources import folders
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.tables import STREAM_SCHEMAS

# Default to RocksDB, since state outgrows the executor heap. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class LandingZone:
    """Parquet files arrive in ``<input_dir>/<table>``; stores and checkpoints go to ``output_dir``.

    With a trigger ``interval`` such as ``"5 minutes"``, queries keep running. Without one they
    process all available data and stop, and the next run resumes from the checkpoint.
    ``partitions`` overrides the session's shuffle partition count and is fixed once a query has
    first started.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    interval: str | None = None
    files_per_batch: int = 10_000
    partitions: int | None = None

    def deliver(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.input_dir}/{table}")

    def not_landed(self, table: str, df: DataFrame) -> DataFrame:
        """Return the rows that have not landed yet, using the table's first column as the key."""
        table_path = f"{self.input_dir}/{table}"
        if not folders.exists(self.spark, table_path):
            return df
        reader = self.spark.read.schema(STREAM_SCHEMAS[table])
        landed_df = reader.parquet(table_path, recursiveFileLookup=True)
        return df.join(landed_df, landed_df.columns[0], "left_anti")

    def stage(self, table: str, df: DataFrame) -> list[str]:
        """Stage new rows in batches and return the batch paths for ``release``, oldest first.

        Staged batches are not visible to the streams, and no directory is created for an empty
        batch. Each batch is written separately, since a partitioned write sorts each task's input.
        """
        df = self.not_landed(table, df)
        folders.create(self.spark, f"{self.input_dir}/{table}")
        staging_dir = f"{self.input_dir}/staged/{table}-{uuid.uuid4().hex}"
        batch_paths = [
            f"{staging_dir}/delivery={batch_id}"
            for batch_id in range(DEFAULT_NUM_BATCHES)
        ]
        batch_col = arrival_batch(df)
        for (batch_id,) in (
            df.select(batch_col.alias("number")).dropna().distinct().collect()
        ):
            df.filter(batch_col == batch_id).write.parquet(batch_paths[batch_id])
        return batch_paths

    def release(self, table: str, batch_path: str) -> None:
        """Move a whole staged batch into the table's input directory under a unique name."""
        if folders.exists(self.spark, batch_path):
            folders.move(
                self.spark, batch_path, f"{self.input_dir}/{table}/{uuid.uuid4().hex}"
            )

    def read(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(STREAM_SCHEMAS[table])
        reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        return reader.parquet(f"{self.input_dir}/{table}")

    def table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/{name}", schema, keys)

    def merge_batches(
        self, name: str, stream: DataFrame, merge_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``merge_fn`` with each micro-batch's new or updated rows and its batch ID."""
        return self._start(
            name, stream.writeStream.outputMode("update").foreachBatch(merge_fn)
        )

    def append_batches(self, name: str, stream: DataFrame) -> StreamingQuery:
        """Append every row exactly once to the output table ``name``."""
        path = f"{self.output_dir}/{name}"
        return self._start(
            name, stream.writeStream.format("parquet").option("path", path)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.output_dir}/progress/{name}"
        )
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_STORE_SETTINGS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session config on start, so the config can be restored immediately.
        with _QUERY_START_LOCK, temporarily(self.spark, settings):
            return writer.start()
