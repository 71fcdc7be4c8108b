"""Upserts on plain Parquet, for jobs that update their results incrementally."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from panelcast.operators.partitioning import estimate_sort_partitions, task_count
from panelcast.sources import folders

# Commit markers for versions that hold changed keys, compacted buckets or a full snapshot.
CHANGES = "_CHANGES"
BUCKETS = "_BUCKETS"
SNAPSHOT = "_SNAPSHOT"

# Target bucket size, and the multiple of it that triggers rebucketing.
BUCKET_BYTES, GROWTH = 32 << 20, 4
# Maximum batch size for point lookups, and maximum rows per Parquet page.
LOOKUP_ROWS, PAGE_ROWS = 100, 2000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each version replaces all rows for the keys it contains.

    An upsert writes only the changed keys to a new ``version=N`` directory and commits them with a
    marker file. Readers ignore uncommitted versions, so a failed write leaves the table unchanged.

    Versions are partitioned by a hash ``bucket`` of the first key, so a merge reads only the
    buckets its batch touches. They are also sorted by that key, so a small batch reads only a few
    pages per bucket. A bucket with more than ``compact_every`` versions is compacted. Unless
    ``buckets`` fixes the bucket count, the table is rebucketed when its buckets grow too large.

    Keys must not be null, and concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    compact_every: int = 16
    buckets: int | None = None

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those whose first key is in ``only``."""
        if only is None:
            return self.read_buckets(None).drop("bucket")
        row_counts = self._rows_by_bucket(only)
        key = self.keys[0]
        if not 0 < sum(row_counts.values()) <= LOOKUP_ROWS:
            return self.read_buckets(set(row_counts), only).drop("bucket")
        # Use equality predicates: with an IN list, Parquet only skips pages outside its full range.
        predicates = (col(key) == value for (value,) in set(only.select(key).collect()))
        return (
            self.read_buckets(set(row_counts))
            .filter(reduce(or_, predicates))
            .drop("bucket")
        )

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the buckets that the first keys of ``rows`` hash to."""
        return set(self._rows_by_bucket(rows))

    def bucket_count(self) -> int | None:
        """Return the bucket count set by the first write, or by a later rebucketing snapshot."""
        markers = folders.glob_paths(
            self.spark, f"{self.path}/{{_buckets,*/{SNAPSHOT}}}-*"
        )
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=None)

    def read_buckets(
        self, buckets: set[int] | None, only: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but scan the given buckets (all if None) and keep column ``bucket``."""
        live_paths = self._live()
        bucket_paths = [
            live_paths[bucket]
            for bucket in live_paths
            if buckets is None or bucket in buckets
        ]
        all_paths = [path for paths in bucket_paths for path in paths]
        rows = self._scan(all_paths, only)
        if delta_paths := [path for paths in bucket_paths for path in paths[1:]]:
            deltas_by_key = self._scan(delta_paths, only).groupBy(*self.keys)
            latest_versions = deltas_by_key.agg(F.max("version").alias("newest"))
            if num_partitions := estimate_sort_partitions(self._scan(all_paths)):
                rows, latest_versions = (
                    df.repartition(num_partitions, *self.keys)
                    for df in (rows, latest_versions)
                )
            rows = rows.join(latest_versions, list(self.keys), "left")
            rows = rows.filter(col("version") == coalesce("newest", "version")).drop(
                "newest"
            )
        return rows.drop("version")

    def upsert(self, rows: DataFrame) -> None:
        """Replace the stored rows for each key in ``rows``. Empty input commits no version."""
        if self.stage(rows) is not None:
            self.commit()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.stage(rows)
        folders.mark(self.spark, f"{self._next_folder()}/{SNAPSHOT}")

    def stage(self, rows: DataFrame) -> DataFrame | None:
        """Write the next version without committing; return the staged rows, or None if empty."""
        if (num_buckets := self.bucket_count()) is None:
            num_buckets = self.buckets or task_count(rows)
            folders.create(self.spark, f"{self.path}/_buckets-{num_buckets}")
        return self._write(rows, num_buckets)

    def commit(self) -> None:
        """Commit the staged version, then rebucket or compact the table if needed."""
        folders.mark(self.spark, f"{self._next_folder()}/{CHANGES}")
        live_paths = self._live()
        num_buckets = self.bucket_count()
        if (
            self.buckets is None
            and (factor := self._outgrown(live_paths, num_buckets)) >= GROWTH
        ):
            self._write(self.read(), num_buckets * factor)
            folders.mark(
                self.spark, f"{self._next_folder()}/{SNAPSHOT}-{num_buckets * factor}"
            )
        elif to_compact := {
            bucket
            for bucket in live_paths
            if len(live_paths[bucket]) > self.compact_every
        }:
            self.stage(self.read_buckets(to_compact))
            folders.mark(self.spark, f"{self._next_folder()}/{BUCKETS}")

    def _write(self, rows: DataFrame, num_buckets: int) -> DataFrame | None:
        folder = self._next_folder()
        bucketed = rows.to(StructType.fromDDL(self.schema)).select(
            "*", self._bucket(num_buckets)
        )
        sorted_rows = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", self.keys[0]
        )
        options = {
            "partitionOverwriteMode": "static",
            "parquet.page.row.count.limit": PAGE_ROWS,
        }
        sorted_rows.write.options(**options).parquet(
            folder, "overwrite", partitionBy="bucket"
        )
        written_paths = folders.glob_paths(self.spark, f"{folder}/bucket=*")
        return self._scan([folder]).drop("version", "bucket") if written_paths else None

    def _outgrown(self, live_paths: dict[int, list[str]], num_buckets: int) -> int:
        """Estimate the bucket size as a multiple of ``BUCKET_BYTES``.

        Uses the smaller of two sampled buckets, since a skewed key can inflate only one of them.
        """
        samples = (live_paths.get(bucket, ()) for bucket in (0, num_buckets - 1))
        sizes = (
            sum(folders.size(self.spark, path) for path in paths) for paths in samples
        )
        return min(sizes) // BUCKET_BYTES

    def _rows_by_bucket(self, rows: DataFrame) -> dict[int, int]:
        if (num_buckets := self.bucket_count()) is None:
            return {}
        return dict(rows.groupBy(self._bucket(num_buckets)).count().collect())

    def _bucket(self, num_buckets: int) -> Column:
        key = col(self.keys[0]).cast(
            StructType.fromDDL(self.schema)[self.keys[0]].dataType
        )
        return pmod(xxhash64(key), lit(num_buckets)).cast("int").alias("bucket")

    def _markers(self) -> list[str]:
        return folders.glob_paths(
            self.spark, f"{self.path}/*/{{{CHANGES},{BUCKETS},{SNAPSHOT}*}}"
        )

    def _next_folder(self) -> str:
        versions = [
            int(re.search(r"version=(\d+)/[^/]+$", marker)[1])
            for marker in self._markers()
        ]
        return f"{self.path}/version={max(versions, default=0) + 1:09d}"

    def _live(self) -> dict[int, list[str]]:
        """Map each bucket to its live paths: the last full write, followed by later deltas."""
        live_paths = {}
        compacted = set()
        num_buckets = self.bucket_count()
        for marker in reversed(self._markers()):
            folder, marker_type = marker.rsplit("/", 1)
            paths = folders.glob_paths(self.spark, f"{folder}/bucket=*")
            path_by_bucket = {int(path.rpartition("=")[2]): path for path in paths}
            for bucket in path_by_bucket.keys() - compacted:
                live_paths[bucket] = [
                    path_by_bucket[bucket],
                    *live_paths.get(bucket, ()),
                ]
            if marker_type == BUCKETS:
                compacted.update(path_by_bucket)
            if marker_type.startswith(SNAPSHOT) or len(compacted) == num_buckets:
                break
        return live_paths

    def _scan(self, paths: Sequence[str], only: DataFrame | None = None) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, version int, bucket int")
        if not paths:
            return reader.parquet().limit(0)
        rows = reader.option("basePath", self.path).parquet(*paths)
        key = self.keys[0]
        return (
            rows
            if only is None
            else rows.join(only.select(key).distinct(), key, "left_semi")
        )
