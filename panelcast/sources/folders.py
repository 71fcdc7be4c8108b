"""File system helpers that use the cluster's Hadoop configuration."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import SparkSession

from panelcast.session import temporarily

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4
_LISTING_LOCK = Lock()


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Cap file listing parallelism so that readers in this context list many paths per task.

    By default Spark launches one task per path, up to 10,000, and the scheduling overhead far
    exceeds the cost of the listing itself.
    """
    max_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with _LISTING_LOCK:
        num_tasks = min(max_tasks, int(spark.conf.get(LISTING_PARALLELISM_CONF)))
        with temporarily(spark, {LISTING_PARALLELISM_CONF: str(num_tasks)}):
            yield


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    resolved = (_resolve_path(spark, raw_path) for raw_path in (path, other))
    first, second = (
        file_system.makeQualified(hadoop_path) for file_system, hadoop_path in resolved
    )
    return first.equals(second)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted alphabetically."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def escape_glob(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters so that it matches only that file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Creation is atomic, so it can record a commit."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()


def create(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI, which also works outside Spark."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.resolvePath(hadoop_path).toUri().toASCIIString()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory to ``target``, creating parent directories as needed."""
    file_system, source = _resolve_path(spark, path)
    destination = _resolve_path(spark, target)[1]
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(source, destination):
        raise OSError(f"Could not move {path} to {target}.")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
