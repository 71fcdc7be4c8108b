"""Spark session setup, temporary config overrides and shared scratch paths."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

# Performance tuning only: job results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. ``spark-submit`` sets the master."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("panelcast").config(map=merged).getOrCreate()


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under ``spark.checkpoint.dir``, which every executor can reach."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master")
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _get_local_scratch_dir().name
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory for local sessions, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="panelcast-", ignore_cleanup_errors=True)
