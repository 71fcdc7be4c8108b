"""Deduplicate rows, resolve row versions, and batch rows by arrival time."""

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

# Number of batches to split a table's history into when replaying it.
DEFAULT_NUM_BATCHES = 3


def newest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key; tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so each map task emits one row per key and a skewed
    key with many versions costs no more to shuffle than any other.
    """
    value_cols = [name for name in df.columns if name not in (*keys, version_col)]
    latest_values = [
        expr(f"max_by(`{name}`, `{version_col}`) AS `{name}`") for name in value_cols
    ]
    return df.groupBy(*keys).agg(F.max(version_col).alias(version_col), *latest_values)


def deduplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by ``id_col``.

    Streaming deduplication only runs after the shuffle, which sends all duplicates of a row to one
    task. To limit skew, streams are first deduplicated within each Arrow batch, mirroring the
    partial aggregation of a batch query.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col], return_index=True)[1])

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([id_col])


def preaggregate_duplicates(df: DataFrame) -> DataFrame:
    """Collapse identical rows within each Arrow batch and record their count in ``n_copies``.

    Like a partial aggregate, this prevents heavily duplicated rows from skewing a shuffle.
    Unlike one, it holds only one batch in memory even when nearly all rows are distinct.
    """

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            groups = pa.Table.from_batches([batch]).group_by(names, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).select([*names, "count_all"])
            yield from counts.rename_columns([*names, "n_copies"]).to_batches()

    return df.mapInArrow(count_duplicates, f"{df.schema.toDDL()}, n_copies bigint")


def filter_newer_versions(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return rows whose key is missing from ``existing`` or has a lower ``version_col`` there."""
    existing_versions = existing.select(*keys, col(version_col).alias("stored_version"))
    is_newer = col("stored_version").isNull() | (
        col(version_col) > col("stored_version")
    )
    return (
        df.join(existing_versions, list(keys), "left")
        .filter(is_newer)
        .drop("stored_version")
    )


def arrived_before(cutoff_date: date) -> Column:
    return col("received_at") < lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def arrival_batch(df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES) -> Column:
    """Return each row's zero-based batch index, bucketing ``received_at`` into equal intervals."""
    received_at = col("received_at")
    min_ts = F.min(received_at)
    max_ts = F.max(received_at)
    # Collect the bounds as strings to avoid time zone conversion in Python.
    bounds = [
        (min_ts + (max_ts - min_ts) * (i / num_batches)).cast("string")
        for i in range(1, num_batches)
    ]
    after_bounds = [
        received_at > lit(bound).cast("timestamp_ntz")
        for bound in df.select(bounds).first() or ()
    ]
    return sum((is_after.cast("int") for is_after in after_bounds), lit(0))


def split_by_arrival(
    df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into one DataFrame per ``arrival_batch``, oldest first."""
    batch_index = arrival_batch(df, num_batches)
    return [df.filter(batch_index == i) for i in range(num_batches)]
