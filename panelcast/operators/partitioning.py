"""Partition sizing and skew handling for workloads that Spark cannot balance on its own."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from panelcast.sources.outputs import materialise

INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Input size bounds per task: less is not worth the task overhead, and more overloads the task.
LEAST_TASK_BYTES = 1 << 21
MOST_TASK_BYTES = 1 << 30
# Input size for a task that sorts its rows, which take about ten times as much space in memory.
SORTED_TASK_BYTES = 1 << 23
# Target estimated runtime of a model-fitting task.
TARGET_TASK_SECONDS = 30
# Leading bits of a fit's hash that select its range bucket. Sorts are limited to a single bucket.
RANGE_BUCKET_BITS = 14

NUM_SALTS = 1024
# Number of stored rows that each task sorts for a join.
ROWS_PER_SORT_TASK = 400_000


def task_count(rows: DataFrame, most_bytes: int = MOST_TASK_BYTES) -> int:
    """Return a partition count for compute-heavy work, based on the source size of ``rows``.

    There is at least one partition per core. The count must be explicit, because adaptive query
    execution (AQE) would coalesce a few megabytes that take hours to process into one task. The
    session's shuffle partition count is exceeded only to keep tasks near ``most_bytes``.
    """
    spark = rows.sparkSession
    shuffle_partitions = spark.conf.get(
        INITIAL_PARTITIONS_CONF, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    # A source of unknown size reports Long.MaxValue.
    known_bytes = sum(size for size in sizes if size < 2**63 - 1)
    target_partitions = min(int(shuffle_partitions), sum(sizes) // LEAST_TASK_BYTES)
    return max(
        target_partitions,
        known_bytes // most_bytes,
        spark.sparkContext.defaultParallelism,
    )


def estimate_sort_partitions(scan: DataFrame) -> int | None:
    """Return a partition count for sorting a Parquet scan, or None if one per core is enough.

    AQE sizes partitions by compressed bytes, so it would give a task millions of narrow rows.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if task_count(scan, LEAST_TASK_BYTES) <= cores:
        return None
    num_partitions = ceil(scan.count() / ROWS_PER_SORT_TASK)
    return num_partitions if num_partitions > cores else None


def repartition_by_cost(
    fits: DataFrame, estimated_seconds: Column, *key_cols: Column | str
) -> DataFrame:
    """Repartition rows of widely varying cost to balance ``estimated_seconds`` across tasks.

    Rows are ordered by a hash of ``key_cols``, and their cumulative cost is split into equal
    ranges. No task exceeds the mean by more than one row, estimation errors average out, and the
    assignment is reproducible. Rows are materialised first, so a retry recomputes no upstream work.
    """
    key_hash = xxhash64(*key_cols)
    bucket = shiftright(key_hash, 64 - RANGE_BUCKET_BITS)
    cost_micros = greatest((estimated_seconds * 1e6).cast("bigint"), lit(1))
    # A materialised id breaks hash ties, so a retried task sends each row to the same partition.
    sort_key = struct(key_hash, monotonically_increasing_id())
    columns = {
        "row": struct("*"),
        "micros": cost_micros,
        "turn": sort_key,
        "stretch": bucket,
    }
    materialised = materialise(
        fits.select(*(column.alias(name) for name, column in columns.items()))
    )
    total_micros = materialised.agg(F.sum("micros")).first()[0] or 1
    cores = fits.sparkSession.sparkContext.defaultParallelism
    num_partitions = cores * ceil(total_micros / (cores * TARGET_TASK_SECONDS * 1e6))

    cumulative = with_prefix_sum(
        materialised, "ahead", col("micros"), [], "stretch", ["turn"]
    )
    partition_id = (expr("ahead + micros / 2") * (num_partitions / total_micros)).cast(
        "int"
    )
    return cumulative.repartitionById(num_partitions, partition_id).select("row.*")


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    bucket_col: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add each group's exclusive prefix sum of ``value``, ordered by ``bucket_col`` and ``order``.

    A plain window would sort a whole group in one task. Instead, each bucket is summed
    independently and shifted by an offset computed from the bucket totals alone. ``rows`` is read
    twice.
    """
    keyed = rows.withColumn("whole_part", struct(*group_cols, bucket_col))
    bucket_totals = keyed.groupBy("whole_part").agg(F.sum(value).alias("total"))
    group_window = Window.partitionBy(*(col("whole_part")[key] for key in group_cols))
    offset = F.sum("total").over(group_window.orderBy("whole_part")) - col("total")
    offsets = bucket_totals.select("whole_part", offset.alias("part_offset"))
    bucket_window = Window.partitionBy("whole_part").orderBy(*order)
    local_sum = (
        F.sum(value).over(bucket_window.rowsBetween(Window.unboundedPreceding, 0))
        - value
    )
    summed = keyed.join(offsets, "whole_part").withColumn(
        output_col, col("part_offset") + local_sum
    )
    return summed.drop("whole_part", "part_offset")


def salted_join(
    rows: DataFrame, lookup: DataFrame, join_key: str, row_id: Column | str
) -> DataFrame:
    """Inner-join ``rows``, which may have skewed keys, to a ``lookup`` with few rows per key.

    AQE skew handling does not apply when ``lookup`` comes directly from an aggregation. Each key's
    rows are spread over up to ``NUM_SALTS`` salts, and its lookup rows are replicated only for the
    salts that occur, so rare keys add almost no overhead.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(row_id), lit(NUM_SALTS)))
    salts_by_key = salted.groupBy(join_key).agg(collect_set("salt").alias("salt"))
    replicated_lookup = lookup.join(salts_by_key, join_key).withColumn(
        "salt", explode("salt")
    )
    return salted.join(replicated_lookup, [join_key, "salt"]).drop("salt")
