"""Line-level deduplication across documents, using a sorted stream of line hashes.

Duplicates are detected from hashes alone. Line hashes are range-partitioned by hash and document,
then sorted by position within those keys. This avoids skew: a line found in a third of the corpus
simply spans a third of the partitions. Each partition is streamed once, and the result is a keep
bitmap per document.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc_nulls_last,
    flatten,
    left,
    length,
    lit,
    posexplode,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from panelcast.llm.words import WHITESPACE, lower_ascii, or_empty
from panelcast.operators.partitioning import task_count
from panelcast.sources.outputs import materialise

# SHA-256 truncated to 128 bits: the collision probability across 10^13 lines is about 10^-13.
HASH_DIGITS = 32
DROPPED_LINE_SCHEMA = (
    "hash binary, doc_id bigint, text_hash bigint, position int, at_seam boolean"
)


def line_key(line: Column) -> Column:
    """Normalise a line by trimming ASCII whitespace and lowercasing ASCII letters."""
    return lower_ascii(btrim(line, lit(WHITESPACE)))


def build_keep_bitmaps(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    key: Callable[[Column], Column] = line_key,
) -> DataFrame:
    """Build a run-length encoded bitmap of the lines to keep in each ``text``.

    A line is dropped if its ``key`` has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` documents, except in the one with the largest ``doc_id``. Returns ``doc_id``,
    ``text_hash``, ``n_lines``, ``n_dropped`` and ``kept_runs``, which holds the zero-based
    ``start`` and the ``length`` of each run of kept lines.

    Texts are never truncated, and a null or empty text counts as one empty line. Rows with the same
    id count as one document, with one bitmap per distinct text, so duplicate rows have no effect.
    A null id is treated as a separate id that sorts below all others. Empty input gives empty
    output.
    """
    if min_documents < 1:
        raise ValueError(f"min_documents must be at least 1, got {min_documents}")

    def hash_line(line: Column) -> Column:
        hex_digest = left(sha2(line, 256), lit(HASH_DIGITS))
        return when(length(line) >= min_chars, unhex(hex_digest))

    hashes = transform(transform(_lines("text"), lambda line: key(line)), hash_line)
    hashed_texts = materialise(
        documents.select(*_document_key_columns(), hashes.alias("hashes")).distinct()
    )
    lines = hashed_texts.select(
        "doc_id", "text_hash", posexplode("hashes").alias("position", "hash")
    )
    duplicates = _find_duplicate_lines(
        lines.filter("hash IS NOT NULL"), min_documents, task_count(documents)
    )

    join_key = struct("doc_id", "text_hash").alias("identity")
    drops_by_document = duplicates.groupBy(join_key).agg(
        sort_array(collect_list("position")).alias("dropped")
    )
    line_counts = hashed_texts.select(join_key, array_size("hashes").alias("n_lines"))
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    return line_counts.join(drops_by_document, "identity", "left").select(
        "identity.*",
        col("n_lines").cast("bigint"),
        array_size(dropped_positions).cast("bigint").alias("n_dropped"),
        _run_length_encode(dropped_positions, col("n_lines")).alias("kept_runs"),
    )


def get_deduplicated_texts(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row.

    Kept lines are joined with newlines, so a text that is null or has no kept lines becomes empty.
    """
    deduplicated = _apply_bitmaps(documents, bitmaps)
    return deduplicated.select(
        "identity.doc_id",
        coalesce("n_lines", array_size(_lines("text"))).alias("n_lines"),
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
        or_empty("text").alias("text"),
    )


def drop_repeated_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping all rows and leaving other values unchanged."""
    deduplicated = _apply_bitmaps(documents, bitmaps)
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _lines(text: str) -> Column:
    return split(or_empty(text), "\n")


def _document_key_columns() -> tuple[Column, Column]:
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return doc_id, xxhash64(or_empty("text")).alias("text_hash")


def _apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Join documents to their bitmaps and rebuild ``text`` from the kept lines.

    Only bitmaps that drop a line are joined. They are materialised so that Spark has accurate size
    statistics for the join.
    """
    bitmaps_with_drops = bitmaps.filter("n_dropped > 0").selectExpr(
        "struct(doc_id, text_hash) AS identity", "n_lines", "n_dropped", "kept_runs"
    )
    keyed_rows = documents.select(
        struct(*_document_key_columns()).alias("identity"), struct("*").alias("row")
    )
    joined = keyed_rows.join(materialise(bitmaps_with_drops), "identity", "left")

    def concat_kept_lines(lines: Column) -> Column:
        runs = transform(
            "kept_runs", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return array_join(flatten(runs), "\n")

    # Pass the lines as a lambda argument so the text is split once rather than once per run.
    deduplicated_text = transform(array(_lines("row.text")), concat_kept_lines)[0]
    text = when(col("kept_runs").isNotNull(), deduplicated_text).otherwise(
        col("row.text")
    )
    return joined.withColumn("text", text)


def _run_length_encode(dropped_positions: Column, n_lines: Column) -> Column:
    def build_run(prev_drop: Column, next_drop: Column) -> Column:
        return struct(
            (prev_drop + 1).alias("start"), (next_drop - prev_drop - 1).alias("length")
        )

    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        build_run,
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def _find_duplicate_lines(
    lines: DataFrame, min_documents: int, n_partitions: int
) -> DataFrame:
    """Return the lines to drop, resolving partition-boundary hashes with a small aggregation."""
    sort_keys = "hash", desc_nulls_last("doc_id")
    sorted_lines = lines.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys, "position")
    projected = sorted_lines.select("hash", "doc_id", "text_hash", "position")
    candidates = materialise(
        projected.mapInArrow(partial(judge_range, min_documents), DROPPED_LINE_SCHEMA)
    )

    boundary_lines = candidates.filter("at_seam")
    doc_count = count_distinct(struct("doc_id")).alias("holders")
    boundary_hashes = boundary_lines.groupBy("hash").agg(
        F.max("doc_id").alias("keeper"), doc_count
    )
    # Safe to broadcast: there are at most two boundary hashes per partition.
    frequent_hashes = broadcast(boundary_hashes.filter(col("holders") >= min_documents))
    boundary_duplicates = boundary_lines.join(frequent_hashes, "hash").filter(
        "doc_id IS DISTINCT FROM keeper"
    )
    return candidates.filter("NOT at_seam").union(
        boundary_duplicates.select(candidates.columns)
    )


def judge_range(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition, yielding lines to drop and unresolved lines flagged ``at_seam``.

    For each hash, the first document keeps the line and any document after the first
    ``min_documents`` always drops it, so only those leading documents need buffering. They are left
    unresolved for the partition's first and last hash, which may also occur in other partitions.
    """
    buffered = first_hash = None
    for batch in filter(len, batches):
        if buffered is None:
            first_hash = batch["hash"][0]
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        is_new_hash = _detect_changes(rows["hash"])
        hash_index = is_new_hash.cumsum() - 1
        doc_index = (is_new_hash | _detect_changes(rows["doc_id"])).cumsum()
        doc_rank = doc_index - doc_index[is_new_hash][hash_index]
        doc_count = (
            np.maximum.reduceat(doc_rank, np.flatnonzero(is_new_hash))[hash_index] + 1
        )

        is_leading = doc_rank < min_documents
        is_pending = is_leading & (hash_index == hash_index[-1])
        at_boundary = is_leading & np.asarray(pc.equal(rows["hash"], first_hash))
        should_drop = (doc_rank > 0) & (doc_count >= min_documents)
        flagged = rows.append_column("at_seam", pa.array(at_boundary))
        yield flagged.filter((should_drop | at_boundary) & ~is_pending)
        buffered = rows.filter(is_pending)
    if buffered is not None:
        yield buffered.append_column("at_seam", pa.repeat(True, len(buffered)))


def _detect_changes(values: pa.Array) -> np.ndarray:
    """Return a mask of values that differ from the previous value, using null-safe equality."""
    codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.diff(codes, prepend=-1) != 0
