"""Write and index WARC archives, and read their records by byte range."""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    row_number,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.archive_stores import ArchiveStores
from panelcast.llm.frames import with_group_totals
from panelcast.llm.warc_records import (
    decode_record,
    encode_record,
    record_id,
    sha1_base32,
    split_records,
)
from panelcast.sources import folders
from panelcast.sources.outputs import materialise

INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)

ENTRIES_PER_BATCH = 4096
# The size of an archive split, whose records go to the same task, and the target bytes per task.
SPLIT_BYTES, TASK_BYTES = 8 << 20, 128 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``page_id``, ``url`` and binary ``payload`` under a new ``folder``; return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets the
    response record and the others get revisit records. The index holds each record's ``archive``,
    ``offset``, ``length``, ``url``, ``payload_digest``, ``record_type``, ``page_id`` and
    ``refers_to``. Tasks write the archives and the index in one pass. The index is the source of
    truth, so a failed task attempt adds no records. Executors access the folder through Arrow; see
    ``archive_stores`` for the supported file systems.

    A null payload is treated as empty, and payloads are never truncated. A null URL becomes
    ``about:blank``; whitespace and non-ASCII characters in URLs are percent-encoded in the record.
    Rows are deduplicated by id, rows with a null id are dropped, and empty input produces an empty
    index.
    """
    spark = pages.sparkSession
    stores = ArchiveStores.of(spark, folder)
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    valid_df = pages.where("page_id IS NOT NULL").select(
        "page_id", "url", payload.alias("payload")
    )
    # SHA-1 collisions can be crafted, so compare payloads by SHA-256.
    valid_df = valid_df.withColumn("content", unhex(sha2("payload", 256)))
    page_window = Window.partitionBy("page_id").orderBy("content", "url")
    content_hashes = materialise(
        valid_df.groupBy("page_id").agg(F.min("content").alias("content"))
    )
    canonical_ids = with_group_totals(
        content_hashes, "content", "page_id", first=F.min("page_id")
    )
    revisits = canonical_ids.where("first < page_id").select("page_id", "first")
    refers_to = when(F.length("payload") >= min_revisit_bytes, col("first"))
    records = (
        valid_df.join(revisits, "page_id", "left")
        .withColumn("turn", row_number().over(page_window))
        .where("turn = 1")
        .select("page_id", "url", "payload", refers_to.alias("refers_to"))
        .withColumn("record_type", expr("if(refers_to IS NULL, 'response', 'revisit')"))
    )
    write = partial(
        _write_partition,
        stores=stores,
        folder=folders.create(spark, f"{folder}/archives"),
        archive_bytes=archive_bytes,
        captured_at=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    records.mapInArrow(write, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def index_archives(
    spark: SparkSession, paths: str | list[str], folder: str
) -> DataFrame:
    """Index any crawler's archives in place, write the index to a new ``folder`` and return it.

    ``paths`` are files, directories or glob patterns. Archives may be uncompressed or compressed
    per record. Each is streamed by a single task, which holds one record in memory at a time.
    Records of every type are indexed, including duplicates; ``url``, ``page_id`` and ``refers_to``
    are null when a record omits them. An empty file produces no entries, and a corrupt file raises
    an error that reports its URI and byte offset.
    """
    stores = ArchiveStores.of(spark, *([paths] if isinstance(paths, str) else paths))
    # Normalise URIs to match ``write_archives``, so that both kinds of index can be joined.
    archive = regexp_replace("_metadata.file_path", "^file:/+", "file:///").alias(
        "archive"
    )
    # Without its content column, binaryFile only lists files and partitions them by size.
    files = spark.read.format("binaryFile").load(paths).select(archive)
    entries = files.mapInArrow(
        partial(_index_partition, stores=stores), from_arrow_schema(INDEX_SCHEMA)
    )
    entries.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index stored in ``folder``. Filter it to select records."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_records(
    entries: DataFrame, max_gap: int = 1 << 16, max_read: int = 4 << 20
) -> DataFrame:
    """Read the record for each index entry, returning the columns of ``RECORD_SCHEMA``.

    Entries are sorted by offset and nearby ranges are fetched together (see ``coalesce_ranges``);
    the rest of an archive is never read. A revisit has a null ``payload``, but keeps the size and
    digest of the record it ``refers_to``. A record that does not match its entry raises an error.
    """
    ranges = entries.select("archive", "offset", "length", "payload_digest")
    # AQE would size partitions by the index entries, which are far smaller than their records.
    (total_bytes,) = ranges.selectExpr("coalesce(sum(length), 0)").first()
    num_partitions = max(
        total_bytes // TASK_BYTES, entries.sparkSession.sparkContext.defaultParallelism
    )
    splits = ranges.repartition(
        num_partitions, "archive", expr(f"offset div {SPLIT_BYTES}")
    )
    stores = ArchiveStores.of(entries.sparkSession)
    read = partial(_read_partition, stores=stores, max_gap=max_gap, max_read=max_read)
    sorted_splits = splits.sortWithinPartitions("archive", "offset")
    return sorted_splits.mapInArrow(read, from_arrow_schema(RECORD_SCHEMA))


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group one archive's sorted entries so that each group can be fetched with one range read.

    Consecutive entries in a group are at most ``max_gap`` bytes apart. A group spans at most
    ``max_read`` bytes unless it contains a single record.
    """
    group = []
    for entry in entries:
        if group:
            gap = entry["offset"] - _end_offset(group[-1])
            span = _end_offset(entry) - group[0]["offset"]
            if gap > max_gap or span > max_read:
                yield group
                group = []
        group.append(entry)
    if group:
        yield group


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    stores: ArchiveStores,
    folder: str,
    archive_bytes: int,
    captured_at: str,
) -> Iterator[pa.RecordBatch]:
    file_system, path = stores.locate(folder)
    pages = (
        page | {"payload_digest": sha1_base32(page["payload"])}
        for page in _rows(batches)
    )
    entries = []
    for first_page in pages:
        # Retries are idempotent: they write the same records under the same file name, and the
        # temporary file is only renamed once it is complete.
        file_name = (
            f"{record_id(first_page['page_id'], first_page['payload_digest'])}.warc.gz"
        )
        temp_path = f"{path}/{uuid.uuid4()}.open"
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as archive:
            for page in chain([first_page], pages):
                location = {
                    "archive": f"{folder}/{file_name}",
                    "offset": archive.tell(),
                }
                location["length"] = archive.write(encode_record(page, captured_at))
                entries.append(page | location | {"payload": None})
                if len(entries) == ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)
                    entries = []
                if _end_offset(location) >= archive_bytes:
                    break
        file_system.move(temp_path, f"{path}/{file_name}")
    yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _index_partition(
    batches: Iterator[pa.RecordBatch], stores: ArchiveStores
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry for file in _rows(batches) for entry in _scan(file["archive"], stores)
    )
    for entry_batch in batched(entries, ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(entry_batch), INDEX_SCHEMA)


def _scan(uri: str, stores: ArchiveStores) -> Iterator[dict]:
    file_system, path = stores.locate(uri)
    stream = file_system.open_input_stream(
        path, compression=None, buffer_size=SPLIT_BYTES
    )
    offset = 0
    try:
        with BufferedReader(stream) as archive:
            for length, record in split_records(archive):
                location = {"archive": uri, "offset": offset, "length": length}
                yield decode_record(record) | location | {"payload": None}
                offset += length
    except (KeyError, ValueError, zlib.error) as error:
        raise ValueError(
            f"{uri} cannot be indexed from byte {offset} on: {error!r}"
        ) from error


def _read_partition(
    batches: Iterator[pa.RecordBatch],
    stores: ArchiveStores,
    max_gap: int,
    max_read: int,
) -> Iterator[pa.RecordBatch]:
    for uri, entries in groupby(_rows(batches), itemgetter("archive")):
        file_system, path = stores.locate(uri)
        with file_system.open_input_file(path) as archive:
            for group in coalesce_ranges(entries, max_gap, max_read):
                start = group[0]["offset"]
                data = archive.read_at(_end_offset(group[-1]) - start, start)
                records = [
                    _decode_and_validate(
                        data[e["offset"] - start : _end_offset(e) - start], e
                    )
                    for e in group
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _decode_and_validate(raw_record: bytes, entry: dict) -> dict:
    record = decode_record(raw_record)
    if record["payload_digest"] != entry["payload_digest"]:
        raise ValueError(
            f"{entry['archive']} does not match its index at {entry['offset']}."
        )
    return record


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]
