"""Test that WARC archives round-trip exactly and can be read without their index."""

import base64
import gzip
import hashlib
import io
import random
import re

import duckdb
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col, lit, when

from panelcast.llm import jobs
from panelcast.llm.jobs_sql import ARCHIVED_PAGES
from panelcast.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_index,
    read_records,
    write_archives,
)
from panelcast.llm.warc_records import sha1_base32, split_records
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, to_sorted_tuples

# The last payload deliberately looks like a WARC record.
PAYLOADS = [generate_text(i % 25).encode() for i in range(60)]
PAYLOADS += [
    bytes(range(256)),
    b"ab",
    b"ab",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
]


def reference_records(pages, min_revisit_bytes=0):
    for page_id, url, payload in pages:
        original_id = min(
            other_id for other_id, _, other_payload in pages if other_payload == payload
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if original_id < page_id and len(payload) >= min_revisit_bytes:
            yield page_id, len(payload), digest, "revisit", original_id, url, None
        else:
            yield page_id, len(payload), digest, "response", None, url, payload


def make_third_party_record(record_type, block, *headers):
    """Build a synthetic record in the style of other writers: WARC/1.0, lowercase header names."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"content-length:{len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@pytest.fixture
def pages():
    return [
        (i, f"https://example.org/{i}?a=%20", payload)
        for i, payload in enumerate(PAYLOADS)
    ]


@pytest.fixture
def index(spark, pages, tmp_path):
    pages_df = spark.createDataFrame(pages, "page_id long, url string, payload binary")
    return write_archives(
        pages_df, f"{tmp_path}/a crawl", min_revisit_bytes=3, archive_bytes=8000
    )


def test_all_records_round_trip_through_stored_index(spark, pages, index, tmp_path):
    records_df = read_records(read_index(spark, f"{tmp_path}/a crawl"), max_read=2000)
    assert to_sorted_tuples(records_df.collect()) == to_sorted_tuples(
        reference_records(pages, 3)
    )
    assert to_sorted_tuples(
        index.select("page_id", "url").collect()
    ) == to_sorted_tuples(p[:2] for p in pages)


def test_archives_are_standard_warc_files(index, tmp_path):
    files = list(tmp_path.glob("*/archives/*"))
    headers = []
    assert len(files) > 2 and all(file.name.endswith(".warc.gz") for file in files)
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                header = b"".join(iter(stream.readline, b"\r\n")).decode()
                headers.append(dict(re.findall(r"(\S+): (.*)\r\n", header)))
                block = stream.read(int(headers[-1]["Content-Length"]))
                assert (version, block[:8], stream.read(4)) == (
                    b"WARC/1.1\r\n",
                    b"HTTP/1.1",
                    b"\r\n\r\n",
                )
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert len(headers_by_id) == len(headers) == len(PAYLOADS)
    for header in headers:
        original = headers_by_id[header.get("WARC-Refers-To", header["WARC-Record-ID"])]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == header["WARC-Payload-Digest"]


def test_range_reads_ignore_unselected_records_and_detect_digest_mismatch(
    pages, index, tmp_path
):
    # Deliberately overwrite every unselected record with zeros.
    for entry in index.filter("page_id % 7 > 0").collect():
        with open(
            tmp_path / "a crawl/archives" / entry.archive.split("/")[-1], "r+b"
        ) as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))
    actual = read_records(index.filter("page_id % 7 = 0")).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        r for r in reference_records(pages, 3) if r[0] % 7 == 0
    )
    with pytest.raises(PythonException, match="does not match its index"):
        read_records(
            index.filter("page_id = 0").withColumn("payload_digest", lit(""))
        ).collect()


def test_rebuilt_index_matches_written_index(spark, index, tmp_path):
    rebuilt_df = index_archives(
        spark, f"{tmp_path}/a crawl/archives", f"{tmp_path}/again"
    )
    assert to_sorted_tuples(rebuilt_df.collect()) == to_sorted_tuples(index.collect())


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    url = "http://example.org/"
    image = random.Random(0).randbytes(100_000) + PAYLOADS[-1]
    uri_header = f"WARC-Target-URI: <{url}>"
    type_header = "Content-Type: application/http;msgtype=response"
    digest_header = f"WARC-Payload-Digest: sha1:{sha1_base32(image)}"
    records = [
        make_third_party_record("warcinfo", b"software: none"),
        make_third_party_record(
            "response",
            b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n" + image,
            uri_header,
            type_header,
        ),
        make_third_party_record("revisit", b"", uri_header, type_header, digest_header),
        make_third_party_record("conversion", b"two\r\n\r\nparagraphs", uri_header),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "empty.warc").touch()
    actual = read_records(
        index_archives(spark, f"{tmp_path}/*.warc*", f"{tmp_path}/all")
    ).collect()
    expected = [(None, None, sha1_base32(image), "revisit", None, url, None)] + [
        (
            None,
            len(payload),
            sha1_base32(payload),
            record_type,
            None,
            record_url,
            payload,
        )
        for record_type, record_url, payload in [
            ("warcinfo", None, b"software: none"),
            ("response", url, image),
            ("conversion", url, b"two\r\n\r\nparagraphs"),
        ]
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(2 * expected)

    # This archive is deliberately truncated.
    (tmp_path / "cut").write_bytes(b"".join(records)[:1000])
    with pytest.raises(
        Exception, match=f"cut cannot be indexed from byte {len(records[0])} on"
    ):
        index_archives(spark, f"{tmp_path}/cut", f"{tmp_path}/none")


# Each case deliberately corrupts the archive.
@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda record: record[:12], "cut short"),
        (lambda record: gzip.compress(record)[:-3], "cut short"),
        (lambda record: gzip.compress(record[:-6]), "cut short"),
        (lambda record: gzip.compress(2 * record), "compressed together"),
        (lambda record: record + b"<html>", "No record starts"),
    ],
)
def test_rejects_archives_that_cannot_be_read_by_byte_range(damage, complaint):
    archive = io.BufferedReader(
        io.BytesIO(damage(make_third_party_record("resource", b"some text")))
    )
    with pytest.raises(ValueError, match=complaint):
        list(split_records(archive))


def test_ranges_coalesce_within_max_gap_and_max_read():
    spans = [(0, 10), (10, 10), (25, 5), (36, 4), (40, 200), (240, 1), (240, 1)]
    entries = [{"offset": offset, "length": length} for offset, length in spans]
    groups = coalesce_ranges(entries, max_gap=5, max_read=100)
    assert [[e["offset"] for e in group] for group in groups] == [
        [0, 10, 25],
        [36],
        [40],
        [240, 240],
    ]


def test_handles_edge_case_rows_and_empty_input(odd, tmp_path):
    url = when(col("doc_id") > 3, "http://é.example/a b\r\nWARC-Type: revisit")
    pages_df = odd.withColumns(
        {"page_id": col("doc_id"), "payload": col("text"), "url": url}
    )
    urls = ["about:blank", "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20revisit"]
    expected_pages = {
        (i, urls[i > 3], (text or "").encode())
        for i, text, *_ in EDGE_CASE_ROWS
        if i is not None
    }
    records_df = read_records(write_archives(pages_df, f"{tmp_path}/all"))
    assert to_sorted_tuples(records_df.collect()) == to_sorted_tuples(
        reference_records(expected_pages)
    )
    assert (
        read_records(write_archives(pages_df.limit(0), f"{tmp_path}/none")).count() == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages_df, f"{tmp_path}/all")


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    duplicates_df = pages_df.selectExpr(
        "-1 - page_id", "url", "if(page_id % 9 = 0, NULL, html)"
    )
    pages_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
        expected = conn.execute(ARCHIVED_PAGES).fetchall()
    assert to_sorted_tuples(
        jobs.warc_round_trip(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(expected)
