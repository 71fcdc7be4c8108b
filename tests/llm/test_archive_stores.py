"""Tests for mapping Hadoop storage URIs to Arrow. All hosts and buckets are fictitious."""

import pytest

from panelcast.llm.archive_stores import ArchiveStores
from panelcast.llm.warc import index_archives, write_archives


def test_s3a_path_uses_session_endpoint(spark):
    session = spark.newSession()
    session.conf.set("fs.s3a.endpoint", "http://store.example.org:9000")
    session.conf.set("fs.s3a.endpoint.region", "eu-west-1")
    stores = ArchiveStores.of(session, "s3a://crawl/new", "relative/folder")
    file_system, path = stores.locate("s3a://crawl/new/a%20b.warc.gz")
    assert (file_system.region, path) == ("eu-west-1", "crawl/new/a b.warc.gz")
    assert stores.arrow_uri("s3a://crawl").endswith(
        "endpoint_override=store.example.org%3A9000"
    )
    assert ArchiveStores().arrow_uri("s3a://crawl/a") == "s3://crawl/a"


def test_unsupported_uri_scheme_fails_fast(spark):
    uri = "wasbs://crawl@account.example.org/new"
    with pytest.raises(ValueError, match="wasbs"):
        write_archives(spark.range(0), uri)
    with pytest.raises(ValueError, match="wasbs"):
        index_archives(spark, [uri], "index")
