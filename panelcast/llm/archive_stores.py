"""PyArrow access, from Python tasks, to the filesystems that Spark accesses through Hadoop."""

from dataclasses import dataclass
from urllib.parse import urlencode, urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Hadoop URI schemes that Arrow supports under the same name, and those that map to "s3".
SHARED_SCHEMES = ("file", "hdfs", "viewfs", "gs", "abfs", "abfss")
S3_SCHEMES = ("s3", "s3a", "s3n")


@dataclass(frozen=True)
class ArchiveStores:
    """The session's S3 settings. Credentials come from each executor's environment."""

    endpoint: str | None = None
    region: str | None = None

    @classmethod
    def of(cls, spark: SparkSession, *paths: str) -> "ArchiveStores":
        """Read the session's settings, failing fast if any path has an unsupported scheme."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        stores = cls(
            hadoop_conf.get("fs.s3a.endpoint"),
            hadoop_conf.get("fs.s3a.endpoint.region"),
        )
        for path in paths:
            stores.arrow_uri(
                path if urlsplit(path).scheme else hadoop_conf.get("fs.defaultFS")
            )
        return stores

    def arrow_uri(self, uri: str) -> str:
        scheme, _, location = uri.partition(":")
        if scheme in SHARED_SCHEMES:
            return uri
        if scheme not in S3_SCHEMES:
            raise ValueError(
                f"Archives must lie in one of {SHARED_SCHEMES + S3_SCHEMES}: {uri}"
            )
        protocol, _, host = (self.endpoint or "").rpartition("://")
        options = {"region": self.region, "scheme": protocol, "endpoint_override": host}
        query = urlencode({name: value for name, value in options.items() if value})
        return f"s3:{location}?{query}".removesuffix("?")

    def locate(self, uri: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.arrow_uri(uri))
