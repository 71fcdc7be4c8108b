"""Schemas and readers for the input tables."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    localtimestamp,
    nullif,
    raise_error,
    regexp_extract,
)
from pyspark.sql.types import StructType

from panelcast.sources import folders
from panelcast.sources.csv_lines import LATIN_1

SHEET_PATH_PATTERN = (
    r"/kind=([^/]+)/territory_id=([^/]+)/sheet_id=([^/]+)/(?:encoding=([^/]+)/)?[^/]+$"
)

# Explicit schemas avoid inference from file footers. The sales tables list only the columns in use.
SCHEMAS = {
    "counties": (
        "county_id bigint, territory_id bigint, county_name string, diff_order int,"
        " tune_lags boolean, tune_order boolean"
    ),
    "count_sheets": (
        "sheet_id bigint, territory_id bigint, kind string, file_name string, content binary,"
        " received_at timestamp_ntz"
    ),
    "weekly_counts": (
        "report_id bigint, county_id bigint, week_date date, cases bigint, deaths bigint,"
        " note string, received_at timestamp_ntz"
    ),
    "cell_entries": (
        "entry_id bigint, county_id bigint, measure string, week_label string, cell string,"
        " received_at timestamp_ntz"
    ),
    "case_notices": (
        "notice_id bigint, county_id bigint, confirmed_at timestamp_ntz, cases int,"
        " received_at timestamp_ntz"
    ),
    "issued_forecasts": (
        "forecast_id bigint, county_id bigint, team string, origin_week date, step int,"
        " predicted double, received_at timestamp_ntz"
    ),
    "change_scenarios": (
        "scenario_id bigint, county_id bigint, diff_order int, changes array<double>"
    ),
    "county_settings": (
        "setting_id bigint, county_id bigint, model string, lags int, alpha double,"
        " arima_order struct<p: int, d: int, q: int>, changed_at timestamp_ntz"
    ),
    "orders": "o_custkey bigint, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
    "lineitem": "l_suppkey bigint, l_quantity double, l_shipdate timestamp_ntz",
}
# Streams can also consume sheet file arrivals, which are not stored as an input table.
STREAM_SCHEMAS = SCHEMAS | {
    "sheet_files": (
        "sheet_id bigint, territory_id bigint, kind string, encoding string, file string,"
        " received_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, a file or a directory, from ``input_dir``.

    Flat tables such as the county register can fall back to ``<name>.csv`` with a header.
    ``sheet_files`` is a virtual table, built by ``list_sheet_arrivals`` from the ``count_sheets``
    directory.
    """
    if name == "sheet_files":
        return list_sheet_arrivals(spark, f"{input_dir}/count_sheets")
    path = f"{input_dir}/{name}"
    reader = spark.read.schema(SCHEMAS[name])
    if not folders.exists(spark, f"{path}.parquet") and folders.exists(
        spark, f"{path}.csv"
    ):
        return reader.csv(
            f"{path}.csv", header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(f"{path}.parquet")


def has_sheet_files(spark: SparkSession, input_dir: str) -> bool:
    folder = f"{input_dir}/count_sheets"
    return folders.exists(spark, folder) and not folders.exists(
        spark, f"{folder}.parquet"
    )


def list_files(
    spark: SparkSession, paths: str | list[str], **options: object
) -> DataFrame:
    """List all files, including empty ones, by decoded ``path`` and scan URI (``file``)."""
    with folders.listing_in_bulk(spark):
        uris = spark.read.load(paths, "binaryFile", **options).inputFiles()
    files = sorted({uri.replace(":///", ":/", 1) for uri in uris})
    columns = {"file": files, "path": [unquote(file) for file in files]}
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    )


def list_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file``, keys and ``encoding`` of wide CSV files, one file per sheet version.

    Keys are parsed from the path: ``<folder>/kind=cases/territory_id=7/sheet_id=31/any.csv``. The
    encoding defaults to Latin-1 unless the file is in a subdirectory such as ``encoding=UTF-8``.
    """
    return _with_sheet_keys(list_files(spark, folder, recursiveFileLookup=True))


def list_sheet_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """List sheet files with their modification time as ``received_at``, without opening them.

    Spark's scan reports no modification time for empty files, so they get the latest timestamp.
    """
    with folders.listing_in_bulk(spark):
        scan = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    mtime_expr = "CAST(modificationTime AS timestamp_ntz) AS received_at"
    mtimes = scan.selectExpr("_metadata.file_path AS file", mtime_expr)
    latest_mtime = mtimes.agg(F.max("received_at")).scalar()
    received_at = coalesce("received_at", latest_mtime, localtimestamp())
    files = list_sheet_files(spark, folder).join(mtimes, "file", "left")
    schema = StructType.fromDDL(STREAM_SCHEMAS["sheet_files"])
    return files.withColumn("received_at", received_at).to(schema)


def _with_sheet_keys(files: DataFrame) -> DataFrame:
    kind, territory_id, sheet_id, encoding = (
        nullif(regexp_extract("file", SHEET_PATH_PATTERN, group), lit(""))
        for group in range(1, 5)
    )
    invalid_path_error = raise_error(concat(lit("Not in a sheet's folder: "), "file"))
    return files.select(
        sheet_id.cast("bigint").alias("sheet_id"),
        territory_id.cast("bigint").alias("territory_id"),
        coalesce(kind, invalid_path_error).alias("kind"),
        coalesce(encoding, lit(LATIN_1)).alias("encoding"),
        "*",
    )
