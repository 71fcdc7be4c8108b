"""Sources for delivered sheets, stored either as table rows or as plain files.

Sheet versions (editions) are selected by ID before any content is read. Reading them returns a
*line frame*: one row per non-empty ``line``, with ``SHEET_KEYS``, its zero-based position ``t``,
and the sheet's ``n_lines`` and ``n_counties``. Every sheet has a header row at ``t = -1``.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, decode, expr, lit, xxhash64

from panelcast.functions import csv_text
from panelcast.operators.columns import with_columns, with_column_once, unnest
from panelcast.sources.csv_lines import LATIN_1, read_csv_lines
from panelcast.sources.outputs import materialise
from panelcast.sources.tables import (
    has_sheet_files,
    list_files,
    list_sheet_files,
    read_table,
)

SHEET_KEYS = ("sheet_id", "territory_id", "kind")
LINE_COLUMNS = (*SHEET_KEYS, "n_lines", "n_counties", "t", "line")


@dataclass(frozen=True)
class SheetSource(ABC):
    """A source with one row per delivery. ``address`` distinguishes duplicates of an edition."""

    rows: DataFrame

    def of_kinds(self, *kinds: str) -> Self:
        return replace(self, rows=self.rows.filter(col("kind").isin(*kinds)))

    def editions(self) -> DataFrame:
        """Return ``SHEET_KEYS`` and ``address`` for every delivery without reading its content."""
        return self.rows.select(*SHEET_KEYS, "address")

    def open(self, selected: DataFrame) -> DataFrame:
        """Return the line frame for ``selected``, a subset of ``editions`` with unique sheet IDs.

        The selection is materialised so that Spark knows its size and can broadcast it.
        """
        join_keys = ["sheet_id", "address"]
        selected_rows = self.rows.join(
            materialise(selected.select(join_keys)), join_keys, "left_semi"
        )
        return self._lines(selected_rows).select(*LINE_COLUMNS)

    @abstractmethod
    def _lines(self, wanted: DataFrame) -> DataFrame:
        """Read the lines for a subset of ``rows``."""


class TableSheetSource(SheetSource):
    """Sheets stored as Latin-1 bytes in a ``content`` column; see ``with_row_addresses``."""

    def _lines(self, wanted: DataFrame) -> DataFrame:
        text = coalesce(decode("content", LATIN_1), lit(""))
        sheets = with_columns(
            with_column_once(wanted, "line", csv_text.split_lines(text)).drop(
                "content"
            ),
            n_lines="greatest(array_size(line) - 1, 0)",
            n_counties=csv_text.field_count(expr("coalesce(get(line, 0), '')")) - 1,
            line="if(array_size(line) = 0, array(''), line)",
        )
        return unnest(sheets, "t", -1, "line")


class FileSheetSource(SheetSource):
    """Sheets stored as one ``file`` each, with an ``encoding``. Large files are read in splits."""

    @classmethod
    def listed(cls, files: DataFrame) -> Self:
        """Create a source from a listing in the ``list_sheet_files`` format, deduplicating it."""
        distinct_files = files.select(*SHEET_KEYS, "file", "encoding").distinct()
        return cls(distinct_files.withColumn("address", xxhash64("file")))

    def _lines(self, wanted: DataFrame) -> DataFrame:
        files = wanted.select(*SHEET_KEYS, "file", "encoding")
        # Safe to collect: Spark's file listing already holds these paths on the driver.
        encodings = dict(files.select("file", "encoding").collect())
        lines = with_columns(
            read_csv_lines(wanted.sparkSession, encodings), t="line_no - 1"
        )
        n_counties = (csv_text.field_count(col("line")) - 1).alias("n_counties")
        county_counts = lines.filter("line_no = 0").select("file", n_counties)
        line_counts = lines.groupBy("file").agg(F.max("line_no").alias("n_lines"))
        sheets = materialise(
            files.join(line_counts.join(county_counts, "file"), "file", "left")
        )
        empty_sheets = with_columns(
            sheets.filter("n_lines IS NULL"), n_lines="0", n_counties="0"
        )
        empty_headers = with_columns(empty_sheets, t="-1", line="''")
        return lines.drop("line_no").join(sheets, "file").unionByName(empty_headers)


def read_sheets(spark: SparkSession, input_dir: str) -> SheetSource:
    """Read ``count_sheets`` from an input directory, as either a table or plain files."""
    if has_sheet_files(spark, input_dir):
        return read_sheet_folder(spark, f"{input_dir}/count_sheets")
    return TableSheetSource(
        with_row_addresses(read_table(spark, input_dir, "count_sheets"))
    )


def read_sheet_folder(spark: SparkSession, folder: str) -> FileSheetSource:
    """Read sheets stored in the directory layout described in ``list_sheet_files``."""
    return FileSheetSource(
        list_sheet_files(spark, folder).withColumn("address", xxhash64("file"))
    )


def read_plain_sheets(
    spark: SparkSession, paths: str | Sequence[str]
) -> FileSheetSource:
    """Read Latin-1 case sheets by path, directory or glob. Each file is a separate territory."""
    files = list_files(spark, [paths] if isinstance(paths, str) else list(paths))
    id_cols = dict.fromkeys(("sheet_id", "territory_id", "address"), "xxhash64(path)")
    return FileSheetSource(
        with_columns(files, **id_cols, kind=lit("cases"), encoding=lit(LATIN_1))
    )


def with_row_addresses(scan: DataFrame) -> DataFrame:
    """Add ``address``, a hash of file path and row index, to a direct Parquet scan or stream."""
    return scan.withColumn(
        "address", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
