"""Writing wide sheets as one CSV file per territory, and reading their lines back."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from panelcast.operators.partitioning import task_count
from panelcast.sources.csv_lines import LATIN_1, UTF_8
from panelcast.sources.deliveries import read_sheet_folder
from panelcast.sources.outputs import OutputDirectory

DATED_SHEETS_DIR = "count_sheets/kind=cases_dated"
FILE_KEYS = ("territory_id", "sheet_id", "encoding")


def write_wide_files(lines: DataFrame, outputs: OutputDirectory) -> None:
    """Overwrite the job's dated sheets, one file per territory, in the ``list_sheet_files`` layout.

    Files use Latin-1, like delivered sheets. A territory with a name that Latin-1 cannot encode
    falls back to UTF-8 to avoid losing characters. The sort can spill to disk, so no file has to
    fit in memory.
    """
    encoding = when(col("fits_latin_1"), LATIN_1).otherwise(UTF_8)
    # The text writer outputs a string's raw bytes without re-encoding them.
    encoded_line = expr("string(encode(line, encoding))")
    (
        lines.withColumns({"sheet_id": col("territory_id"), "encoding": encoding})
        .repartition(task_count(lines), "territory_id")
        .sortWithinPartitions(*FILE_KEYS, "line_no")
        .select(*FILE_KEYS, encoded_line.alias("value"))
        .write.partitionBy(*FILE_KEYS)
        .text(outputs.staging_path(DATED_SHEETS_DIR), compression="none", lineSep="\n")
    )
    outputs.publish()


def read_wide_lines(outputs: OutputDirectory) -> DataFrame:
    """Read ``territory_id``, ``line_no`` and ``line`` from the output of ``write_wide_files``."""
    source = read_sheet_folder(outputs.spark, outputs.path(DATED_SHEETS_DIR))
    return source.open(source.editions()).selectExpr(
        "territory_id", "t + 1 AS line_no", "line"
    )
