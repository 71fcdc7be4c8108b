"""Jobs that ingest, validate and export wide-format CSV sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelcast.functions.cells import get_number_parser, plain_number, typed_number
from panelcast.functions.weeks import week_start
from panelcast.operators.register import join_county_register
from panelcast.operators.sheet_checks import (
    count_quality_issues,
    faulty_lines,
    find_revised_cells,
)
from panelcast.operators.sheets import (
    deduplicate_editions,
    get_latest_editions,
    explode_sheet_cells,
    find_empty_sheets,
)
from panelcast.operators.wide_layout import build_wide_lines
from panelcast.plans.inputs import (
    load_case_series,
    load_latest_sheets,
    load_dated_sheets,
)
from panelcast.sources import folders
from panelcast.sources.deliveries import SHEET_KEYS, read_sheets
from panelcast.sources.outputs import OutputDirectory, PartitionedOutput, materialise
from panelcast.sources.tables import read_table
from panelcast.sources.wide_files import read_wide_lines, write_wide_files

CELL_COLUMNS = ("territory_id", "column_no", "t", "county_name")


def sheet_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each territory's latest manually entered case sheet into a cleaned long-format table.

    Writes ``cells``. Latest sheets that contain no data are listed in ``empty_sheets``.
    """
    sheet_lines = load_latest_sheets(spark, input_dir, "cases")
    cells = explode_sheet_cells(sheet_lines).select(
        *CELL_COLUMNS, "week_label", "y", "filled"
    )
    written_tables = OutputDirectory(spark, output_dir).write_all(
        cells=cells, empty_sheets=find_empty_sheets(sheet_lines)
    )
    return written_tables["cells"]


def dated_sheet_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    clean_text: bool = False,
) -> DataFrame:
    """Load each territory's latest dated sheet into a long-format weekly table.

    A single invalid date rejects the whole sheet, with no fallback to an older edition. Without
    ``clean_text``, cells are only trimmed, so ``1,234`` does not parse as a number. Writes
    ``cells``, and the invalid date labels to ``rejected_sheets``.
    """
    valid_lines, invalid_labels = load_dated_sheets(spark, input_dir)
    cells = explode_sheet_cells(valid_lines, get_number_parser(clean_text))
    week = week_start("label_date").alias("week_start")
    cells = cells.select(*CELL_COLUMNS, "label_date", week, "y", "filled")
    return OutputDirectory(spark, output_dir).write_all(
        cells=cells, rejected_sheets=invalid_labels
    )["cells"]


def measures_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest case and death sheets into ``cells``, partitioned by measure."""
    cells = load_measure_cells(spark, input_dir, "cases", "deaths")
    return OutputDirectory(spark, output_dir).write(
        "cells", PartitionedOutput(cells, "measure")
    )


def load_measure_cells(
    spark: SparkSession, input_dir: str, *measures: str
) -> DataFrame:
    """Load zero-filled cells for ``measures``. Case cells are cleaned; others are only trimmed."""

    def parse_number(cell: Column) -> Column:
        return when(col("kind") == "cases", typed_number(cell)).otherwise(
            plain_number(cell)
        )

    cells = explode_sheet_cells(
        load_latest_sheets(spark, input_dir, *measures), parse_number
    )
    measure = col("kind").alias("measure")
    return cells.select(
        "territory_id", measure, "column_no", "t", "sheet_id", "county_name", "y"
    )


def sheet_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count, per delivered sheet, the data quality issues that silently shift or zero a series.

    Writes lines with a mismatched column count or an invalid label to ``faulty_lines``.
    """
    sheet_source = read_sheets(spark, input_dir)
    sheet_lines = sheet_source.open(deduplicate_editions(sheet_source.editions()))
    OutputDirectory(spark, output_dir).write("faulty_lines", faulty_lines(sheet_lines))

    latest_editions = get_latest_editions(sheet_source.editions()).selectExpr(
        "sheet_id", "true AS is_newest"
    )
    issue_counts = count_quality_issues(sheet_lines)
    flagged_counts = issue_counts.join(latest_editions, "sheet_id", "left").fillna(
        {"is_newest": False}
    )
    return flagged_counts.select(
        *SHEET_KEYS, "is_newest", *issue_counts.drop(*SHEET_KEYS).columns
    )


def sheet_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the historical values revised by each case sheet edition, matched by cell position."""
    sheet_source = read_sheets(spark, input_dir).of_kinds("cases")
    return find_revised_cells(
        sheet_source.open(deduplicate_editions(sheet_source.editions()))
    )


def sheet_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the weekly feed to ``count_sheets`` as one dated, wide-format CSV file per territory.

    The output directory can be used as input to the dated sheet jobs. Returns the lines read back
    from the exported files.
    """
    if output_dir and folders.is_same_path(spark, input_dir, output_dir):
        raise ValueError(
            "Exporting into the input folder would replace its own sheets."
        )
    counties = read_table(spark, input_dir, "counties")
    series = join_county_register(
        load_case_series(spark, input_dir), counties, "territory_id", "county_name"
    )
    outputs = OutputDirectory(spark, output_dir)
    write_wide_files(build_wide_lines(materialise(series)), outputs)
    return read_wide_lines(outputs)
