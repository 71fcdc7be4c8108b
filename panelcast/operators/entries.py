"""Parse and classify manually entered cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from panelcast.functions.cells import clean_cell, outcome, strip, typed_number
from panelcast.functions.weeks import parse_date_label, week_start
from panelcast.operators.columns import with_columns, with_column_once
from panelcast.operators.versions import deduplicate_rows

CELL_KEYS = ("county_id", "measure", "week_start")


def classify_cells(entries: DataFrame) -> DataFrame:
    """Add each cell's ``cleaned`` text, parse ``outcome`` and value ``y`` (0 if not numeric).

    ``rescued`` flags numbers that needed more cleaning than trimming whitespace.
    """
    cell, number = col("cell"), col("y")
    return with_columns(
        with_columns(entries, cleaned=clean_cell(cell), y=typed_number(cell)),
        outcome=outcome(cell, number),
        rescued=number.isNotNull() & (col("cleaned") != strip(cell)),
        y="coalesce(y, 0)",
    )


def get_dated_entries(entries: DataFrame) -> DataFrame:
    """Return ``CELL_KEYS``, ``entry_id`` and ``y`` (0 if not numeric) for validly dated entries."""
    dated_df = with_column_once(
        entries, "week_start", week_start(parse_date_label(col("week_label")))
    )
    y = coalesce(typed_number(col("cell")), lit(0.0))
    return dated_df.filter("week_start IS NOT NULL").select(
        *CELL_KEYS, "entry_id", y.alias("y")
    )


def get_undated_entries(entries: DataFrame) -> DataFrame:
    """Return entries whose label is not a valid date, deduplicated but otherwise unchanged."""
    return deduplicate_rows(
        entries.filter(parse_date_label(col("week_label")).isNull()), "entry_id"
    )
