"""Data quality checks within a sheet, and change detection between its editions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    lag,
    lit,
    when,
)

from panelcast.functions import arrays, csv_text
from panelcast.functions.cells import typed_number
from panelcast.functions.weeks import parse_date_label
from panelcast.operators.columns import with_columns, unnest
from panelcast.operators.sheets import (
    TILE_ORIGIN_COLUMNS,
    cell_text,
    explode_sheet_cells,
    split_into_tiles,
)
from panelcast.sources.deliveries import SHEET_KEYS
from panelcast.sources.outputs import materialise

CELL_POSITION = ("sheet_id", "column_no", "t")


def faulty_lines(sheet_lines: DataFrame) -> DataFrame:
    """Return lines with a wrong field count or invalid date label, with location and ``reason``."""
    is_ragged = col("is_ragged")
    has_invalid_date = col("label_date").isNull()
    reason = concat_ws(
        ", ", when(is_ragged, "ragged line"), when(has_invalid_date, "bad label")
    )
    invalid_lines = _with_line_checks(sheet_lines.filter("t >= 0")).filter(
        is_ragged | has_invalid_date
    )
    return invalid_lines.select("sheet_id", "t", reason.alias("reason"), "line")


def count_quality_issues(sheet_lines: DataFrame) -> DataFrame:
    """Count, per sheet, the issues that would shift a series in time or zero-fill a value."""
    monday = arrays.case_when("t >= 0", "unix_date(trunc(label_date, 'week'))")
    n_weeks = "array_size(collect_set(monday))"
    weeks_in_file_order = (
        "sort_array(collect_list(struct(t, monday)) FILTER (WHERE monday IS NOT NULL))"
    )
    day_diffs = arrays.let(
        "days", f"{weeks_in_file_order}.monday", arrays.difference("days")
    )
    line_metrics = {
        "ragged_lines": "count_if(is_ragged)",
        "bad_labels": "n_lines - count(monday)",
        "repeated_weeks": f"count(monday) - {n_weeks}",
        "backward_steps": f"array_size(filter({day_diffs}, step -> step < 0))",
        "missing_weeks": f"coalesce((max(monday) - min(monday)) DIV 7 + 1 - {n_weeks}, 0)",
    }
    checked_lines = with_columns(_with_line_checks(sheet_lines), monday=monday)
    by_sheet = checked_lines.groupBy(*SHEET_KEYS, "n_counties", "n_lines")
    issue_counts = by_sheet.agg(
        *(expr(f"int({sql}) AS {name}") for name, sql in line_metrics.items())
    )
    filled_counts = (
        explode_sheet_cells(sheet_lines)
        .groupBy("sheet_id")
        .agg(count_if("filled").alias("filled_cells"))
    )
    return issue_counts.join(filled_counts, "sheet_id", "left").fillna(
        0, "filled_cells"
    )


def find_revised_cells(sheet_lines: DataFrame) -> DataFrame:
    """Return the cells whose value differs from the territory's previous non-empty edition.

    Editions are split into tiles once and materialised. Consecutive editions are paired by id alone
    and then joined tile by tile, so a territory's data is never collected into a single task. Only
    lines whose text changed are split into cells.
    """
    tiles = materialise(split_into_tiles(sheet_lines).drop("labels"), large_rows=True)
    previous_id = lag("sheet_id").over(
        Window.partitionBy("territory_id").orderBy("sheet_id")
    )
    editions = tiles.filter("first_t = 0 AND first_column = 1")
    edition_pairs = editions.select("sheet_id", previous_id.alias("previous_sheet_id"))
    old_cols = "lines AS old", "array_size(county_names) AS old_width"
    old_tiles = tiles.selectExpr(
        "sheet_id AS previous_sheet_id", *TILE_ORIGIN_COLUMNS, *old_cols
    )
    new_tiles = tiles.withColumnRenamed("lines", "new").join(edition_pairs, "sheet_id")
    tile_pairs = new_tiles.join(old_tiles, ["previous_sheet_id", *TILE_ORIGIN_COLUMNS])
    changed_lines = with_columns(
        unnest(tile_pairs, "t", "first_t", "old", "new").filter("old != new"),
        old=csv_text.split_fields(col("old")),
        new=csv_text.split_fields(col("new")),
        county_name="slice(county_names, 1, old_width)",
    )
    parsed_values = {
        f"{side}_y": coalesce(typed_number(cell_text(side)), lit(0.0))
        for side in ("old", "new")
    }
    field_index = "column_no - first_column"
    return (
        unnest(changed_lines, "column_no", "first_column", "county_name")
        .filter(f"get(old, {field_index}) IS DISTINCT FROM get(new, {field_index})")
        .withColumns(parsed_values)
        .filter("old_y != new_y")
        .select(
            *CELL_POSITION,
            "territory_id",
            "previous_sheet_id",
            "county_name",
            *parsed_values,
        )
    )


def _with_line_checks(sheet_lines: DataFrame) -> DataFrame:
    line = col("line")
    is_ragged = csv_text.field_count(line) != col("n_counties") + 1
    return with_columns(
        sheet_lines,
        is_ragged=is_ragged,
        label_date=parse_date_label(csv_text.first_field(line)),
    )
