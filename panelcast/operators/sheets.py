"""Parsing wide CSV sheets into tiles, cells and series. A line's position is its time index.

``sheet_lines`` is always a DataFrame of lines, as described in ``panelcast.sources.deliveries``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, transform, when

from panelcast.functions import arrays, csv_text
from panelcast.functions.cells import strip, typed_number
from panelcast.functions.weeks import parse_date_label
from panelcast.operators.columns import with_columns, with_column_once, unnest
from panelcast.operators.partitioning import task_count
from panelcast.operators.versions import newest
from panelcast.sources.deliveries import SHEET_KEYS
from panelcast.sources.outputs import materialise

SERIES_KEYS = ("territory_id", "column_no")
TILE_ORIGIN_COLUMNS = ("first_t", "first_column")

# Maximum number of lines and county columns per tile.
TILE_SHAPE = (256, 256)


def get_latest_editions(editions: DataFrame) -> DataFrame:
    """Return one row per territory and kind, for the edition with the highest ``sheet_id``."""
    return newest(editions, ["territory_id", "kind"], "sheet_id")


def deduplicate_editions(editions: DataFrame) -> DataFrame:
    """Deduplicate repeated deliveries of an edition, keeping the lowest ``address``."""
    return editions.groupBy(*SHEET_KEYS).agg(F.min("address").alias("address"))


def split_by_date_validity(sheet_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines of sheets with only valid date labels, and the other sheets' ``bad_labels``.

    Lines are validated map-side, so only invalid labels are shuffled and materialised. A single
    invalid label, in any split of a file, rejects the whole sheet.
    """
    labels = with_column_once(
        sheet_lines.filter("t >= 0"), "label", csv_text.first_field(col("line"))
    )
    invalid_labels = labels.filter(parse_date_label(col("label")).isNull())
    ordered_labels = expr(
        "sort_array(collect_list(struct(t, label))).label AS bad_labels"
    )
    rejected_sheets = materialise(
        invalid_labels.groupBy("territory_id", "sheet_id").agg(ordered_labels)
    )
    return sheet_lines.join(rejected_sheets, "sheet_id", "left_anti"), rejected_sheets


def find_empty_sheets(sheet_lines: DataFrame) -> DataFrame:
    """Return the sheets that have no data lines or no county columns, with a ``reason``."""
    reason = when(col("n_lines") == 0, "no data lines")
    reason = reason.when(col("n_counties") == 0, "no county columns")
    return (
        sheet_lines.filter("t < 0")
        .select("territory_id", "sheet_id", reason.alias("reason"))
        .dropna()
    )


def split_into_tiles(sheet_lines: DataFrame) -> DataFrame:
    """Split sheet data into tiles and repartition by tile.

    A tile starts at ``first_t`` and ``first_column``. It holds the ``county_names`` of its columns,
    the ``labels`` of its lines, and its slice of those ``lines``. Lines are split before the
    shuffle, so downstream row size is bounded regardless of a sheet's length or width.
    """
    tile_height, tile_width = TILE_SHAPE
    chunks = csv_text.split_field_chunks(col("line"), tile_width)
    chunked = with_column_once(sheet_lines.filter("n_lines > 0"), "bands", chunks)
    # Fields beyond the header are ignored, and short lines are padded with empty chunks.
    chunk_indices = f"sequence(1, int(greatest(ceil(n_counties / {tile_width}), 1)))"
    line_chunks = with_columns(
        chunked,
        label=csv_text.first_field(col("bands")[0]),
        text=f"transform({chunk_indices}, band -> coalesce(get(bands, band), ''))",
    )
    tile_starts = f"if(t < 0, sequence(0, n_lines - 1, {tile_height}), array(t - t % {tile_height}))"
    tile_chunks = with_columns(
        unnest(line_chunks.drop("line", "bands"), "band", 0, "text"),
        first_t=f"explode({tile_starts})",
        first_column=f"1 + band * {tile_width}",
        width=f"least(n_counties - band * {tile_width}, {tile_width})",
    )
    tiles = (
        tile_chunks.repartition(
            task_count(sheet_lines), "sheet_id", *TILE_ORIGIN_COLUMNS
        )
        .groupBy(*SHEET_KEYS, *TILE_ORIGIN_COLUMNS, "width")
        .agg(expr("sort_array(collect_list(struct(t, label, text))) AS parts"))
    )
    header = F.slice(csv_text.split_fields(expr("parts[0].text")), 1, col("width"))
    return with_columns(
        tiles,
        county_names=transform(header, csv_text.unquote),
        labels=arrays.drop_first("parts.label", 1),
        lines=arrays.drop_first("parts.text", 1),
    ).drop("parts", "width")


def cell_text(fields: Column | str) -> Column:
    """Return the unquoted field at ``column_no`` of a tile's line, or null if it is too short."""
    return csv_text.unquote(get(fields, col("column_no") - col("first_column")))


def explode_sheet_cells(
    sheet_lines: DataFrame, number_parser: Callable[[Column], Column] = typed_number
) -> DataFrame:
    """Explode sheets to one row per data line ``t`` and header column.

    Each row has its ``county_name``, and its line's ``week_label`` and ``label_date``. Cells that
    do not parse as a number get ``y`` = 0 and are flagged as ``filled``.
    """
    lines = with_columns(
        unnest(split_into_tiles(sheet_lines), "t", "first_t", "labels", "lines"),
        fields=csv_text.split_fields(col("lines")),
        week_label=strip(col("labels")),
        label_date=parse_date_label(col("labels")),
    )
    lines = lines.drop("labels", "lines").withColumnRenamed(
        "county_names", "county_name"
    )
    cells = unnest(lines, "column_no", "first_column", "county_name")
    cells = cells.withColumn("y", number_parser(cell_text("fields")))
    return with_columns(cells, filled="y IS NULL", y="coalesce(y, 0)").drop(
        "fields", *TILE_ORIGIN_COLUMNS
    )


def sheet_series(
    sheet_lines: DataFrame,
    number_parser: Callable[[Column], Column] = typed_number,
    fill_value: float = 0.0,
    only: DataFrame | None = None,
) -> DataFrame:
    """Build one series per county column of each territory's sheet, or just those in ``only``.

    Cells that do not parse as a number get ``fill_value``. Each tile is transposed within its
    partition, so series segments are shuffled instead of single cells, and only the selected
    columns are parsed.
    """
    tiles = with_column_once(
        split_into_tiles(sheet_lines), "rows", transform("lines", csv_text.split_fields)
    )
    transposed = (
        "transform(county_names, (name, i) -> transform(rows, row -> get(row, i)))"
    )
    segments = with_columns(tiles, county_name="county_names", fields=transposed).drop(
        "rows", "lines"
    )
    segments = unnest(segments, "column_no", "first_column", "county_name", "fields")
    if only is not None:
        segments = segments.join(only, ["territory_id", "county_name"], "left_semi")
    return (
        segments.withColumn(
            "y", parse_numbers_with_fill("fields", number_parser, fill_value)
        )
        .repartition(task_count(sheet_lines), *SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "county_name")
        .agg(expr("flatten(sort_array(collect_list(struct(first_t, y))).y) AS y"))
    )


def parse_numbers_with_fill(
    fields: Column | str,
    number_parser: Callable[[Column], Column] = typed_number,
    fill_value: float = 0.0,
) -> Column:
    """Parse an array of CSV fields as numbers, using ``fill_value`` where parsing gives null."""
    fill_literal = lit(float(fill_value))
    return transform(
        fields,
        lambda field: coalesce(number_parser(csv_text.unquote(field)), fill_literal),
    )
