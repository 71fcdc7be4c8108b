"""Format series as the CSV lines of one wide, dated sheet per territory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_and,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    when,
)

from panelcast.functions import arrays, csv_text
from panelcast.functions.weeks import add_weeks, format_date_label, weeks_between
from panelcast.operators.columns import with_columns, unnest
from panelcast.operators.partitioning import salted_join, task_count
from panelcast.operators.series import last_week

LABEL_HEADER = "Week"

# Lines are assembled from chunks, each covering a range of this many county IDs.
IDS_PER_PIECE = 1024


def build_wide_lines(series: DataFrame) -> DataFrame:
    """Build ``territory_id``, ``line_no``, ``line`` and ``fits_latin_1`` from named county series.

    Line 0 is the header, and columns are ordered by ``county_id``. Cells are concatenated rather
    than pivoted, so the number of columns is unlimited. Concatenation runs in two stages to spread
    a very large territory across many tasks.
    """
    sheet_cols = ["territory_id", "from_week", "fits_latin_1"]
    line_no = col("line_no")
    sorted_cells_sql = "sort_array(collect_list(struct(county_id, cells))).cells"
    lines_sql = "transform(columns[0], (cell, i) -> array_join(transform(columns, c -> c[i]), ','))"
    chunks = (
        _build_sheet_columns(series)
        .withColumn("piece", expr(f"county_id DIV {IDS_PER_PIECE}"))
        .repartition(task_count(series), "territory_id", "piece")
        .groupBy(*sheet_cols, "piece")
        .agg(expr(arrays.let("columns", sorted_cells_sql, lines_sql)).alias("text"))
    )
    week_label = when(
        line_no > 0, format_date_label(add_weeks("from_week", line_no - 1))
    )
    return (
        unnest(chunks, "line_no", 0, "text")
        .groupBy(*sheet_cols, "line_no")
        .agg(expr("sort_array(collect_list(struct(piece, text))).text AS texts"))
        .withColumn("line", concat_ws(",", week_label.otherwise(LABEL_HEADER), "texts"))
        .select("territory_id", "line_no", "line", "fits_latin_1")
    )


def _build_sheet_columns(series: DataFrame) -> DataFrame:
    """Add ``cells``: the county's name and values, blank-padded to its territory's week range."""
    territories = series.groupBy("territory_id").agg(
        F.min("first_week").alias("from_week"),
        (weeks_between(F.min("first_week"), F.max(last_week())) + 1).alias("n_weeks"),
        bool_and(~col("county_name").rlike(r"[^\x00-\xff]")).alias("fits_latin_1"),
    )
    padded_cells = concat(
        array(csv_text.quote_if_needed(col("county_name"))),
        array_repeat(lit(""), weeks_between("from_week", "first_week")),
        col("y").cast("array<string>"),
        array_repeat(lit(""), "n_weeks"),
    )
    joined = salted_join(series, territories, "territory_id", "county_id")
    return with_columns(joined, cells=F.slice(padded_cells, 1, col("n_weeks") + 1))
