"""Resampling dated rows into gap-filled weekly series, differencing, and indexing by week."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_sub,
    expr,
    get,
    greatest,
    lit,
    struct,
    to_date,
)

from panelcast.functions import arrays
from panelcast.functions.arrays import Sql
from panelcast.functions.weeks import week_start, weeks_between
from panelcast.operators.columns import with_columns
from panelcast.operators.partitioning import task_count

# The Monday from which weeks are numbered.
EPOCH_MONDAY = "DATE '1970-01-05'"
# Values per block of weeks. Wider blocks leave fewer rows to shuffle, but cost more per input row.
BLOCK_VALUES = 15


def weekly_series(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    nullable: Sequence[str] = (),
    **aggregations: Sql,
) -> DataFrame:
    """Build one weekly series per key, from its first week with data to its last.

    ``aggregations`` maps each output array to the aggregate that computes a week's value, as in
    ``y="sum(quantity)"``. Missing values are filled with 0, or left null in the ``nullable``
    arrays. Rows with a null ``time_col`` are dropped.

    Rows are pre-aggregated before the shuffle, to one per key and block with a column for each
    week. A key's shuffle size is therefore bounded by its date range rather than its row count, and
    the arrays are assembled from a few blocks instead of from individual weeks.
    """
    block_size = max(1, BLOCK_VALUES // len(aggregations))
    fill_values = {name: "NULL" if name in nullable else "0" for name in aggregations}

    def aggregate_block(name: str) -> Column:
        weekly_values = ", ".join(
            f"coalesce({aggregations[name]} FILTER (WHERE slot = {slot}), {fill_values[name]})"
            for slot in range(block_size)
        )
        return expr(f"array({weekly_values}) AS {name}")

    def concat_blocks(name: str) -> Column:
        block_map = f"map_from_entries(collect_list(struct(block_no, {name})))"
        get_block_or_fill = (
            f"i -> coalesce(found[i], array_repeat({fill_values[name]}, {block_size}))"
        )
        block_numbers = (
            "sequence(array_min(map_keys(found)), array_max(map_keys(found)))"
        )
        weekly_values = arrays.let(
            "found",
            block_map,
            f"flatten(transform({block_numbers}, {get_block_or_fill}))",
        )
        start = f"pmod(min(first_no), {block_size}) + 1"
        num_weeks = "max(last_no) - min(first_no) + 1"
        return expr(f"slice({weekly_values}, {start}, {num_weeks}) AS {name}")

    week_no = f"int(floor(datediff(to_date({time_col}), {EPOCH_MONDAY}) / 7))"
    bucketed = with_columns(
        rows.filter(f"{time_col} IS NOT NULL"),
        week_no=week_no,
        block_no=f"floor({week_no} / {block_size})",
        slot=f"pmod({week_no}, {block_size})",
    )
    week_bounds = expr("min(week_no) AS first_no"), expr("max(week_no) AS last_no")
    first_week = expr(f"date_add({EPOCH_MONDAY}, 7 * min(first_no)) AS first_week")
    return (
        bucketed.groupBy(*keys, "block_no")
        .agg(*week_bounds, *map(aggregate_block, aggregations))
        .repartition(task_count(rows), *keys)
        .groupBy(*keys)
        .agg(first_week, *map(concat_blocks, aggregations))
    )


def week_span(rows: DataFrame, time_col: str, whole_weeks: bool = False) -> Column:
    """Return the ``first`` week and the ``n_weeks`` that ``rows`` cover, as a scalar subquery."""
    start = F.min(to_date(time_col))
    end = F.max(to_date(time_col))
    if whole_weeks:
        start = date_add(start, 6)
        end = date_sub(end, 6)
    start, end = week_start(start), week_start(end)
    n_weeks = greatest(weeks_between(start, end) + 1, lit(0))
    return rows.agg(struct(start.alias("first"), n_weeks.alias("n_weeks"))).scalar()


def align_to_span(
    series: DataFrame, span: Column, value_cols: Sequence[str] = ("y",)
) -> DataFrame:
    """Align every series to the weeks of ``span``, zero-padding and trimming as needed.

    A null series, such as an outer join produces for an unmatched key, becomes all zeros.
    """
    start_offset = "int(datediff(first_week, span.first) / 7)"
    zeros = "array_repeat(0, span.n_weeks)"

    def align_array(name: str) -> Sql:
        trimmed = arrays.drop_first(name, f"greatest(-{start_offset}, 0)")
        padded = f"concat(array_repeat(0, {start_offset}), {trimmed}, {zeros})"
        return f"coalesce(slice({padded}, 1, span.n_weeks), {zeros})"

    aligned = {name: align_array(name) for name in value_cols}
    return with_columns(
        series.withColumn("span", span), first_week="span.first", **aligned
    ).drop("span")


def with_differences(series: DataFrame, diff_order: Column | int) -> DataFrame:
    """Add the differencing order ``d`` (0, 1 or 2; may vary by row) and the differences ``z``."""
    when_clauses = " ".join(
        f"WHEN {d} THEN {arrays.difference('y', d)}" for d in range(3)
    )
    return series.withColumn("d", lit(diff_order)).withColumn(
        "z", expr(f"CASE d {when_clauses} END")
    )


def drop_last_weeks(series: DataFrame, num_weeks: Sql | int) -> DataFrame:
    """Drop the last ``num_weeks`` values from both ``y`` and ``z`` of differenced series."""
    return with_columns(
        series, y=arrays.drop_last("y", num_weeks), z=arrays.drop_last("z", num_weeks)
    )


def length(array_col: str = "y") -> Column:
    return expr(f"array_size({array_col})")


def week_at(position: Sql, alias: str = "week_start") -> Column:
    """Return the week at a position in ``y``; positions past the end map to future weeks."""
    return expr(f"date_add(first_week, 7 * ({position})) AS {alias}")


def last_week(alias: str = "last_week") -> Column:
    return week_at("array_size(y) - 1", alias)


def value_at_week(week: Column | str) -> Column:
    """Return ``y`` in the given week, or null if that week is outside the series."""
    return get("y", weeks_between("first_week", week))
