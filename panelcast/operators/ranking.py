"""Ranking series by their forecasts."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from panelcast.defaults import HORIZON, RANKING_STEP, TOP_K
from panelcast.functions.captions import forecast_summary
from panelcast.operators.partitioning import with_prefix_sum
from panelcast.protocol import Settings
from panelcast.sources.outputs import materialise

# Maximum number of rows from one group to rank in a single task.
ROWS_PER_SORT = 100_000


def forecast_columns(horizon: int = HORIZON) -> tuple[str, ...]:
    return tuple(f"forecast_{step}" for step in range(1, horizon + 1))


FORECAST_COLUMNS = forecast_columns()


def split_forecast_array(
    forecasts: str = "forecast", horizon: int = HORIZON
) -> list[Column]:
    """Split an array of forecasts into the columns ``forecast_1``, ``forecast_2`` and so on."""
    names = forecast_columns(horizon)
    return [expr(f"{forecasts}[{i}] AS {name}") for i, name in enumerate(names)]


def order_by_step(
    *tie_breakers: Column | str, step: int = RANKING_STEP
) -> list[Column | str]:
    """Return sort keys that order by the forecast ``step`` weeks ahead, descending."""
    return [desc_nulls_last(f"forecast_{step}"), *tie_breakers]


def order_by_path(
    *tie_breakers: Column | str, horizon: int = HORIZON
) -> list[Column | str]:
    """Return sort keys that order by each week's forecast in turn, descending."""
    return [*map(desc_nulls_last, forecast_columns(horizon)), *tie_breakers]


def top(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    places: int = TOP_K,
) -> DataFrame:
    """Return the top ``places`` rows of each group, for groups of any size.

    Spark pushes the filter down as a limit before the shuffle, so each map task emits at most
    ``places`` rows per group.
    """
    return _with_rank(rows, group_cols, order).filter(col("place") <= places)


def rank_within_groups(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``place``. ``order`` must have no ties.

    If any group is too large for one task, all rows are range-partitioned by group and order. Each
    partition is ranked independently, offset by the group's row count in the preceding partitions.
    ``rows`` is read several times, so it should come from a materialised table.
    """
    group_sizes = rows.groupBy(*group_cols).count()
    max_group_size, total_rows = group_sizes.agg(F.max("count"), F.sum("count")).first()
    if (max_group_size or 0) <= ROWS_PER_SORT:
        return _with_rank(rows, group_cols, order).withColumn(
            "place", expr("bigint(place)")
        )
    partitioned = rows.repartitionByRange(
        ceil(total_rows / ROWS_PER_SORT), *group_cols, *order
    )
    # Range boundaries are sampled, so materialise the partition ids to keep them stable.
    materialised = materialise(partitioned.withColumn("range_no", spark_partition_id()))
    ranked = with_prefix_sum(
        materialised, "place", lit(1), group_cols, "range_no", order
    )
    return ranked.withColumn("place", col("place") + 1).drop("range_no")


def rank_sheet_forecasts(
    forecasts: DataFrame,
    order: Sequence[Column | str],
    settings: Settings,
    *extra_group_cols: str,
) -> tuple[DataFrame, DataFrame]:
    """Return all sheet series ranked by territory, and the top-ranked ones with a ``summary``."""
    ranked = rank_within_groups(forecasts, ["territory_id", *extra_group_cols], order)
    ranked = ranked.withColumn("place", col("place").cast("int"))
    summary = forecast_summary(
        col("county_name"), array(*forecast_columns(settings.horizon))
    )
    return ranked, ranked.filter(col("place") <= settings.leaders).withColumn(
        "summary", summary
    )


def _with_rank(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return rows.withColumn("place", row_number().over(window))
