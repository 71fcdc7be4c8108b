"""What-if scenarios, which planners specify as future differences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from panelcast.functions import arrays
from panelcast.functions.numbers import finite_or_null
from panelcast.operators.columns import with_columns, unnest
from panelcast.operators.partitioning import salted_join
from panelcast.operators.series import last_week


def compute_scenario_levels(scenarios: DataFrame, series: DataFrame) -> DataFrame:
    """Compute ``week_start``, ``level`` and ``forecast`` for each scenario and ``step``.

    A scenario continues its county's series and is truncated before its first null or non-finite
    change. Scenarios can be far longer than a forecast, so the cumulative sums run over exploded
    rows rather than arrays.
    """
    last_observations = with_columns(
        series,
        last_week=last_week(),
        last_level=arrays.last_element("y"),
        last_change=arrays.last_change("y"),
    )
    joined = salted_join(scenarios, last_observations, "county_id", "scenario_id")
    valid_scenarios = joined.filter(
        "diff_order = 1 OR (diff_order = 2 AND last_change IS NOT NULL)"
    )

    scenario_window = Window.partitionBy("scenario_id").orderBy("step")
    running_window = scenario_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    change = finite_or_null(col("changes"))
    cumulative_change = col("last_change") + F.sum(change).over(running_window)
    slopes = with_columns(
        unnest(valid_scenarios, "step", 1, "changes"),
        slope=when(col("diff_order") == 2, cumulative_change).otherwise(change),
        unbroken=count(change).over(running_window) == col("step"),
    )
    levels = with_columns(
        slopes, level=col("last_level") + F.sum("slope").over(running_window)
    )
    return with_columns(
        levels.filter("unbroken"),
        week_start="date_add(last_week, 7 * step)",
        forecast=arrays.to_count("level"),
    )
