"""Forecasts submitted by external teams, and their evaluation against actual counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, lit, max_by, sqrt, try_add, when

from panelcast.defaults import HORIZON
from panelcast.functions.numbers import is_finite
from panelcast.functions.weeks import week_start, weeks_between
from panelcast.operators.ranking import FORECAST_COLUMNS
from panelcast.operators.versions import newest

ISSUE_KEYS = ("county_id", "team", "origin_week")
FORECAST_KEYS = (*ISSUE_KEYS, "step")


def standing_forecasts(issued_forecasts: DataFrame) -> DataFrame:
    """Return the latest version of each forecast, even if its value is null or non-finite."""
    return newest(
        issued_forecasts.select(*FORECAST_KEYS, "forecast_id", "predicted"),
        FORECAST_KEYS,
        "forecast_id",
    )


def actual_at_step(step: Column | int) -> Column:
    """Return ``y`` at ``step`` weeks after ``origin_week``, or null if outside the series."""
    origin_index = weeks_between("first_week", week_start("origin_week"))
    return get("y", try_add(origin_index, lit(step)))


def forecast_error() -> Column:
    """Return ``predicted`` minus the actual; null if either is null or the former is non-finite."""
    predicted = col("predicted")
    return when(is_finite(predicted), predicted - actual_at_step(col("step")))


def compute_forecast_errors(
    issued_forecasts: DataFrame, series: DataFrame
) -> DataFrame:
    """Return ``FORECAST_KEYS`` and ``error`` for each latest forecast that can be evaluated."""
    joined = standing_forecasts(issued_forecasts).join(series, "county_id")
    return joined.select(*FORECAST_KEYS, forecast_error().alias("error")).filter(
        "error IS NOT NULL"
    )


def error_metrics() -> list[Column]:
    """Return the aggregates ``n_pairs``, ``mae``, ``mse`` and ``rmse`` of the ``error`` column."""
    mse = avg(col("error") * col("error"))
    return [
        count("error").alias("n_pairs"),
        avg(F.abs("error")).alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
    ]


def build_forecast_paths(issued_forecasts: DataFrame) -> DataFrame:
    """Pivot each step's latest value into ``FORECAST_COLUMNS``, one row per ``ISSUE_KEYS``.

    A path is kept only if the value of every step is finite.
    """
    step = col("step")
    latest_by_step = [
        max_by("predicted", when(step == weeks_ahead, col("forecast_id"))).alias(name)
        for weeks_ahead, name in enumerate(FORECAST_COLUMNS, start=1)
    ]
    paths = (
        issued_forecasts.filter(step.between(1, HORIZON))
        .groupBy(*ISSUE_KEYS)
        .agg(*latest_by_step)
    )
    for name in FORECAST_COLUMNS:
        paths = paths.filter(is_finite(col(name)))
    return paths
