"""Jobs that aggregate across all counties using mergeable sketches instead of collecting rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    when,
)

from panelcast.functions.weeks import week_start
from panelcast.operators.columns import unnest
from panelcast.operators.series import week_at, with_differences
from panelcast.plans.inputs import load_case_series
from panelcast.plans.scoring import load_forecast_errors
from panelcast.sources.tables import read_table

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2**SKETCH_BITS, with a standard error of 0.8% above that.
SKETCH_BITS = 14
# A report is on time if it arrives within this many days of its week's Monday.
REPORTING_DAYS = 10


def approx_error_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of absolute forecast error per team and step."""
    grouped_errors = load_forecast_errors(spark, input_dir).groupBy("team", "step")
    return grouped_errors.agg(
        count("*").alias("n"), *_approx_percentiles(F.abs("error"), 50, 90, 95)
    )


def approx_change_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of week-over-week case changes across all counties for each week."""
    change = col("z")
    return (
        unnest(with_differences(load_case_series(spark, input_dir), 1), "t", 1, "z")
        .groupBy(week_at("t"))
        .agg(
            count("*").alias("n"),
            count_if(change > 0).alias("n_rising"),
            *_approx_percentiles(change.cast("double"), 5, 50, 95),
        )
    )


def approx_reporting_counties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate how many counties reported cases for each week, and how many did so on time."""
    has_cases = col("cases").isNotNull()
    is_on_time = datediff(to_date("received_at"), "week_start") < REPORTING_DAYS
    return (
        read_table(spark, input_dir, "weekly_counts")
        .withColumn("week_start", week_start("week_date"))
        .groupBy("week_start")
        .agg(
            count("*").alias("n_rows"),
            _approx_distinct_counties(has_cases).alias("n_counties"),
            _approx_distinct_counties(has_cases & is_on_time).alias("n_on_time"),
        )
    )


def _approx_percentiles(value: Column, *percentiles: int) -> list[Column]:
    """Return one column per percentile (e.g. ``p05``), all computed from a single sketch."""
    estimates = percentile_approx(
        value, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return [estimates[i].alias(f"p{pct:02d}") for i, pct in enumerate(percentiles)]


def _approx_distinct_counties(condition: Column) -> Column:
    """Estimate the number of distinct counties matching ``condition``.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect the result.
    """
    sketch = theta_sketch_agg(when(condition, col("county_id")), SKETCH_BITS)
    return theta_sketch_estimate(sketch)
