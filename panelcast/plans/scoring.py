"""Jobs that score and rank forecasts submitted by external teams."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    struct,
    try_divide,
)

from panelcast.defaults import HORIZON
from panelcast.functions.numbers import is_finite
from panelcast.functions.weeks import add_weeks, week_start, weeks_between
from panelcast.models import Linear
from panelcast.models.replays import replay_forecasts
from panelcast.operators.columns import with_columns
from panelcast.operators.issued import (
    error_metrics,
    compute_forecast_errors,
    build_forecast_paths,
    standing_forecasts,
)
from panelcast.operators.partitioning import salted_join
from panelcast.operators.ranking import (
    FORECAST_COLUMNS,
    order_by_step,
    top,
    order_by_path,
)
from panelcast.operators.register import join_county_register
from panelcast.operators.series import last_week, value_at_week
from panelcast.plans.inputs import load_case_series, load_differenced_cases
from panelcast.sources.outputs import materialise
from panelcast.sources.tables import read_table

OUTLOOK_KEYS = ("territory_id", "team", "origin_week")

# Teams are tied if their RMSE is equal after rounding to this many decimals.
TEAM_SCORE_DECIMALS = 6


def load_forecast_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return errors for the latest forecasts whose target week is within the county's series."""
    issued_forecasts = read_table(spark, input_dir, "issued_forecasts")
    return compute_forecast_errors(issued_forecasts, load_case_series(spark, input_dir))


def score_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join issued forecasts to actuals and compute error metrics per county and team."""
    return (
        load_forecast_errors(spark, input_dir)
        .groupBy("county_id", "team")
        .agg(*error_metrics())
    )


def best_team(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the lowest-RMSE team per county, using only targets that all of its teams forecast."""
    # Forecasts are already deduplicated, so a county has one row per team, origin and step.
    county_window = Window.partitionBy("county_id")
    target_window = Window.partitionBy("county_id", "origin_week", "step")
    scores = (
        load_forecast_errors(spark, input_dir)
        .withColumn("n_teams", array_size(collect_set("team").over(county_window)))
        .withColumn("n_answers", count("*").over(target_window))
        .filter(col("n_answers") == col("n_teams"))
        .groupBy("county_id", "team", "n_teams")
        .agg(*error_metrics())
    )
    best_teams = top(
        scores, ["county_id"], [F.round("rmse", TEAM_SCORE_DECIMALS), "team"], places=1
    )
    n_common = col("n_pairs").cast("int").alias("n_common")
    return best_teams.select("county_id", "team", "rmse", "n_teams", n_common)


def top_by_second_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top three counties by second-week forecast per territory, team and origin.

    In a tie, counties with second-order differencing rank last.
    """
    is_second_order = col("diff_order").eqNullSafe(2)
    return _get_top_counties(
        spark, input_dir, order_by_step(is_second_order, "county_id")
    )


def top_by_vector(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top three counties per territory, team and origin by forecast vector.

    Vectors are compared lexicographically, starting with the first week.
    """
    return _get_top_counties(spark, input_dir, order_by_path("county_id"))


def top_three_hits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the hit rate of each team's predicted top three against actuals two weeks later.

    A county is a hit if it reached its territory's third-highest count, so ties are included.
    Comparing against this threshold avoids a self-join on counties, and a county's actuals are
    looked up only for the weeks in which its territory has a top-three prediction.
    """
    series = load_case_series(spark, input_dir)
    target_keys = ["territory_id", "week_start"]
    target_week = add_weeks(week_start("origin_week"), 2).alias("week_start")
    predicted_top = top_by_second_week(spark, input_dir).select(
        *OUTLOOK_KEYS, "county_id", target_week
    )
    predicted_top = materialise(predicted_top)
    counties = read_table(spark, input_dir, "counties").select(
        "county_id", "territory_id"
    )
    actuals = (
        salted_join(
            counties,
            predicted_top.select(target_keys).distinct(),
            "territory_id",
            "county_id",
        )
        .join(series, "county_id")
        .select(*target_keys, value_at_week("week_start").alias("y"))
        .filter("y IS NOT NULL")
    )
    thresholds = (
        top(actuals, target_keys, [desc("y")])
        .groupBy(*target_keys)
        .agg(F.min("y").alias("bar"))
    )
    return (
        predicted_top.join(series, "county_id")
        .select(*predicted_top.columns, value_at_week("week_start").alias("actual"))
        .filter(col("actual").isNotNull())
        .join(thresholds, target_keys)
        .groupBy("team", "origin_week")
        .agg(
            count_distinct("territory_id").alias("n_territories"),
            count("*").alias("n_named"),
            count_if(col("actual") >= col("bar")).alias("n_hits"),
        )
        .withColumn("hit_rate", col("n_hits") / col("n_named"))
    )


def teams_against_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each team's MAE with the mean baseline's at each forecast step.

    The baseline is rerun from each origin week, and both are scored only on the targets they have
    in common. ``skill`` is the team's relative reduction in MAE over the baseline. The baseline
    uses current data for the weeks up to the origin, including any later revisions.
    """
    issued_forecasts = read_table(spark, input_dir, "issued_forecasts")
    team_predictions = collect_list(struct("team", "step", "predicted")).alias(
        "answers"
    )
    origins = (
        standing_forecasts(issued_forecasts.filter(col("step").between(1, HORIZON)))
        .groupBy("county_id", "origin_week")
        .agg(team_predictions)
        .join(load_differenced_cases(spark, input_dir), "county_id")
        .withColumn("cut", weeks_between(week_start("origin_week"), last_week()))
    )
    actual_expr = "get(actual, step - 1)"
    paired_errors = with_columns(
        replay_forecasts(origins, Linear("mean")).select(
            "actual", "forecast", inline("answers")
        ),
        miss=f"abs(predicted - {actual_expr})",
        baseline_miss=f"abs(forecast[step - 1] - {actual_expr})",
    )
    mae = avg("miss")
    baseline_mae = avg("baseline_miss")
    return (
        paired_errors.filter(is_finite(col("miss")) & col("baseline_miss").isNotNull())
        .groupBy("team", "step")
        .agg(
            count("*").alias("n_pairs"),
            mae.alias("mae"),
            baseline_mae.alias("baseline_mae"),
            (1 - try_divide(mae, baseline_mae)).alias("skill"),
        )
    )


def _get_top_counties(
    spark: SparkSession, input_dir: str, order_by: list[Column | str]
) -> DataFrame:
    forecast_paths = build_forecast_paths(
        read_table(spark, input_dir, "issued_forecasts")
    )
    counties = read_table(spark, input_dir, "counties")
    top_counties = top(
        join_county_register(forecast_paths, counties, "territory_id", "diff_order"),
        OUTLOOK_KEYS,
        order_by,
    )
    return top_counties.select(*OUTLOOK_KEYS, "place", "county_id", *FORECAST_COLUMNS)
