"""Jobs that difference series, invert differencing, and build training examples and folds."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.defaults import LAGS
from panelcast.functions import arrays
from panelcast.operators.columns import with_columns
from panelcast.operators.examples import (
    build_multivariate_examples,
    build_expanding_folds,
    build_lag_examples,
    explode_positions,
    build_sheet_examples,
)
from panelcast.operators.scenarios import compute_scenario_levels
from panelcast.operators.series import last_week, length, week_at
from panelcast.plans.inputs import (
    load_case_and_death_series,
    load_case_series,
    load_latest_sheets,
    load_differenced_cases,
)
from panelcast.sources.tables import read_table


def difference_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return weekly cases with their first and second differences, for detrending."""
    weekly_cases = with_columns(
        explode_positions(load_case_series(spark, input_dir)),
        y="y[t]",
        diff_1="y[t] - get(y, t - 1)",
        diff_2="(y[t] - get(y, t - 1)) - (get(y, t - 1) - get(y, t - 2))",
    )
    return weekly_cases.select("county_id", week_at("t"), "y", "diff_1", "diff_2")


def lag_embedding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build labeled examples from eight lagged differences, marking the last twelve as test rows."""
    examples = build_lag_examples(load_differenced_cases(spark, input_dir))
    return examples.select(
        "county_id", week_at("t"), "d", "features", "label", "is_test"
    )


def multivariate_embedding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build case and death difference examples with four target weeks, keeping incomplete ones."""
    examples = build_multivariate_examples(
        load_case_and_death_series(spark, input_dir), ["y", "deaths"]
    )
    return examples.select(
        "county_id", week_at("t"), "features", "targets", "is_complete"
    )


def sheet_embedding(
    spark: SparkSession,
    input_dir: str,
    lags: int = LAGS,
    target_weeks: int = 1,
    keep_incomplete: bool = False,
) -> DataFrame:
    """Build multivariate lag examples from all columns of each territory's latest case sheet."""
    sheets = load_latest_sheets(spark, input_dir, "cases")
    return build_sheet_examples(sheets, lags, target_weeks, keep_incomplete)


def walk_forward_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return model-independent training ranges and test weeks for both holdout schemes."""
    folds = with_columns(
        build_expanding_folds(load_differenced_cases(spark, input_dir)),
        n_train="t - first_t",
    )
    week_cols = (
        week_at("t"),
        week_at("first_t", "train_from"),
        week_at("t - 1", "train_to"),
    )
    return folds.select("county_id", "scheme", "fold", *week_cols, "n_train", "actual")


def forecast_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the latest level, difference and lag features that initialize a county's forecast."""
    state_cols = {
        "last_level": arrays.last_element("y"),
        "last_change": arrays.last_change("y"),
        "features": arrays.tail("z", LAGS),
    }
    series = load_differenced_cases(spark, input_dir).filter(length("z") >= LAGS)
    return with_columns(series, **state_cols).select(
        "county_id", "d", last_week(), *state_cols
    )


def undifference_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert scenarios of future differences to levels, starting from each county's latest counts.

    Each scenario is truncated before its first missing or non-finite difference.
    """
    scenarios = read_table(spark, input_dir, "change_scenarios")
    steps = compute_scenario_levels(scenarios, load_case_series(spark, input_dir))
    return steps.select(
        "scenario_id", "step", "county_id", "week_start", "level", "forecast"
    )
