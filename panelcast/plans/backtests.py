"""Walk-forward backtest jobs, which refit the model before every prediction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from panelcast.defaults import ARIMA_ORDER, TRAIN_FRACTION
from panelcast.models import Arima, Forest, Linear
from panelcast.models.replays import compute_recent_errors
from panelcast.models.results import explode_test_weeks
from panelcast.operators.issued import error_metrics
from panelcast.operators.series import week_at
from panelcast.operators.sheets import SERIES_KEYS
from panelcast.plans.inputs import (
    load_case_series,
    load_case_sheet_series,
    load_differenced_cases,
)

BACKTEST_COLUMNS = ("d", "actual", "predicted", "mae", "rmse")


def backtest_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the mean baseline on each county's last twelve weeks."""
    return _weekly_backtest(load_differenced_cases(spark, input_dir), Linear("mean"))


def backtest_ols(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest OLS on each county's last twelve weeks."""
    return _weekly_backtest(load_differenced_cases(spark, input_dir), Linear("ols"))


def backtest_lasso(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest Lasso on each county's last twelve weeks."""
    return _weekly_backtest(load_differenced_cases(spark, input_dir), Linear("lasso"))


def backtest_forest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest a 2,000-tree random forest on the last twelve weeks of every sheet series."""
    results = Forest(SERIES_KEYS).backtest(load_case_sheet_series(spark, input_dir))
    return explode_test_weeks(results).select(*SERIES_KEYS, "t", *BACKTEST_COLUMNS)


def backtest_arima(
    spark: SparkSession,
    input_dir: str,
    order: Sequence[int] = ARIMA_ORDER,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Backtest ARIMA on each county's levels, by default with order (2,2,0) on the last third."""
    test_weeks = explode_test_weeks(
        Arima(*order, train_share).backtest(load_case_series(spark, input_dir))
    )
    return test_weeks.select(
        "county_id", week_at("t"), "actual", "predicted", "mse", "rmse"
    )


def backtest_horizons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute OLS forecast error metrics for each county and horizon step.

    Each series is truncated by 1 to 12 weeks, forecast again, and compared with the held-out values.
    """
    errors = compute_recent_errors(
        load_differenced_cases(spark, input_dir), Linear("ols")
    )
    scores = errors.groupBy("county_id", "step").agg(
        *error_metrics(), avg("error").alias("bias")
    )
    return scores.selectExpr(
        "county_id", "step", "int(n_pairs) AS n_tests", "mae", "rmse", "bias"
    )


def _weekly_backtest(series: DataFrame, model: Linear) -> DataFrame:
    return explode_test_weeks(model.backtest(series)).select(
        "county_id", week_at("t"), *BACKTEST_COLUMNS
    )
