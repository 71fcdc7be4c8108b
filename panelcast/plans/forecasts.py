"""Jobs that forecast the next four weeks of every series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, try_add, try_subtract, when

from panelcast.defaults import HORIZON, LAGS, SCORE_DECIMALS
from panelcast.functions import arrays
from panelcast.functions.numbers import is_finite
from panelcast.functions.weeks import week_start
from panelcast.models import LINEAR_MODELS, Arima, Forest, Linear
from panelcast.models.lagged import LagModel
from panelcast.models.linear import direct_forecast
from panelcast.models.replays import compute_recent_errors
from panelcast.models.results import explode_forecast_steps
from panelcast.models.stationarity import order_by_test, p_value_after
from panelcast.models.tuning import backtest_lag_counts, backtest_linear_models
from panelcast.operators.columns import with_columns
from panelcast.operators.ranking import split_forecast_array
from panelcast.operators.register import with_configured_differences
from panelcast.operators.reports import build_report_series, build_series_with_holdout
from panelcast.operators.selection import select_best_candidate, explode_candidates
from panelcast.operators.series import last_week, week_at, with_differences
from panelcast.operators.sheets import SERIES_KEYS
from panelcast.operators.versions import arrived_before
from panelcast.plans.inputs import (
    arima_settings,
    load_case_and_death_series,
    load_case_series,
    load_case_sheet_series,
    load_differenced_cases,
    load_counties_where,
    load_latest_model_settings,
)
from panelcast.sources.tables import read_table

# Default as-of date for ``as_of_forecast``.
REPLAY_DAY = date(2022, 1, 27)


def forecast_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast four weeks per county by extrapolating its mean difference (``drift``)."""
    steps = _forecast_by_step(load_differenced_cases(spark, input_dir), Linear("mean"))
    return _select_with_target_week(
        steps, "d", col("intercept").alias("drift"), "forecast"
    )


def forecast_ols(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast four weeks per county recursively with OLS, feeding back rounded predictions."""
    return _select_with_target_week(
        _forecast_by_step(load_differenced_cases(spark, input_dir), Linear("ols")),
        "d",
        "forecast",
    )


def forecast_lasso(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast four weeks per county recursively with Lasso, feeding back rounded predictions."""
    return _select_with_target_week(
        _forecast_by_step(load_differenced_cases(spark, input_dir), Linear("lasso")),
        "d",
        "forecast",
    )


def forecast_forest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast four weeks per sheet series with a 2,000-tree random forest."""
    forecasts = Forest(SERIES_KEYS).forecast(load_case_sheet_series(spark, input_dir))
    predicted = col("change").alias("predicted")
    steps = explode_forecast_steps(forecasts, "change", "level", "forecast")
    return steps.select(
        *SERIES_KEYS, "step", "county_name", "d", predicted, "level", "forecast"
    )


def forecast_arima(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast four weeks per county with ARIMA(2,2,0), refitting after each rounded forecast."""
    steps = explode_forecast_steps(
        Arima().forecast(load_case_series(spark, input_dir)), "level", "forecast"
    )
    return _select_with_target_week(steps, col("level").alias("predicted"), "forecast")


def forecast_order2_legacy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the linear models' legacy and corrected second-order forecasts side by side.

    Used to reconcile figures published with the legacy formula; see ``LagModel.forecast``.
    """
    series = load_case_series(
        spark, input_dir, load_counties_where(spark, input_dir, "diff_order = 2")
    )
    series = explode_candidates(with_differences(series, 2), "model", LINEAR_MODELS)
    steps = _forecast_legacy_and_corrected(series, Linear(col("model")))
    return steps.select("county_id", "model", "step", "legacy", "corrected")


def forecast_forest_legacy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the random forest's legacy and corrected second-order forecasts per sheet series."""
    second_order_counties = load_counties_where(spark, input_dir, "diff_order = 2")
    steps = _forecast_legacy_and_corrected(
        load_case_sheet_series(spark, input_dir, second_order_counties),
        Forest(SERIES_KEYS),
    )
    return steps.select(*SERIES_KEYS, "step", "county_name", "legacy", "corrected")


def forecast_deaths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast four weeks of deaths per county with OLS on their first differences."""
    deaths = build_report_series(
        read_table(spark, input_dir, "weekly_counts"), y="deaths"
    )
    return _select_with_target_week(
        _forecast_by_step(with_differences(deaths, 1), Linear("ols")), "forecast"
    )


def forecast_deaths_from_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Produce a direct four-week death forecast from eight lags of case and death differences."""
    predicted_diffs = direct_forecast(
        arrays.difference("deaths"), companion=arrays.difference("y")
    )
    predictions = load_case_and_death_series(spark, input_dir).withColumn(
        "predicted", predicted_diffs
    )
    forecasts = with_columns(
        predictions,
        level=arrays.cumulative_sum("predicted", arrays.last_element("deaths")),
    )
    return _select_with_target_week(
        explode_forecast_steps(forecasts, "predicted", "level"), "predicted", "level"
    )


def as_of_forecast(
    spark: SparkSession, input_dir: str, day: date = REPLAY_DAY
) -> DataFrame:
    """Compute the point-in-time OLS forecast as of ``day``, alongside the latest actuals.

    The forecast only uses reports received before ``day`` for weeks that had already ended.
    """
    reports = read_table(spark, input_dir, "weekly_counts")
    is_available = arrived_before(day) & (col("week_date") < week_start(lit(day)))
    counties = read_table(spark, input_dir, "counties")
    as_of_series = with_configured_differences(
        build_series_with_holdout(reports, is_available), counties
    )
    actual = expr("get(later, step - 1) AS actual")
    return _select_with_target_week(
        _forecast_by_step(as_of_series, Linear("ols")), "forecast", actual
    )


def forecast_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return OLS forecasts with empirical prediction intervals based on recent errors.

    ``low`` and ``high`` are the forecast minus and plus the maximum absolute error at that step
    over the last twelve weeks. Coverage is about 90% as long as the error magnitude stays stable.
    """
    errors = compute_recent_errors(
        load_differenced_cases(spark, input_dir), Linear("ols"), first_cut=0
    )
    forecast = min_by("forecast", "cut")
    margin = F.max(F.abs("error")).try_cast("bigint")
    return (
        _select_with_target_week(errors, "cut", "forecast", "error")
        .groupBy("county_id", "step")
        .agg(
            F.max("week_start").alias("week_start"),
            forecast.alias("forecast"),
            try_subtract(forecast, margin).alias("low"),
            try_add(forecast, margin).alias("high"),
        )
    )


def auto_order_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each county's differencing order with a unit-root test, then forecast four weeks."""
    series = with_differences(
        load_case_series(spark, input_dir), order_by_test(p_value_after(1))
    )
    return _select_with_target_week(
        _forecast_by_step(series, Linear("ols")), "d", "forecast"
    )


def tuned_lags_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tune the OLS lag count per county and forecast with the best value.

    Series too short to tune fall back to the default of eight lags.
    """
    backtests = backtest_lag_counts(
        load_differenced_cases(spark, input_dir), Linear("ols")
    )
    is_tuned = col("rmse").isNotNull()
    model = Linear("ols", lags=col("lags"))
    best_lags = select_best_candidate(backtests, ["county_id"], SCORE_DECIMALS)
    best_lags = best_lags.withColumn(
        "lags", when(is_tuned, col("lags")).otherwise(LAGS)
    )
    forecasts = model.forecast(best_lags.filter(model.can_forecast()))
    return forecasts.select(
        "county_id", "d", "lags", is_tuned.alias("tuned"), *split_forecast_array()
    )


def champion_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the three linear models per county and forecast with the best one.

    Series too short to backtest fall back to the mean baseline.
    """
    model = Linear(col("model"))
    backtests = backtest_linear_models(
        load_differenced_cases(spark, input_dir).filter(model.can_forecast())
    )
    best_models = select_best_candidate(backtests, ["county_id"], SCORE_DECIMALS)
    return model.forecast(best_models).select(
        "county_id", "model", "rmse", *split_forecast_array()
    )


def configured_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast each county with its configured linear model, lag count and penalty.

    Invalid settings and short series are reported in ``status`` and do not affect other counties.
    Counties configured for ARIMA are handled by ``forecast_arima_configured``.
    """
    model_type = col("model")
    lags = col("lags")
    alpha = col("alpha")
    is_valid_alpha = (
        (model_type != "lasso") | alpha.isNull() | ((alpha > 0) & is_finite(alpha))
    )
    is_valid = model_type.isin(*LINEAR_MODELS) & (lags >= 1) & is_valid_alpha
    status = when(~is_valid, "bad_setting").when(
        Linear(model_type, lags=lags).can_forecast(), "ok"
    )
    series = (
        load_differenced_cases(spark, input_dir)
        .join(load_latest_model_settings(spark, input_dir), "county_id", "left")
        .fillna({"model": "ols", "lags": LAGS})
        .filter(model_type != "arima")
        .withColumn("status", status.otherwise("too_short"))
    )
    masked_series = with_columns(series, z=arrays.case_when("status = 'ok'", "z"))
    forecasts = Linear(model_type, alpha, lags=lags).forecast(masked_series)
    return forecasts.select(
        "county_id", "model", "lags", "status", *split_forecast_array()
    )


def forecast_arima_configured(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast four weeks for each county configured for ARIMA, using its configured order.

    Invalid settings are reported by ``fit_arima_configured``.
    """
    orders, _ = arima_settings(spark, input_dir)
    series = (
        load_case_series(spark, input_dir, orders)
        .filter(Arima.can_fit())
        .join(orders, "county_id")
    )
    model = Arima(col("p"), col("d"), col("q"))
    forecasts = model.forecast(model.dealt(series, HORIZON))
    return forecasts.select(*orders.columns, last_week(), *split_forecast_array())


def _forecast_by_step(series: DataFrame, model: LagModel) -> DataFrame:
    return explode_forecast_steps(model.forecast(series), "forecast")


def _select_with_target_week(steps: DataFrame, *columns) -> DataFrame:
    return steps.select(
        "county_id", "step", week_at("array_size(y) - 1 + step"), *columns
    )


def _forecast_legacy_and_corrected(series: DataFrame, model: LagModel) -> DataFrame:
    legacy = model.forecast(series, legacy=True).withColumnRenamed("forecast", "legacy")
    combined = model.forecast(legacy).withColumnRenamed("forecast", "corrected")
    return explode_forecast_steps(combined, "legacy", "corrected")
