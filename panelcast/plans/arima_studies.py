"""End-to-end ARIMA studies of the dated case sheets.

Every study writes rejected sheets and their invalid labels to ``rejected_sheets``. Studies that
model every series also list those too short to fit in ``too_short``, and those with a null result
in ``failed_fits``, along with the reason. All accept ``ArimaProtocol`` fields as ``arima_settings``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, get

from panelcast.models import Arima
from panelcast.models.results import failure_reason, explode_test_weeks
from panelcast.operators.ranking import (
    split_forecast_array,
    rank_sheet_forecasts,
    top,
    order_by_path,
)
from panelcast.operators.register import with_county_settings
from panelcast.operators.series import length
from panelcast.operators.sheets import SERIES_KEYS
from panelcast.plans.inputs import (
    build_dated_series,
    load_dated_sheets,
    load_counties_where,
    filter_by_keys,
)
from panelcast.plans.searches import arima_order_scores
from panelcast.protocol import ArimaProtocol
from panelcast.sources.outputs import OutputDirectory, materialise
from panelcast.sources.tables import read_table

SERIES_ID_COLUMNS = (*SERIES_KEYS, "county_name")
ORDER_COLUMNS = ("p", "d", "q")


def arima_order_study(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **arima_settings
) -> DataFrame:
    """Backtest 90 ARIMA orders on the counties flagged for tuning and return the best for each.

    Writes ``best_orders`` and ``improvements``, the orders that beat all earlier candidates.
    """
    protocol = ArimaProtocol(**arima_settings)
    accepted, rejected = load_dated_sheets(spark, input_dir)
    tuning_counties = load_counties_where(spark, input_dir, "tune_order")
    series = build_dated_series(
        filter_by_keys(accepted, tuning_counties, "territory_id"),
        protocol,
        tuning_counties,
    )
    scores = arima_order_scores(series, protocol)
    n_failed = count_if(col("rmse").isNull()).over(Window.partitionBy(*SERIES_KEYS))
    scores = _materialize_results(
        scores.withColumn("n_failed", n_failed.cast("int")), protocol
    )
    best_orders = scores.filter("is_best")
    improvements = scores.filter("improved")
    written_tables = OutputDirectory(spark, output_dir).write_all(
        best_orders=best_orders.select(
            *SERIES_ID_COLUMNS, "n_train", "n_test", *ORDER_COLUMNS, "rmse", "n_failed"
        ),
        improvements=improvements.select(
            *SERIES_ID_COLUMNS, "candidate", *ORDER_COLUMNS, "rmse"
        ),
        rejected_sheets=rejected,
    )
    return written_tables["best_orders"]


def arima_backtest_study(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **arima_settings
) -> DataFrame:
    """Run a walk-forward backtest of one ARIMA order on the last third of every dated series.

    Writes actual and predicted values to ``backtests``, and MSE and RMSE to ``scores``.
    """
    protocol = ArimaProtocol(**arima_settings)
    accepted, rejected = load_dated_sheets(spark, input_dir)
    results = _build_model(protocol).backtest(build_dated_series(accepted, protocol))
    fitted, failure_tables = _split_by_length(_materialize_results(results, protocol))
    tables = _build_backtest_tables(fitted) | failure_tables
    return OutputDirectory(spark, output_dir).write_all(
        **tables, rejected_sheets=rejected
    )["scores"]


def arima_outlook_study(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **arima_settings
) -> DataFrame:
    """Forecast every dated series with ARIMA and rank the counties within each territory.

    Writes ``forecasts`` and ``top_three``.
    """
    protocol = ArimaProtocol(**arima_settings)
    accepted, rejected = load_dated_sheets(spark, input_dir)
    results = _build_model(protocol).forecast(
        build_dated_series(accepted, protocol), protocol.horizon
    )
    results = results.withColumn("next_level", get("level", 0))
    fitted, failure_tables = _split_by_length(_materialize_results(results, protocol))
    tables = _build_outlook_tables(fitted, protocol, "next_level") | failure_tables
    return OutputDirectory(spark, output_dir).write_all(
        **tables, rejected_sheets=rejected
    )["forecasts"]


def tuned_arima_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **arima_settings
) -> DataFrame:
    """Grid-search 90 orders on one county per territory and apply the best to all its counties.

    The search uses the leftmost county that is flagged ``tune_order`` and long enough to fit, and
    records its name in ``tuned_on``. Territories without one fall back to ``order``. Every series
    is backtested, forecast and ranked. Writes ``order_search``, ``backtests``, ``scores``,
    ``forecasts`` and ``top_three``.
    """
    protocol = ArimaProtocol(**arima_settings)
    outputs = OutputDirectory(spark, output_dir)
    accepted, rejected = load_dated_sheets(spark, input_dir)
    counties = read_table(spark, input_dir, "counties")
    series = materialise(
        with_county_settings(build_dated_series(accepted, protocol), counties)
    )
    eligible_series = series.filter(col("tune_order") & Arima.can_fit())
    tuning_series = top(eligible_series, ["territory_id"], ["column_no"], places=1)
    order_scores = arima_order_scores(tuning_series, protocol)
    order_scores = outputs.stage(
        "order_search",
        order_scores.select(*SERIES_ID_COLUMNS, *ORDER_COLUMNS, "rmse", "is_best"),
    )

    best_orders = order_scores.filter("is_best").selectExpr(
        "territory_id", "county_name AS tuned_on", *ORDER_COLUMNS
    )
    series = series.join(best_orders, "territory_id", "left").fillna(
        dict(zip(ORDER_COLUMNS, protocol.order))
    )
    model = Arima(*map(col, ORDER_COLUMNS), protocol.train_share)
    horizon = protocol.horizon
    results = model.backtest(model.forecast(model.dealt(series, horizon), horizon))
    fitted, failure_tables = _split_by_length(_materialize_results(results, protocol))
    outlook_tables = _build_outlook_tables(
        fitted, protocol, "tuned_on", *ORDER_COLUMNS, "mse", "rmse"
    )
    tables = _build_backtest_tables(fitted) | outlook_tables | failure_tables
    return outputs.write_all(**tables, rejected_sheets=rejected)["forecasts"]


def _build_model(protocol: ArimaProtocol) -> Arima:
    return Arima(*protocol.order, protocol.train_share)


def _materialize_results(results: DataFrame, protocol: ArimaProtocol) -> DataFrame:
    """Materialize results so the fits run once, replacing ``y`` with size and status columns."""
    n_train = _build_model(protocol).n_train()
    size_cols = {"n_values": length(), "n_train": n_train, "n_test": length() - n_train}
    # A small training fraction can leave the first fold with no data after differencing.
    is_long_enough = (
        col("actual").isNotNull() if "actual" in results.columns else Arima.can_fit()
    )
    status_cols = {"long_enough": is_long_enough, "reason": failure_reason(results)}
    return materialise(results.withColumns(size_cols | status_cols).drop("y"))


def _split_by_length(results: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the series long enough to fit, plus the ``too_short`` and ``failed_fits`` tables."""
    is_long_enough = col("long_enough")
    return results.filter(is_long_enough), {
        "too_short": results.filter(~is_long_enough).select(
            *SERIES_ID_COLUMNS, "n_values"
        ),
        "failed_fits": results.filter("reason IS NOT NULL").select(
            *SERIES_ID_COLUMNS, "reason"
        ),
    }


def _build_backtest_tables(fitted: DataFrame) -> dict[str, DataFrame]:
    return {
        "backtests": explode_test_weeks(fitted).select(
            *SERIES_ID_COLUMNS, "t", "actual", "predicted"
        ),
        "scores": fitted.select(*SERIES_ID_COLUMNS, "n_train", "n_test", "mse", "rmse"),
    }


def _build_outlook_tables(
    fitted: DataFrame, protocol: ArimaProtocol, *extra_cols: str
) -> dict[str, DataFrame]:
    forecasts = fitted.select(
        *SERIES_ID_COLUMNS, *extra_cols, *split_forecast_array(horizon=protocol.horizon)
    )
    sort_order = order_by_path("column_no", horizon=protocol.horizon)
    ranked, top_ranked = rank_sheet_forecasts(forecasts, sort_order, protocol)
    return {"forecasts": ranked, "top_three": top_ranked}
