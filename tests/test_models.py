"""Test the model classes against hand-computed results and check their shared properties."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from panelcast import Arima, Linear, weekly_series, with_differences

# The second differences of this series are all 1.
QUADRATIC = [10, 12, 15, 19, 24, 30, 37, 45]


def make_series_df(spark, d=1, **series):
    rows = [(name, [float(value) for value in y]) for name, y in series.items()]
    return with_differences(
        spark.createDataFrame(rows, "name string, y array<double>"), d
    )


def walk(seed, n_weeks=40):
    return np.random.default_rng(seed).integers(-20, 22, n_weeks).cumsum()


def test_baseline_backtest_predicts_expanding_mean_of_labels(spark):
    row = (
        Linear("mean", lags=2)
        .backtest(make_series_df(spark, a=QUADRATIC), test_weeks=2)
        .first()
    )
    assert (row.actual, row.predicted) == ([7, 8], [5, 5.5])
    assert (row.mae, row.mse, row.rmse) == pytest.approx((2.25, 5.125, 2.263846))


def test_collinear_lags_get_equal_coefficients(spark):
    row = Linear("ols", lags=2).fit(make_series_df(spark, a=QUADRATIC)).first()
    assert [row.intercept, *row.slopes] == pytest.approx([1.5, 0.5, 0.5])


def test_lasso_shrinks_single_lag_coefficient_by_penalty(spark):
    row = (
        Linear("lasso", alpha=0.1, lags=1)
        .fit(make_series_df(spark, a=QUADRATIC))
        .first()
    )
    assert [row.intercept, *row.slopes] == pytest.approx([1.154286, 1 - 12 * 0.1 / 35])


@pytest.mark.parametrize(
    "model, d, legacy, wanted",
    [
        (Linear("mean", lags=2), 0, False, [28, 28, 28, 28]),
        (Linear("mean", lags=2), 1, False, [51, 57, 63, 69]),
        (Linear("mean", lags=2), 1, True, [51, 57, 63, 69]),
        (Linear("ols", lags=2), 1, False, [54, 64, 75, 87]),
        (Linear("mean", lags=2), 2, False, [54, 64, 75, 87]),
        (Linear("lasso", lags=2), 2, False, [54, 64, 75, 87]),
        (Linear("mean", lags=2), 2, True, [81, 110, 138, 166]),
    ],
)
def test_forecasts_quadratic_series(spark, model, d, legacy, wanted):
    assert (
        model.forecast(make_series_df(spark, d, a=QUADRATIC), legacy=legacy)
        .first()
        .forecast
        == wanted
    )


def test_forecast_rounds_half_to_even_without_clipping_negatives(spark):
    forecast_df = Linear("mean", lags=1).forecast(
        make_series_df(spark, a=[9, 2, 2, 1]), horizon=7
    )
    assert forecast_df.first().forecast == [0, 0, 0, -1, -2, -2, -2]


@pytest.mark.parametrize(
    "d, wanted", [(1, [45] * 4), (2, [53, 61, 69, 77]), (3, [54, 64, 75, 87])]
)
def test_arima_without_coefficients_extrapolates_differences(spark, d, wanted):
    series_df = make_series_df(spark, a=[3, 1, 4, 1, *QUADRATIC])
    assert Arima(0, d, 0).forecast(series_df).first().forecast == wanted


def test_hyperparameters_can_vary_per_series(spark):
    series_df = make_series_df(spark, ols=walk(1), lasso=walk(1), mean=walk(1))
    backtest_df = Linear(col("name"), lit(2.0), lags=length("name")).backtest(series_df)
    for row in backtest_df.collect():
        expected = Linear(row.name, 2.0, lags=len(row.name)).backtest(series_df).first()
        assert row.predicted == pytest.approx(expected.predicted)


def test_weekly_series_aggregates_arbitrary_dated_rows(spark):
    days = [
        date(2020, 3, 1),
        date(2020, 3, 2),
        date(2020, 3, 8),
        date(2021, 3, 1),
        None,
    ]
    input_df = spark.createDataFrame(
        [("a", "b", day, 2) for day in days],
        "shop string, till string, day date, n int",
    )
    row = weekly_series(
        input_df, ["shop", "till"], "day", nullable=["top"], y="sum(n)", top="max(n)"
    ).first()
    assert (row.first_week, row.y) == (date(2020, 2, 24), [2, 4, *[0] * 51, 2])
    assert row.top == [2, 2, *[None] * 51, 2]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Linear("spline"),
        lambda: Linear("ols", lags=0),
        lambda: Linear("lasso", alpha=-1),
        lambda: Arima(p=-1),
        lambda: Arima().backtest(None, test_weeks=0),
        lambda: Linear("ols").forecast(None, horizon=0),
    ],
)
def test_invalid_parameters_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
