"""Expected results of the jobs that fit, backtest and forecast the weekly feed."""

import math
from datetime import date, datetime

import numpy as np

from tests.plain import models
from tests.plain.expectations import register_expectation, forecasts
from tests.plain.models import (
    backtest_scores,
    apply_differencing,
    prediction_errors,
    forecast,
    scores,
)
from tests.plain.series_jobs import case_and_death_diffs, choose_diff_order
from tests.plain.tables import WEEK, finite, group_by_key

MODEL_KINDS = ("mean", "ols", "lasso")
STEP_SCHEMA = "county_id bigint, step int, week_start date"
COEFFICIENT_SCHEMA = "county_id bigint, term int, d int, n_train int, estimate double"
BACKTEST_SCHEMA = (
    "county_id bigint, week_start date, d int, actual bigint, predicted double, mae double,"
    " rmse double"
)


def filter_min_examples(series_by_county, min_examples):
    """Return the (county, series) pairs with at least ``min_examples`` examples at eight lags."""
    return [
        (county, s)
        for county, s in series_by_county.items()
        if len(s.y) - s.d - 8 >= min_examples
    ]


def filter_min_twelve_weeks(tables):
    return [(county, s) for county, s in tables.series.items() if len(s.y) >= 12]


def steps(county, series, *columns):
    for step, values in enumerate(zip(*columns), start=1):
        yield county, step, series.weeks[-1] + step * WEEK, *values


def winner(errors):
    """Return the key with the lowest error rounded to three decimals; ties go to the first key."""
    return min(errors, key=lambda key: round(errors[key], 3))


def terms(tables, kind):
    for county, s in filter_min_examples(tables.series, 1):
        z = apply_differencing(s.y, s.d)
        intercept, slopes = models.fit(kind, z, 8, 0.1 if s.d == 1 else 0.001)
        for term, estimate in enumerate([intercept, *slopes[::-1]]):
            yield county, term, s.d, len(z) - 8, estimate


@register_expectation(COEFFICIENT_SCHEMA, 2)
def fit_ols(tables):
    return terms(tables, "ols")


@register_expectation(COEFFICIENT_SCHEMA, 2, 1e-6)
def fit_lasso(tables):
    return terms(tables, "lasso")


@register_expectation(
    "county_id bigint, n_obs int, ar_1 double, ar_2 double, sigma2 double, next_level double",
    1,
    1e-4,
)
def fit_arima(tables):
    return [
        (county, len(s.y) - 2, *models.arima_220(s.y))
        for county, s in filter_min_twelve_weeks(tables)
    ]


def backtest(tables, kind):
    for county, s in filter_min_examples(tables.series, 13):
        z = apply_differencing(s.y, s.d)
        metrics = backtest_scores(kind, s.y, s.d)
        for week, actual, predicted in zip(
            s.weeks[-12:], z[-12:], models.walk_forward(kind, z)
        ):
            yield county, week, s.d, actual, predicted, *metrics


@register_expectation(BACKTEST_SCHEMA, 2)
def backtest_mean(tables):
    return backtest(tables, "mean")


@register_expectation(BACKTEST_SCHEMA, 2)
def backtest_ols(tables):
    return backtest(tables, "ols")


@register_expectation(BACKTEST_SCHEMA, 2, 1e-6)
def backtest_lasso(tables):
    return backtest(tables, "lasso")


@register_expectation(
    "county_id bigint, week_start date, actual bigint, predicted double, mse double, rmse double",
    2,
    1e-4,
)
def backtest_arima(tables):
    for county, s in filter_min_twelve_weeks(tables):
        predicted = models.arima_walk_forward(s.y)
        _, mse, rmse = scores(prediction_errors(predicted, s.y))
        for t in range(-len(predicted), 0):
            yield county, s.weeks[t], s.y[t], predicted[t], mse, rmse


@register_expectation(
    "county_id bigint, step int, n_tests int, mae double, rmse double, bias double", 2
)
def backtest_horizons(tables):
    for county, s in filter_min_examples(tables.series, 13):
        paths = {
            holdout: forecast("ols", s.y[:-holdout], s.d) for holdout in range(1, 13)
        }
        for i in range(4):
            errors = [
                path[i] - s.y[i - holdout]
                for holdout, path in paths.items()
                if i < holdout
            ]
            yield county, i + 1, len(errors), *scores(errors)[::2], sum(errors) / len(
                errors
            )


@register_expectation(f"{STEP_SCHEMA}, forecast bigint, low bigint, high bigint", 2)
def forecast_ranges(tables):
    for county, s in filter_min_examples(tables.series, 13):
        backtests = {
            holdout: forecast("ols", s.y[:-holdout], s.d) for holdout in range(1, 13)
        }
        margin = [
            max(
                abs(backtests[holdout][i] - s.y[i - holdout])
                for holdout in backtests
                if i < holdout
            )
            for i in range(4)
        ]
        path = np.array(forecast("ols", s.y, s.d))
        yield from steps(county, s, path, path - margin, path + margin)


def rmse_by_lags(series):
    errors = {
        lags: backtest_scores("ols", series.y, series.d, lags)[1]
        for lags in range(2, 12)
    }
    return {lags: rmse for lags, rmse in errors.items() if rmse is not None}


def rmse_by_model(series):
    return {kind: backtest_scores(kind, series.y, series.d)[1] for kind in MODEL_KINDS}


@register_expectation(
    "county_id bigint, lags int, rmse double, improved boolean, is_best boolean", 2
)
def search_lags_ols(tables):
    for county, s in tables.series.items():
        errors = rmse_by_lags(s)
        for lags, rmse in errors.items():
            improved = all(
                round(rmse, 3) < round(errors[fewer_lags], 3)
                for fewer_lags in range(2, lags)
            )
            yield county, lags, rmse, improved, lags == winner(errors)


@register_expectation(
    "county_id bigint, candidate int, alpha double, rmse double, is_best boolean",
    2,
    1e-6,
)
def search_lasso_alpha(tables):
    for county, s in filter_min_examples(tables.series, 13):
        errors = {
            a: backtest_scores("lasso", s.y, s.d, 8, a)[1] for a in (0.001, 0.01, 0.1)
        }
        for candidate, (alpha, rmse) in enumerate(errors.items(), start=1):
            yield county, candidate, alpha, rmse, alpha == winner(errors)


@register_expectation(
    "county_id bigint, model string, mae double, rmse double, place int, beats_baseline boolean",
    2,
    1e-5,
)
def compare_models(tables):
    for county, s in filter_min_examples(tables.series, 13):
        results = {kind: backtest_scores(kind, s.y, s.d) for kind in MODEL_KINDS}
        results["arima"] = scores(
            prediction_errors(models.arima_walk_forward(s.y, 12), s.y)
        )[::2]
        valid_rmse = {
            kind: round(rmse, 3)
            for kind, (_, rmse) in results.items()
            if rmse is not None
        }
        for kind, metrics in results.items():
            rank = (
                1 + sorted(valid_rmse.values()).index(valid_rmse[kind])
                if kind in valid_rmse
                else None
            )
            yield county, kind, *metrics, rank, valid_rmse.get(
                kind, math.inf
            ) < valid_rmse["mean"]


@register_expectation(
    "territory_id bigint, model string, n_counties bigint, n_wins bigint, n_beats_baseline bigint,"
    " pooled_rmse double",
    2,
    1e-6,
)
def model_leaderboard(tables):
    eligible_ids = [
        county
        for county, _ in filter_min_examples(tables.series, 13)
        if county in tables.counties
    ]
    for territory, county_ids in group_by_key(
        eligible_ids, lambda i: tables.counties[i].territory_id
    ).items():
        county_rmses = [rmse_by_model(tables.series[i]) for i in county_ids]
        for kind in MODEL_KINDS:
            n_wins = sum(winner(rmse) == kind for rmse in county_rmses)
            n_beats_baseline = sum(
                round(rmse[kind], 3) < round(rmse["mean"], 3) for rmse in county_rmses
            )
            yield territory, kind, len(county_ids), n_wins, n_beats_baseline, scores(
                [rmse[kind] for rmse in county_rmses]
            )[2]


@register_expectation(f"{STEP_SCHEMA}, d int, drift double, forecast bigint", 2)
def forecast_mean(tables):
    for county, s in filter_min_examples(tables.series, 1):
        drift = np.mean(apply_differencing(s.y, s.d)[8:])
        yield from steps(county, s, [s.d] * 4, [drift] * 4, forecast("mean", s.y, s.d))


@register_expectation(f"{STEP_SCHEMA}, d int, forecast bigint", 2)
def forecast_ols(tables):
    for county, s in filter_min_examples(tables.series, 1):
        yield from steps(county, s, [s.d] * 4, forecast("ols", s.y, s.d))


@register_expectation(f"{STEP_SCHEMA}, d int, forecast bigint", 2)
def forecast_lasso(tables):
    for county, s in filter_min_examples(tables.series, 1):
        yield from steps(county, s, [s.d] * 4, forecast("lasso", s.y, s.d))


@register_expectation(f"{STEP_SCHEMA}, predicted double, forecast bigint", 2, 1e-4)
def forecast_arima(tables):
    for county, s in filter_min_twelve_weeks(tables):
        yield from steps(county, s, *models.arima_forecast(s.y))


@register_expectation(
    "county_id bigint, model string, step int, legacy bigint, corrected bigint", 3
)
def forecast_order2_legacy(tables):
    for county, s in filter_min_examples(tables.series, 1):
        for kind in MODEL_KINDS if s.d == 2 else ():
            forecast_pairs = zip(
                forecast(kind, s.y, 2, legacy=True), forecast(kind, s.y, 2)
            )
            yield from (
                (county, kind, step, *pair)
                for step, pair in enumerate(forecast_pairs, start=1)
            )


@register_expectation(f"{STEP_SCHEMA}, forecast bigint", 2)
def forecast_deaths(tables):
    for county, s in tables.series.items():
        if len(s.y) >= 10:
            yield from steps(county, s, forecast("ols", s.deaths, 1))


@register_expectation(f"{STEP_SCHEMA}, predicted double, level double", 2)
def forecast_deaths_from_cases(tables):
    for county, s in tables.series.items():
        n = len(s.y)
        rows = np.array(
            [case_and_death_diffs(s, range(t - 8, t + 4)) for t in range(9, n - 3)],
            float,
        )
        if len(rows):
            fits = [
                models.fit_least_squares(rows[:, :16], rows[:, 17 + 2 * i])
                for i in range(4)
            ]
            diffs = [
                intercept + slopes @ case_and_death_diffs(s, range(n - 8, n))
                for intercept, slopes in fits
            ]
            yield from steps(
                county, s, diffs, models.invert_differencing(s.deaths, 1, diffs)
            )


@register_expectation(f"{STEP_SCHEMA}, forecast bigint, actual bigint", 2)
def as_of_forecast(tables):
    as_of_reports = [
        report
        for report in tables.rows("weekly_counts")
        if report.received_at < datetime(2022, 1, 27)
        and report.week_date < date(2022, 1, 24)
    ]
    for county, s in filter_min_examples(tables.series_of(as_of_reports), 1):
        actual = [tables.count_after(county, s.weeks[-1], step) for step in range(1, 5)]
        yield from steps(county, s, forecast("ols", s.y, s.d), actual)


@register_expectation(f"{STEP_SCHEMA}, d int, forecast bigint", 2)
def auto_order_forecast(tables):
    for county, _, _, d, _, _ in choose_diff_order(tables):
        s = tables.series[county]
        if len(s.y) >= 9 + d:
            yield from steps(county, s, [d] * 4, forecast("ols", s.y, d))


@register_expectation(
    f"county_id bigint, d int, lags int, tuned boolean, {forecasts()}", 1
)
def tuned_lags_forecast(tables):
    for county, s in tables.series.items():
        errors = rmse_by_lags(s)
        lags = winner(errors) if errors else 8
        if len(s.y) >= 1 + lags + s.d:
            yield county, s.d, lags, bool(errors), *forecast("ols", s.y, s.d, lags)


@register_expectation(
    f"county_id bigint, model string, rmse double, {forecasts()}", 1, 1e-6
)
def champion_forecast(tables):
    for county, s in filter_min_examples(tables.series, 1):
        errors = rmse_by_model(s)
        kind = "mean" if errors["mean"] is None else winner(errors)
        yield county, kind, errors[kind], *forecast(kind, s.y, s.d)


@register_expectation(
    f"county_id bigint, model string, lags int, status string, {forecasts()}", 1
)
def configured_forecast(tables):
    for county, s in tables.series.items():
        settings = vars(tables.settings[county]) if county in tables.settings else {}
        overrides = {
            name: value for name, value in settings.items() if value is not None
        }
        kind = overrides.get("model", "ols")
        lags = overrides.get("lags", 8)
        alpha = overrides.get("alpha")
        invalid_alpha = (
            kind == "lasso" and alpha is not None and not (finite(alpha) and alpha > 0)
        )
        if kind == "arima":
            continue
        if kind not in MODEL_KINDS or lags < 1 or invalid_alpha:
            yield county, kind, lags, "bad_setting", *[None] * 4
        elif len(s.y) < 1 + lags + s.d:
            yield county, kind, lags, "too_short", *[None] * 4
        else:
            yield county, kind, lags, "ok", *forecast(kind, s.y, s.d, lags, alpha)


@register_expectation(
    "county_id bigint, week_start date, trained_to date, actual bigint, predicted double",
    2,
)
def saved_model_predictions(tables):
    for county, s in filter_min_examples(tables.series, 13):
        z = apply_differencing(s.y, s.d)
        intercept, slopes = models.fit("ols", z[:-12])
        for t in range(-12, 0):
            yield county, s.weeks[t], s.weeks[-13], z[t], intercept + slopes @ z[
                t - 8 : t
            ]


@register_expectation(
    f"county_id bigint, last_week date, refitted boolean, {forecasts()}", 1
)
def incremental_refit(tables):
    initial_reports = [
        row
        for row in tables.rows("weekly_counts")
        if row.received_at < datetime(2022, 3, 7)
    ]
    initial_series = {
        county: (s.weeks, s.y)
        for county, s in tables.series_of(initial_reports).items()
    }
    for county, s in filter_min_examples(tables.series, 1):
        yield county, s.weeks[-1], initial_series.get(county) != (
            s.weeks,
            s.y,
        ), *forecast("ols", s.y, s.d)


@register_expectation(
    f"county_id bigint, last_week date, n_weeks int, {forecasts()}", 1
)
def stream_forecast_refresh(tables):
    for county, s in filter_min_examples(tables.series, 1):
        yield county, s.weeks[-1], len(s.y), *forecast("ols", s.y, s.d)


@register_expectation(
    "county_id bigint, model string, summary string, rmse double, title string", 2, 1e-6
)
def publish_forecasts(tables):
    for county, s in filter_min_examples(tables.series, 1):
        for kind, rmse in rmse_by_model(s).items() if county in tables.counties else ():
            name = tables.counties[county].county_name
            title = (
                None if rmse is None else f"County {name}_diff_{s.d} (RMSE: {rmse:.3f})"
            )
            yield county, kind, f"{name} county : {forecast(kind, s.y, s.d)}", rmse, title


@register_expectation(
    "county_id bigint, model string, mae double, rmse double, run_no int", 2, 1e-6
)
def resume_backtests(tables):
    for county, s in filter_min_examples(tables.series, 13):
        for kind in MODEL_KINDS:
            yield county, kind, *backtest_scores(kind, s.y, s.d), (
                1 if kind == "mean" else 2
            )
