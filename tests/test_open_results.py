"""Check invariants of jobs whose results depend on randomness, local maxima or sketches."""

import math
from datetime import timedelta

import numpy as np
import pytest

from tests.plain import models
from tests.plain.expectations import assert_same_rows
from tests.plain.tables import InputTables, group_by_key, monday

pytestmark = pytest.mark.parametrize("data", ["awkward", "sample"])


def parametrize_job(job):
    return pytest.mark.parametrize("job", [job])


def group_by_series(result, order_by=None):
    rows = (
        sorted(result.named, key=lambda row: getattr(row, order_by))
        if order_by
        else result.named
    )
    return group_by_key(rows, lambda row: (row.territory_id, row.column_no))


@pytest.fixture
def tables(folders, data):
    return InputTables(folders[data])


@parametrize_job("backtest_forest")
def test_forest_backtest_scores_last_twelve_differences(run, tables, job, data):
    actual = group_by_series(run(job, data), "t")
    series = [s for s in tables.sheet_series("cases") if len(s.y) >= 21 + s.d]
    assert actual.keys() == {s.key for s in series}
    for s in series:
        rows, z = actual[s.key], models.apply_differencing(s.y, s.d)
        assert [(row.t, row.actual) for row in rows] == list(enumerate(z, start=s.d))[
            -12:
        ]
        mae, _, rmse = models.scores([row.predicted - row.actual for row in rows])
        for row in rows:
            labels = z[8 : row.t - s.d]
            assert min(labels) <= row.predicted <= max(labels)
            assert (row.d, row.mae, row.rmse) == pytest.approx((s.d, mae, rmse))


@parametrize_job("forecast_forest")
def test_forest_forecast_inverts_differencing(run, tables, job, data):
    actual = group_by_series(run(job, data), "step")
    series = [s for s in tables.sheet_series("cases") if len(s.y) >= 9 + s.d]
    assert actual.keys() == {s.key for s in series}
    for s in series:
        rows, labels = actual[s.key], models.apply_differencing(s.y, s.d)[8:]
        levels = models.invert_differencing(s.y, s.d, [row.predicted for row in rows])
        assert [row.step for row in rows] == [1, 2, 3, 4]
        assert all(min(labels) <= row.predicted <= max(labels) for row in rows)
        assert [row.level for row in rows] == pytest.approx(levels)
        assert [row.forecast for row in rows] == [
            models.whole(level) for level in levels
        ]


@parametrize_job("forecast_forest_legacy")
def test_legacy_forest_adds_levels_instead_of_differences(run, tables, job, data):
    actual, corrected = (
        group_by_series(run(name, data), "step") for name in (job, "forecast_forest")
    )
    series = [s for s in tables.sheet_series("cases") if s.d == 2 and len(s.y) >= 11]
    assert actual.keys() == {s.key for s in series}
    for s in series:
        assert [row.corrected for row in actual[s.key]] == [
            row.forecast for row in corrected[s.key]
        ]
        increments = np.diff(
            [2 * s.y[-1] - s.y[-2], *(row.legacy for row in actual[s.key])]
        )
        assert (
            min(s.y[8:]) - 1 <= increments.min() <= increments.max() <= max(s.y[8:]) + 1
        )


def get_forest_rows(run, data, forecast_column):
    """Yield each series' key, name, differencing order, and random forest scores and forecasts."""
    backtests = group_by_series(run("backtest_forest", data))
    for key, steps in group_by_series(run("forecast_forest", data), "step").items():
        scores = (
            (backtests[key][0].mae, backtests[key][0].rmse)
            if key in backtests
            else (None, None)
        )
        yield *key, steps[0].county_name, steps[0].d, *scores, *(
            getattr(s, forecast_column) for s in steps
        )


@parametrize_job("tuned_arima_forecast")
def test_territory_uses_arima_order_of_leftmost_tuned_county(run, tables, job, data):
    best_orders = sorted(
        run("arima_order_study", data).named, key=lambda row: -row.column_no
    )
    best_orders = {row.territory_id: row for row in best_orders}
    actual = group_by_series(run(job, data))
    series = [s for s in tables.sheet_series("cases_dated") if len(s.y) >= 12]
    assert actual.keys() == {s.key for s in series}
    for s in series:
        (row,), best_order = actual[s.key], best_orders.get(s.key[0])
        selected = row.tuned_on, row.p, row.d, row.q
        if best_order:
            assert selected == (
                best_order.county_name,
                best_order.p,
                best_order.d,
                best_order.q,
            )
            if row.column_no == best_order.column_no:
                assert row.rmse == pytest.approx(best_order.rmse, rel=1e-3)
        else:
            assert selected == (None, 2, 2, 0)
            assert row.forecast_4 == models.arima_forecast(s.y)[1][3]


@parametrize_job("fit_arima_configured")
def test_configured_arima_fits_are_local_maxima(run, tables, job, data):
    def is_eligible(county_id, setting):
        order = setting.arima_order or {}
        is_valid_order = all(
            order.get(name) in range(limit) for name, limit in zip("pdq", (10, 3, 3))
        )
        has_min_history = (
            county_id in tables.series and len(tables.series[county_id].y) >= 12
        )
        return setting.model == "arima" and is_valid_order and has_min_history

    rows = run(job, data).named
    assert sorted(row.county_id for row in rows) == sorted(
        county_id
        for county_id, setting in tables.settings.items()
        if is_eligible(county_id, setting)
    )
    for row in rows:
        y = tables.series[row.county_id].y
        x = models.apply_differencing(y, row.d)
        if row.next_level is None:
            assert models.is_exact_unit_root_fit(x)
            assert row.mu is row.ar is row.ma is row.log_likelihood is None
            continue
        assert (len(row.ar), len(row.ma)) == (row.p, row.q)
        assert row.mu == 0 or row.d == 0
        if row.log_likelihood is None:
            assert set(x) == {row.mu} and not any(row.ar + row.ma)
            prediction = row.mu
        else:
            log_likelihood, prediction = models.arma_log_likelihood(
                x, row.mu, row.ar, row.ma
            )
            assert row.log_likelihood == pytest.approx(log_likelihood, abs=1e-4)
            assert (
                models.hill_climb_log_likelihood(x, row.mu, row.ar, row.ma)
                < log_likelihood + 1e-3
            )
        level = (
            models.invert_differencing(y, row.d, [prediction])[0]
            if row.d
            else prediction
        )
        assert row.next_level == pytest.approx(level, abs=1e-4)


@parametrize_job("forecast_arima_configured")
def test_configured_arima_first_forecast_matches_fit(run, job, data):
    expected = [
        (row.county_id, row.p, row.d, row.q, row.next_level and round(row.next_level))
        for row in run("fit_arima_configured", data).named
    ]
    actual = [
        (row.county_id, row.p, row.d, row.q, row.forecast_1)
        for row in run(job, data).named
    ]
    assert_same_rows(actual, expected, 1)


def assert_quantiles(values, estimates):
    values = np.array(values)
    for q, estimate in estimates.items():
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).mean() <= q + 0.01 and (
            values <= estimate
        ).mean() >= q - 0.01


@parametrize_job("approx_error_quantiles")
def test_error_quantiles_are_within_one_percent_rank_error(run, tables, job, data):
    groups = group_by_key(tables.pairs, lambda pair: (pair.team, pair.step))
    for row in run(job, data).named:
        errors = [abs(pair.error) for pair in groups.pop((row.team, row.step))]
        assert row.n == len(errors)
        assert_quantiles(errors, {0.5: row.p50, 0.9: row.p90, 0.95: row.p95})
    assert not groups


@parametrize_job("approx_change_quantiles")
def test_change_quantiles_are_within_one_percent_rank_error(run, tables, job, data):
    points = [
        point
        for s in tables.series.values()
        for point in zip(s.weeks[1:], np.diff(s.y))
    ]
    points_by_week = group_by_key(points, lambda point: point[0])
    for row in run(job, data).named:
        changes = [change for _, change in points_by_week.pop(row.week_start)]
        assert (row.n, row.n_rising) == (
            len(changes),
            sum(change > 0 for change in changes),
        )
        assert_quantiles(changes, {0.05: row.p05, 0.5: row.p50, 0.95: row.p95})
    assert not points_by_week


@parametrize_job("approx_reporting_counties")
def test_approx_county_count_is_exact_at_low_cardinality(run, tables, job, data):
    expected = []
    for week, rows in group_by_key(
        tables.rows("weekly_counts"), lambda r: monday(r.week_date)
    ).items():
        non_null_rows = [row for row in rows if row.cases is not None]
        on_time_rows = [
            row
            for row in non_null_rows
            if row.received_at.date() < week + timedelta(10)
        ]
        expected.append(
            (
                week,
                len(rows),
                *(
                    len({r.county_id for r in subset})
                    for subset in (non_null_rows, on_time_rows)
                ),
            )
        )
    assert_same_rows(run(job, data).rows, expected, 1)
