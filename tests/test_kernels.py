"""Compare the numerical kernels with textbook reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.kernels import arma, optimize, regression
from panelcast.kernels.batches import SeriesBatch, to_list_array
from tests.plain import models

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def small_counts(min_size, max_size=30):
    """Return a strategy that generates tuples of small integers.

    Using few distinct values makes collinear lags, ties and exact fits common.
    """
    values = st.sampled_from([0, 0, 0, 0, 1, -1, 2, -3])
    return st.lists(values, min_size=min_size, max_size=max_size).map(tuple)


def windows(z, lags):
    return sliding_window_view(np.array([z], float), lags + 1, axis=1)


def fit_arma(x, p, q, has_mean=False):
    ones = np.ones(1, int)
    fits = arma.fit(
        np.array([x], float), ones * len(x), ones * p, ones * q, np.array([has_mean])
    )
    return arma.ArmaFits(*(field[0] for field in fits))


def simulate_arma(ar, ma, n, seed):
    shocks = np.convolve(np.random.default_rng(seed).normal(size=n + 100), [1, *ma])
    x = [0.0] * len(ar)
    for shock in shocks[: n + 100]:
        x.append(shock + sum(weight * x[-1 - i] for i, weight in enumerate(ar)))
    return np.array(x[-n:])


@deterministic_settings
@given(small_counts(5))
def test_least_squares_returns_minimum_norm_solution(z):
    sizes = np.arange(1, len(z) - 3)
    for size, weights in zip(
        sizes, regression.fit(windows(z, 4), 4, sizes, np.zeros(1))[0, :, 0]
    ):
        intercept, slopes = models.fit_least_squares(
            *models.make_lag_examples(z[: size + 4], 4)
        )
        assert weights == pytest.approx([intercept, *slopes], abs=1e-8)


@deterministic_settings
@given(small_counts(12))
def test_incremental_fit_matches_full_refit(z):
    fits = {t: models.fit("ols", z[:t], 4) for t in range(len(z) - 6, len(z))}
    expected = [
        intercept + slopes @ z[t - 4 : t] for t, (intercept, slopes) in fits.items()
    ]
    actual = regression.walk_forward(windows(z, 4), 6, np.zeros(1))[0]
    assert actual == pytest.approx(expected, abs=1e-8)


@deterministic_settings
@given(small_counts(9), st.sampled_from([0.001, 0.1, 25.0]), st.sampled_from([1, 1000]))
def test_lasso_satisfies_kkt_conditions(z, alpha, scale):
    z = tuple(scale * value for value in z)
    x, y = models.make_lag_examples(z, 8)
    weights = regression.fit(windows(z, 8), 8, np.array([len(y)]), np.array([alpha]))[
        0, 0, 0
    ]
    residuals = y - weights[0] - x @ weights[1:]
    neg_gradient = x.T @ residuals / len(y)
    active = np.abs(weights[1:]) > 1e-12
    assert residuals.mean() == pytest.approx(0, abs=1e-8)
    assert neg_gradient[active] == pytest.approx(
        alpha * np.sign(weights[1:][active]), abs=1e-5
    )
    assert (np.abs(neg_gradient) <= alpha + 1e-5).all()


def test_constant_feature_has_exactly_zero_coefficient():
    examples = np.array([[[0.1, t, 2.0 * t + 1] for t in range(7)]])
    for alpha in (0.0, 0.01):
        assert (
            regression.fit(examples, 2, np.array([7]), np.array([alpha]))[0, 0, 0, 1]
            == 0
        )


@deterministic_settings
@given(small_counts(7, 14))
def test_ar2_fit_matches_grid_search(y):
    fit = fit_arma(models.apply_differencing(y, 2), 2, 0)
    expected = [np.nan if value is None else value for value in models.arima_220(y)[:3]]
    assert [*fit.ar, fit.sigma2] == pytest.approx(expected, abs=1e-4, nan_ok=True)


@pytest.mark.parametrize(
    "x", [[3] * 9, [5, 2] * 50, range(100), [1, 0, -1, 0] * 5, [1, -2, 1] * 2]
)
def test_noiseless_trend_or_cycle_has_no_likelihood_maximum(x):
    assert np.isnan(fit_arma(list(x), 2, 0).expected)


@pytest.mark.parametrize("has_mean", [False, True])
@pytest.mark.parametrize(
    "p, q", [(0, 0), (1, 0), (9, 0), (0, 1), (0, 2), (1, 1), (2, 2), (9, 2)]
)
def test_arma_fit_maximizes_exact_likelihood(p, q, has_mean):
    x = 30 * simulate_arma([0.6], [-0.9], 70, seed=p + q) + 500 * has_mean
    fit = fit_arma(x, p, q, has_mean)
    log_likelihood, prediction = models.arma_log_likelihood(x, fit.mu, fit.ar, fit.ma)
    assert (fit.log_likelihood, fit.expected) == pytest.approx(
        (log_likelihood, prediction), abs=1e-4
    )
    assert (
        models.hill_climb_log_likelihood(x, fit.mu, fit.ar, fit.ma)
        < log_likelihood + 1e-3
    )
    assert all(abs(np.roots([1, *-fit.ar])) < 1) and all(
        abs(np.roots([1, *fit.ma])) <= 1
    )
    for shift in (-0.5, 0.5) if has_mean else ():
        assert (
            models.arma_log_likelihood(x, fit.mu + shift, fit.ar, fit.ma)[0]
            < log_likelihood
        )


@pytest.mark.parametrize("d", range(3))
@pytest.mark.parametrize(
    "y",
    [
        (26, 47, 13, 30, 58, 13, 41, 5, 59, 54, 33, 45),
        (3, 0, 8, 21, 17, 40, 38, 52, 71, 66, 90, 84),
    ],
)
def test_ar_fits_on_twelve_weeks_match_global_search(y, d):
    for p in range(10):
        folds = [models.apply_differencing(y[:end], d) for end in range(8, 13)]
        errors = [fit_arma(x[:-1], p, 0, d == 0).expected - x[-1] for x in folds]
        expected = models.autoregression_rmse(y, p, d) or np.nan
        assert models.scores(errors)[2] == pytest.approx(
            expected, rel=0.01, nan_ok=True
        ), p


@pytest.mark.parametrize("d", range(3))
def test_ar_fits_on_long_series_match_global_search(d):
    x = models.apply_differencing(
        np.rint(40 * simulate_arma([1.2, -0.3], [0.4], 70, seed=3)), d
    )
    for p in range(10):
        expected = models.autoregression_by_evolution(x, p, d == 0)
        assert fit_arma(x, p, 0, d == 0).expected == pytest.approx(expected, abs=0.05)


def test_solvers_report_non_convergence_at_iteration_limit():
    def quadratic_or_linear_objective(points, problem_ids):
        values = np.where(problem_ids == 0, points[:, 0] ** 2, points[:, 0])
        return values, np.where(problem_ids[:, None] == 0, 2 * points, 1.0)

    start = np.ones((2, 1))
    with np.errstate(all="ignore"):
        _, converged = optimize.minimise(
            quadratic_or_linear_objective, start, start > 0, 1e-9, lambda x: x
        )
    assert converged.tolist() == [True, False]

    # Negative curvature makes the only coefficient cycle in and out of the active set indefinitely.
    ones = np.ones((1, 1, 1))
    assert np.isnan(regression._solve_lasso(-ones, ones, ones / 2, ones)).all()


def test_arma_fit_recovers_known_coefficients():
    fit = fit_arma(
        simulate_arma([0.7, -0.3], [0.5], 3000, seed=1) + 10, 2, 1, has_mean=True
    )
    assert [*fit.ar, *fit.ma, fit.mu, fit.sigma2] == pytest.approx(
        [0.7, -0.3, 0.5, 10, 1], abs=0.08
    )


def test_batched_arma_fits_with_mixed_orders_and_lengths_match_individual_fits():
    x = np.array([simulate_arma([0.5], [0.3], 60, seed) for seed in range(4)])
    n, p, q = np.array([[60, 9, 41, 30], [3, 1, 0, 1], [1, 0, 2, 1]])
    batched = arma.fit(x, n, p, q, p == 1).expected
    individual = [
        fit_arma(x[i, : n[i]], p[i], q[i], p[i] == 1).expected for i in range(4)
    ]
    assert batched == pytest.approx(individual, abs=1e-4)


def test_batches_skip_invalid_series_and_preserve_row_order():
    lists = [
        [9.0],
        [1.0, 2.0],
        None,
        [],
        [np.nan],
        [3.0],
        [None],
        [1e200],
        [-np.inf],
        [4.0, 5.0],
    ]
    batch = SeriesBatch(pa.array(lists)[1:])
    doubled = to_list_array(
        len(batch), [(rows, 2 * batch.matrix(rows)) for rows in batch.blocks()]
    )
    assert doubled.to_pylist() == [
        [2, 4],
        None,
        None,
        None,
        [6],
        None,
        [2e200],
        None,
        [8, 10],
    ]
