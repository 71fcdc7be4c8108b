"""Reference implementations of the models, each operating on a single series."""

import itertools
import math
from fractions import Fraction
from functools import cache
from statistics import NormalDist

import numpy as np

from panelcast.kernels import regression


def apply_differencing(y, d):
    for _ in range(d):
        y = [curr - prev for prev, curr in itertools.pairwise(y)]
    return tuple(y)


def whole(value):
    return round(round(float(value), 6))


def scores(errors):
    """Return (MAE, MSE, RMSE), or three Nones if any error is None."""
    if None in errors:
        return None, None, None
    mse = sum(error**2 for error in errors) / len(errors)
    return sum(map(abs, errors)) / len(errors), mse, math.sqrt(mse)


def prediction_errors(predicted, actual):
    return [
        p if p is None else p - a for p, a in zip(predicted, actual[-len(predicted) :])
    ]


def make_lag_examples(z, lags):
    rows = np.array([z[i : i + lags + 1] for i in range(len(z) - lags)], float)
    return rows[:, :-1], rows[:, -1]


def fit_least_squares(x, y):
    n = len(y)
    slopes = np.linalg.lstsq(n * x - x.sum(axis=0), n * y - y.sum(), rcond=1e-13)[0]
    return y.mean() - x.mean(axis=0) @ slopes, slopes


def lasso_loss(x, y, alpha, slopes):
    residuals = y - y.mean() - (x - x.mean(axis=0)) @ slopes
    return residuals @ residuals / len(y) / 2 + alpha * np.abs(slopes).sum()


def lasso(x, y, alpha):
    """Fit the lasso by enumerating active sets and signs until the KKT conditions hold."""
    n, k = x.shape
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / n
    target = centred.T @ (y - y.mean()) / n
    rank = np.linalg.matrix_rank(n * x - x.sum(axis=0))

    def iter_kkt_solutions():
        for size in range(rank, -1, -1):
            signs = np.array(list(itertools.product((-1, 1), repeat=size))).T
            for active in map(list, itertools.combinations(range(k), size)):
                if (
                    size
                    and np.linalg.matrix_rank(centred[:, active], rtol=1e-11) < size
                ):
                    continue
                slopes = np.zeros((k, signs.shape[1]))
                active_gram = gram[np.ix_(active, active)]
                slopes[active] = np.linalg.solve(
                    active_gram, target[active, None] - alpha * signs
                )
                inactive_grad = np.delete(
                    np.abs(target[:, None] - gram @ slopes), active, axis=0
                )
                is_optimal = (slopes[active] * signs >= 0).all(0) & (
                    inactive_grad <= alpha * (1 + 1e-6)
                ).all(0)
                yield from slopes.T[is_optimal]

    slopes = next(iter_kkt_solutions())
    if rank < k:
        # With collinear features the minimiser may not be unique. Use the library's solution
        # after checking that it reaches the minimum loss.
        rows = np.column_stack([x, y])[None]
        library_slopes = regression.fit(rows, k, np.array([n]), np.array([alpha]))[
            0, 0, 0, 1:
        ]
        min_loss = lasso_loss(x, y, alpha, slopes)
        assert lasso_loss(x, y, alpha, library_slopes) <= min_loss * (1 + 1e-7) + 1e-12
        slopes = library_slopes
    return y.mean() - x.mean(axis=0) @ slopes, slopes


@cache
def fit(kind, z, lags=8, alpha=None):
    x, y = make_lag_examples(z, lags)
    if kind == "mean":
        return y.mean(), np.zeros(lags)
    return fit_least_squares(x, y) if kind == "ols" else lasso(x, y, alpha)


def walk_forward(kind, z, lags=8, alpha=0.01):
    fits = {t: fit(kind, z[:t], lags, alpha) for t in range(len(z) - 12, len(z))}
    return [
        intercept + slopes @ z[t - lags : t] for t, (intercept, slopes) in fits.items()
    ]


def backtest_scores(kind, y, d, lags=8, alpha=0.01):
    """Return the backtest (MAE, RMSE), or (None, None) if the series is too short."""
    z = apply_differencing(y, d)
    if len(z) - lags < 13:
        return None, None
    return scores(prediction_errors(walk_forward(kind, z, lags, alpha), z))[::2]


def invert_differencing(y, d, diffs):
    levels = list(y)
    for diff in diffs:
        levels.append(diff + (levels[-1] if d == 1 else 2 * levels[-1] - levels[-2]))
    return levels[len(y) :]


def forecast(kind, y, d, lags=8, alpha=None, legacy=False):
    z = apply_differencing(y, d)
    intercept, slopes = fit(
        kind, y if legacy else z, lags, alpha or (0.1 if d == 1 else 0.001)
    )
    window, diffs = z[-lags:], []
    for _ in range(4):
        diffs.append(intercept + slopes @ np.array(window, float))
        window = (*window[1:], whole(diffs[-1]))
    levels = (
        invert_differencing([2 * y[-1] - y[-2]], 1, diffs)
        if legacy
        else invert_differencing(y, d, diffs)
    )
    return [whole(level) for level in levels]


@cache
def dickey_fuller(x):
    n = len(x)
    if n < 4:
        return None, None, None, None
    diffs = [None, *apply_differencing(x, 1)]

    def regress(lag, start):
        rows = [
            [x[t - 1], 1, *(diffs[t - i] for i in range(1, lag + 1))]
            for t in range(start, n)
        ]
        design = np.array(rows, float)
        target = np.array(diffs[start:], float)
        coefs = np.linalg.lstsq(design, target)[0]
        return design, target, coefs, ((target - design @ coefs) ** 2).sum()

    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    if (
        np.linalg.matrix_rank(np.column_stack(regress(max_lag, max_lag + 1)[:2]))
        < max_lag + 3
    ):
        return None, None, None, None
    aic = [
        (n - max_lag - 1) * math.log(regress(k, max_lag + 1)[3]) + 2 * k
        for k in range(max_lag + 1)
    ]
    lag = aic.index(min(aic))
    design, target, coefs, rss = regress(lag, lag + 1)
    stat = coefs[0] / math.sqrt(
        rss / (len(target) - lag - 2) * (np.linalg.pinv(design)[0] ** 2).sum()
    )
    if stat <= -1.61:
        p_value = NormalDist().cdf(2.1659 + 1.4412 * stat + 0.038269 * stat**2)
    else:
        p_value = NormalDist().cdf(
            1.7339 + 0.93202 * stat - 0.12745 * stat**2 - 0.010368 * stat**3
        )
    return (
        stat,
        0.0 if stat < -18.83 else 1.0 if stat > 2.74 else p_value,
        lag,
        len(target),
    )


def is_exact_unit_root_fit(x):
    """Check whether an AR(2) with both roots on the unit circle fits exactly, so no MLE exists."""
    triples = [tuple(map(Fraction, x[t : t + 3])) for t in range(len(x) - 2)]
    ratio = next(((a + c) / b for a, b, c in triples if b), 0)
    has_conjugate_unit_roots = abs(ratio) <= 2 and all(
        a + c == ratio * b for a, b, c in triples
    )
    return has_conjugate_unit_roots or all(a == c for a, _, c in triples)


@cache
def arima_220(y):
    """Fit ARIMA(2,2,0) by coarse-to-fine grid search; return (ar_1, ar_2, sigma2, next level)."""
    x = np.array(apply_differencing(y, 2), float)
    if not x.any():
        return 0.0, 0.0, 0.0, 2.0 * y[-1] - y[-2]
    if is_exact_unit_root_fit(x):
        return None, None, None, None
    r_factor = np.linalg.qr(np.column_stack([x[2:], -x[1:-1], -x[:-2]]), mode="r")
    centre = np.zeros((2, 1))
    offsets = np.mgrid[-1:1:15j, -1:1:15j].reshape(2, -1)
    for width in 10 * 0.4 ** np.arange(20):
        grid = centre + width * offsets
        pacf_1, pacf_2 = np.tanh(grid)
        coefs = np.stack([np.ones_like(pacf_1), pacf_1 * (1 - pacf_2), pacf_2])
        initial_rss = (1 - pacf_2**2) * (
            (1 - pacf_1**2) * x[0] ** 2 + (x[1] - pacf_1 * x[0]) ** 2
        )
        rss = initial_rss + ((r_factor @ coefs) ** 2).sum(axis=0)
        best = np.argmin(
            len(x) * np.log(rss) - np.log((1 - pacf_1**2) * (1 - pacf_2**2) ** 2)
        )
        centre = grid[:, [best]]
    _, ar_1, ar_2 = coefs[:, best]
    return (
        ar_1,
        ar_2,
        rss[best] / len(x),
        2 * y[-1] - y[-2] + ar_1 * x[-1] + ar_2 * x[-2],
    )


def arima_walk_forward(y, n_test=None):
    test_start = len(y) - n_test if n_test else math.floor(0.66 * len(y))
    return [arima_220(y[:t])[3] for t in range(test_start, len(y))]


def arima_forecast(y):
    """Return the unrounded and rounded four-step forecasts, padded with None if a fit fails."""
    path = []
    while len(path) < 4 and (level := arima_220(y)[3]) is not None:
        path.append(level)
        y = (*y, round(level))
    padding = [None] * (4 - len(path))
    return path + padding, [round(level) for level in path] + padding


def arma_log_likelihood(x, mu, ar, ma):
    """Return the exact log-likelihood and one-step forecast, using the full covariance matrix."""
    n, state_dim = len(x), max(len(ar), len(ma) + 1)
    transition = np.eye(state_dim, k=1)
    shock = np.zeros(state_dim)
    transition[: len(ar), 0], shock[: len(ma) + 1] = ar, [1, *ma]
    state_cov = np.linalg.solve(
        np.eye(state_dim**2) - np.kron(transition, transition), np.kron(shock, shock)
    )
    column = state_cov[:state_dim]
    autocovariance = np.empty(n + 1)
    for lag in range(n + 1):
        autocovariance[lag], column = column[0], transition @ column
    covariance = autocovariance[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    centred = np.array(x) - mu
    weights = np.linalg.solve(covariance, centred)
    deviance = (
        n * np.log(2 * np.pi * (centred @ weights) / n)
        + n
        + np.linalg.slogdet(covariance)[1]
    )
    return -deviance / 2, mu + autocovariance[:0:-1] @ weights


def hill_climb_log_likelihood(x, mu, ar, ma):
    """Return the best log-likelihood found by random hill climbing from the given coefficients."""
    rng = np.random.default_rng(0)
    p = len(ar)
    params = np.array([*ar, *ma])
    best = arma_log_likelihood(x, mu, ar, ma)[0]
    for step_size in (1e-4, 1e-3, 1e-2) * 30:
        trial = params + step_size * rng.uniform(-1, 1, len(params))
        if all(abs(np.roots([1, *-trial[:p]])) < 1):
            log_likelihood = arma_log_likelihood(x, mu, trial[:p], trial[p:])[0]
            best, params = (
                (log_likelihood, trial) if log_likelihood > best else (best, params)
            )
    return best


@cache
def autoregression_by_evolution(x, p, has_mean):
    """Fit AR(p) by maximum likelihood with differential evolution and return the one-step forecast.

    The likelihood is parameterised by the partial autocorrelations and computed from one-step
    prediction errors with the Durbin-Levinson recursion. Returns None if it is higher on the
    stationarity boundary than in the interior.
    """
    columns = np.array([x, np.full(len(x), has_mean)], float)
    n = len(x)
    bound = 14

    def evaluate(population):
        ar = np.zeros((len(population), 0))
        errors, log_variances = [], []
        for t in range(n):
            errors.append(
                columns[:, t] - ar @ columns[:, t - ar.shape[1] : t][:, ::-1].T
            )
            log_variances.append(2 * np.log(np.cosh(population[:, t:])).sum(axis=1))
            if t < p:
                pacf = np.tanh(population[:, [t]])
                ar = np.hstack([ar - pacf * ar[:, ::-1], pacf])
        data, ones = np.transpose(errors) * np.exp(-np.transpose(log_variances) / 2)
        mu = (
            np.vecdot(data, ones) / np.vecdot(ones, ones)
            if has_mean
            else np.zeros(len(population))
        )
        rss = ((data - mu[:, None] * ones) ** 2).sum(axis=1)
        predicted = mu + np.vecdot(ar, columns[0, ::-1][:p] - mu[:, None])
        return n * np.log(rss) + sum(log_variances), predicted

    def minimise(fixed_params=()):
        rng = np.random.default_rng(0)
        pop_size = 20 * p + 1
        population = np.hstack(
            [
                rng.normal(0, 1.5, (pop_size, p - len(fixed_params))),
                np.tile(fixed_params, (pop_size, 1)),
            ]
        )
        losses = evaluate(population)[0]
        for _ in range(1500):
            a, b, c = population[rng.integers(pop_size, size=(3, pop_size))]
            mutants = np.clip(a + rng.uniform(0.3, 0.8) * (b - c), -bound, bound)
            trials = np.where(rng.random(population.shape) < 0.95, mutants, population)
            trial_losses = evaluate(trials)[0]
            improved = trial_losses < losses
            population[improved], losses[improved] = (
                trials[improved],
                trial_losses[improved],
            )
            if np.ptp(losses) < 1e-7:
                break
        best = population[[losses.argmin()]]
        return losses.min(), (
            evaluate(best)[1][0] if (np.abs(best) < bound - 2).all() else None
        )

    if p >= n or (p and autoregression_by_evolution(x, p - 1, has_mean) is None):
        return None
    boundary_params = [[-bound], [bound]] if n < 3 * p else []
    return min(map(minimise, [(), *boundary_params]), key=lambda result: result[0])[1]


def autoregression_rmse(y, p, d):
    errors = []
    for t in range(math.floor(0.66 * len(y)), len(y)):
        *x, actual = apply_differencing(y[: t + 1], d)
        if (predicted := autoregression_by_evolution(tuple(x), p, d == 0)) is None:
            return None
        errors.append(predicted - actual)
    return scores(errors)[2]


def grow_tree(x, y, rng):
    """Fit a fully grown regression tree and return its prediction function for one feature row."""
    splits = [
        (
            sum(y[mask].var() * mask.sum() for mask in (column <= low, column > low)),
            feature,
            (low + high) / 2,
        )
        for feature, column in enumerate(x.T if np.ptp(y) else [])
        for low, high in itertools.pairwise(np.unique(column))
    ]
    if not splits:
        return lambda row: y.mean()
    best_splits = [split for split in splits if split[0] <= min(splits)[0] + 1e-9]
    _, feature, threshold = best_splits[rng.integers(len(best_splits))]
    left_mask = x[:, feature] <= threshold
    get_subtree = cache(
        lambda is_left: grow_tree(x[left_mask == is_left], y[left_mask == is_left], rng)
    )
    return lambda row: get_subtree(row[feature] <= threshold)(row)


def tree_predictions(z, lags, windows, n_trees, rng):
    """Return predictions with one row per bootstrapped tree and one column per window."""
    x, y = make_lag_examples(z, lags)
    samples = rng.integers(len(y), size=(n_trees, len(y)))
    return np.array(
        [list(map(grow_tree(x[rows], y[rows], rng), windows)) for rows in samples]
    )
