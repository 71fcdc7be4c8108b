"""Batched exact Gaussian maximum likelihood estimation of ARMA(p, q) models.

An ARMA series is a moving average of a pure autoregression ``w``. Inverting the MA filter recovers
``w`` up to ``q`` presample values, which are integrated out (Ljung and Box 1979); the mean and the
variance are concentrated out. The AR part is parameterised by its reflection coefficients, which
enforces stationarity (Jones 1980). The MA part is unconstrained, since its optimal roots often lie
on the unit circle: a root and its reflection in that circle have the same likelihood, so every
candidate is evaluated in its invertible form.

Within this module, the first array axis is time and the last axis indexes the fits.
"""

from bisect import bisect_left
from collections import deque
from typing import NamedTuple

import numpy as np

from panelcast.kernels.batches import compute_scale_factors
from panelcast.kernels.cycles import fits_unit_root_recurrence
from panelcast.kernels.optimize import minimise

# The likelihood is treated as unbounded if the innovation variance can fall below this fraction
# of the series variance.
DEGENERATE_VARIANCE = 1e-11
# Convergence tolerances for the deviance. ARMA likelihoods have flat ridges and need the looser one.
AR_TOLERANCE, ARMA_TOLERANCE = 1e-9, 1e-6
MIRROR_DIFF_STEP = 1e-7
# With at most this many observations per coefficient, an AR likelihood often has several local
# maxima, so the optimiser also uses random restarts.
SCARCE_VALUES, RANDOM_STARTS = 3, 24


class ArmaFits(NamedTuple):
    """Estimates with one row per fit, all NaN if no maximum exists or the optimiser found none."""

    expected: np.ndarray
    mu: np.ndarray
    sigma2: np.ndarray
    log_likelihood: np.ndarray
    ar: np.ndarray
    ma: np.ndarray


def fit(
    x: np.ndarray, n: np.ndarray, p: np.ndarray, q: np.ndarray, has_mean: np.ndarray
):
    """Fit the first ``n[i]`` values of each row of ``x`` and forecast one step ahead.

    If all-zero coefficients fit a series exactly, they are returned with a NaN log-likelihood.
    """
    with np.errstate(all="ignore"):
        in_sample = np.arange(n.max())[:, None] < n
        x = np.where(in_sample.T, x[:, : n.max()], 0.0)
        prescale = compute_scale_factors(x)[:, 0]
        centre = x[:, 0] / prescale * has_mean
        x = np.ascontiguousarray(x.T / prescale - centre) * in_sample
        offset = x.sum(axis=0) / n * has_mean
        x -= offset * in_sample
        scale = np.sqrt(np.einsum("tb,tb->b", x, x) / n)
        exact_fit = scale == 0
        x /= np.where(exact_fit, 1.0, scale)

        free_mask = np.hstack(
            [np.arange(p.max()) < p[:, None], np.arange(q.max()) < q[:, None]]
        )
        bounded = ~exact_fit & np.isfinite(scale)
        bounded &= ~fits_unit_root_recurrence(x.T, n, p * bounded, has_mean)
        free_mask &= bounded[:, None]
        start = np.hstack(
            [np.arctanh(_burg(x, in_sample, p.max())).T, np.zeros((len(n), q.max()))]
        )
        if q.any():
            objective = _ArmaObjective(x, n, p.max(), q.max(), has_mean)
            tolerance = ARMA_TOLERANCE
        else:
            objective = _ArObjective.of_series(x, n, p.max(), has_mean)
            tolerance = AR_TOLERANCE
            short_ids = np.flatnonzero(bounded & (p > 2) & (n <= SCARCE_VALUES * p))
            if len(short_ids):
                start[short_ids] = objective.best_of_many(
                    start[short_ids], free_mask[short_ids], short_ids
                )
        best_params, converged = minimise(
            objective.deviance,
            start * free_mask,
            free_mask,
            tolerance,
            objective.canonical,
        )

        deviance, variance, mean, forecast, ar, ma = objective.estimates(best_params)
        nan_mask = np.where(
            exact_fit | (np.isfinite(deviance) & bounded & converged), 0.0, np.nan
        )
        log_likelihood = -(deviance + n * (np.log(2 * np.pi) + 1)) / 2 - n * np.log(
            scale * prescale
        )
        return ArmaFits(
            expected=nan_mask + (centre + offset + scale * forecast) * prescale,
            mu=nan_mask + (centre + offset + scale * mean * has_mean) * prescale,
            sigma2=nan_mask + (scale * prescale) ** 2 * variance,
            log_likelihood=np.where(exact_fit, np.nan, nan_mask + log_likelihood),
            ar=(nan_mask - ar[1:]).T,
            ma=(nan_mask + ma[1:]).T,
        )


def predict_prefixes(
    x: np.ndarray, n: np.ndarray, p: int, has_mean: bool
) -> np.ndarray:
    """Return one-step AR forecasts, as in ``fit``, for prefixes of ``x`` of increasing length ``n``.

    Lag products are cumulative sums, so the single series ``x`` is scanned once for all fits.
    """
    with np.errstate(all="ignore"):
        prescale = compute_scale_factors(x[None])[0, 0]
        centre = x[0] / prescale * has_mean
        offset = (x[: n[0]] / prescale - centre).mean() * has_mean
        x = x / prescale - centre - offset
        columns = np.column_stack([np.ones(len(x)), x] if has_mean else [x])
        lag_products = np.einsum("tc,tdk->cdkt", columns, _lagged(columns, p)).cumsum(
            axis=-1
        )[..., n - 1]
        scale = np.sqrt(lag_products[-1, -1, 0] / n)
        factors = np.ones((columns.shape[1], len(n)))
        factors[-1] /= np.where(scale == 0, 1.0, scale)
        edges = (
            columns[:p, :, None],
            columns[np.maximum(n - 1 - np.arange(p)[:, None], 0)].mT,
        )
        lag_products = np.einsum("cdkb,cb,db->cdkb", lag_products, factors, factors)
        edges = [edge * factors for edge in edges]
        objective = _ArObjective(n, lag_products, *edges)

        def has_maximum(fit_id: int) -> bool:
            prefix_args = (
                x[None, : n[fit_id]] / scale[fit_id],
                n[[fit_id]],
                np.array([p]),
                np.array([has_mean]),
            )
            return 0 < scale[fit_id] and not fits_unit_root_recurrence(*prefix_args)[0]

        # A recurrence that fits a series exactly also fits its prefixes, so the fits without a
        # maximum come first and the boundary can be found by binary search.
        first_bounded = (
            0 if has_maximum(0) else bisect_left(range(len(n)), True, key=has_maximum)
        )
        bounded = np.arange(len(n)) >= first_bounded
        free_mask = np.repeat(bounded[:, None], p, axis=1)
        # Initialise each fit separately: a shared starting point can lead to poor local maxima.
        start = np.arctanh(_burg_from_lag_products(lag_products, *edges)).T * free_mask
        best_params, converged = minimise(
            objective.deviance, start, free_mask, AR_TOLERANCE, objective.canonical
        )
        deviance, _, _, forecast, *_ = objective.estimates(best_params)
        is_valid = (scale == 0) | (np.isfinite(deviance) & bounded & converged)
        return np.where(
            is_valid, (centre + offset + scale * forecast) * prescale, np.nan
        )


class _ArObjective:
    """The deviance (minus twice the log-likelihood, up to a constant) of standardised AR series.

    The sum of squares is a quadratic form in the coefficients (Box and Jenkins 1970), so the
    series is scanned once and the cost of each optimiser step is independent of its length.
    """

    def __init__(self, n, lag_products, earliest, latest):
        """Initialise from the lag products and edge values of the intercept, if any, and the data."""
        self.n = n
        self.latest = latest[:, -1]
        p = len(latest)
        # Sum over all overlaps of the zero-padded series, then subtract the terms beyond each edge.
        lags = np.abs(np.arange(p + 1) - np.arange(p + 1)[:, None])
        self.products = (lag_products + lag_products.swapaxes(0, 1))[:, :, lags] / 2
        for edge_terms in (_presample_terms(edge, p) for edge in (earliest, latest)):
            self.products -= np.einsum("scbi,sdbj->cdijb", edge_terms, edge_terms)

    @classmethod
    def of_series(cls, x, n, p: int, has_mean):
        intercept = has_mean * (np.arange(len(x))[:, None] < n)
        columns = np.stack([intercept, x], axis=1) if has_mean.any() else x[:, None]
        lag_products = np.einsum("tcb,tdbk->cdkb", columns, _lagged(columns, p))
        latest = np.stack(
            [_get_latest_values(column, n, p) for column in columns.swapaxes(0, 1)],
            axis=1,
        )
        return cls(n, lag_products, columns, latest)

    def deviance(
        self, params: np.ndarray, fit_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the deviance and its gradient. The deviance is -inf if the variance is degenerate."""
        n = self.n[fit_ids]
        sum_squares, half_grad, _, stages = self._evaluate(params, fit_ids)
        return (
            _deviance(sum_squares, n, params),
            _ar_gradient(2 * n / sum_squares * half_grad, stages).T,
        )

    def estimates(self, params: np.ndarray):
        """Return the deviance, innovation variance, mean, forecast, and AR and MA polynomials."""
        sum_squares, _, mean, stages = self._evaluate(params, np.arange(len(params)))
        ar = stages[-1]
        forecast = mean - (ar[1:] * (self.latest - mean)).sum(axis=0)
        return (
            _deviance(sum_squares, self.n, params),
            sum_squares / self.n,
            mean,
            forecast,
            ar,
            ar[:1],
        )

    def canonical(self, params: np.ndarray) -> np.ndarray:
        return params

    def best_of_many(
        self, start: np.ndarray, free_mask: np.ndarray, fit_ids: np.ndarray
    ) -> np.ndarray:
        """Optimise from ``start`` and from random restarts, and return the best parameters per fit."""
        draws = np.random.default_rng(0).normal(
            0, 1.5, (start.shape[1], RANDOM_STARTS, 1)
        )
        starts = (
            np.concatenate([start[None], np.moveaxis(draws, 0, -1) * free_mask])
            * free_mask
        )
        tiled_fit_ids = np.tile(fit_ids, len(starts))
        tiled_mask = np.tile(free_mask, (len(starts), 1))

        def deviance(params: np.ndarray, problem_ids: np.ndarray):
            return self.deviance(params, tiled_fit_ids[problem_ids])

        solutions, _ = minimise(
            deviance, np.vstack(starts), tiled_mask, AR_TOLERANCE, self.canonical
        )
        values = self.deviance(solutions, tiled_fit_ids)[0].reshape(len(starts), -1)
        best_idx = np.where(np.isfinite(values), values, np.inf).argmin(axis=0)
        return solutions.reshape(starts.shape)[best_idx, np.arange(len(fit_ids))]

    def _evaluate(self, params: np.ndarray, fit_ids: np.ndarray):
        stages = _levinson(np.tanh(params.T))
        linear_forms = np.einsum(
            "cdijb,jb->cdib", self.products.take(fit_ids, axis=-1), stages[-1]
        )
        quad_forms = np.einsum("cdib,ib->cdb", linear_forms, stages[-1])
        weights = np.ones(quad_forms.shape[1:])
        weights[:-1] = -quad_forms[0, -1] / np.where(
            quad_forms[0, 0] == 0, 1.0, quad_forms[0, 0]
        )
        half_grad = np.einsum("cdib,cb,db->ib", linear_forms, weights, weights)
        return (
            (half_grad * stages[-1]).sum(axis=0),
            half_grad,
            -weights[:-1].sum(axis=0),
            stages,
        )


class _FilteredColumns(NamedTuple):
    """The regression columns of ``_ArmaObjective``, filtered at given parameters and orthogonalised."""

    ar_stages: np.ndarray
    ma: np.ndarray
    padded: np.ndarray
    # The first rows of each column, before and after the inverse MA filter.
    head: np.ndarray
    w_head: np.ndarray
    # Each column's squared norm under the AR model is norms = |errors|^2 - |edge|^2.
    errors: np.ndarray
    edge: np.ndarray
    norms: np.ndarray


class _ArmaObjective:
    """The deviance of standardised ARMA series.

    It is computed by regressing the data (the last column) on one impulse per presample value and
    on an intercept column. These regressors are constant after the first few rows, stored in ``head``.
    """

    def __init__(self, x, n, p: int, q: int, has_mean):
        self.n, self.p, self.q = n, p, q
        # Zero-pad for the lags once, rather than at every optimiser step.
        self.padded = np.pad(x, ((p + q, 0), (0, 0)))
        self.x = self.padded[p:]
        self.head = np.zeros(
            (min(p + q + 1, len(self.x)), q + has_mean.any() + 1, len(n))
        )
        self.head[np.arange(q), np.arange(q)] = 1.0
        self.head[q:, q] = has_mean
        self.head[:, -1] = self.x[: len(self.head)]

    def deviance(
        self, params: np.ndarray, fit_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the deviance and its gradient. The deviance is -inf if the variance is degenerate."""
        p, q = self.p, self.q
        value, filtered = self._evaluate(params, fit_ids)
        ar_stages, ma, _, head, w_head, errors, edge, norms = filtered
        weight = 2 / norms
        weight[q:-1] = 0.0
        weight[-1] *= self.n[fit_ids]

        # Running the inverse MA filter backwards in time gives the adjoint for both gradients.
        adjoint = _inverse_ma_filter(errors[::-1].copy(), ma)[::-1]
        grad_ar = np.einsum("tcb,tcbi->icb", adjoint[: len(head)], _lagged(head, p))
        lagged_data = _sliding_windows(self._data(filtered), p)[..., ::-1]
        grad_ar[:, -1] = np.einsum("tb,tbi->ib", adjoint[:, -1], lagged_data)
        grad_ar -= np.einsum("scb,scbi->icb", edge, _presample_terms(w_head, p))

        grad_ma = np.empty((q, *norms.shape))
        shifted = _lagged(_inverse_ma_filter(w_head, ma), q)
        for k in range(1, q + 1):
            shifted_edge = np.einsum(
                "scbi,ib->scb", _presample_terms(shifted[..., k], p), ar_stages[-1]
            )
            grad_ma[k - 1] = np.einsum("scb,scb->cb", edge, shifted_edge)
            grad_ma[k - 1] -= np.einsum("tcb,tcb->cb", adjoint[k:], errors[:-k])

        grad_ar = _ar_gradient((grad_ar * weight).sum(axis=1), ar_stages)
        grad_ma = _backprop_invertible(
            (grad_ma * weight).sum(axis=1), params.T[p:], ma[1:]
        )
        return value, np.vstack([grad_ar, grad_ma]).T

    def estimates(self, params: np.ndarray):
        """Return the deviance, innovation variance, mean, forecast, and AR and MA polynomials."""
        n, p, q = self.n, self.p, self.q
        fit_ids = np.arange(len(params))
        value, filtered = self._evaluate(params, fit_ids)
        ar, ma = filtered.ar_stages[-1], filtered.ma
        mean = self.x[q] - filtered.head[q, -1]
        latest = _get_latest_values(
            _inverse_ma_filter(self._data(filtered)[p:], ma), n + q, max(p, q)
        )
        centred_forecast = (ma[1:] * latest[:q]).sum(axis=0) - (
            ar[1:] * latest[:p]
        ).sum(axis=0)
        return value, filtered.norms[-1] / n, mean, mean + centred_forecast, ar, ma

    def canonical(self, params: np.ndarray) -> np.ndarray:
        """Return parameters with the same likelihood and an invertible MA part."""
        return np.hstack([params[:, : self.p], _make_invertible(params.T[self.p :]).T])

    def _data(self, filtered: _FilteredColumns) -> np.ndarray:
        """Subtract the fitted mean from ``padded`` and fill in the fitted presample values, in place."""
        x, head = filtered.padded[self.p :], filtered.head
        x -= x[self.q] - head[self.q, -1]
        x[: self.q] = head[: self.q, -1]
        return filtered.padded

    def _evaluate(
        self, params: np.ndarray, fit_ids: np.ndarray
    ) -> tuple[np.ndarray, _FilteredColumns]:
        p, q, n = self.p, self.q, self.n[fit_ids]
        ar_stages = _levinson(np.tanh(params.T[:p]))
        ar = ar_stages[-1]
        ma = np.ascontiguousarray(
            [np.ones(len(fit_ids)), *_make_invertible(params.T[p:])]
        )
        head = self.head.take(fit_ids, axis=2)
        padded = self.padded.take(fit_ids, axis=1)

        errors = np.empty((len(self.x), *head.shape[1:]))
        errors[: len(head)] = np.einsum("tcbi,ib->tcb", _lagged(head, p), ar)
        errors[len(head) :, :-1] = errors[len(head) - 1, :-1]
        errors[:, -1] = np.einsum(
            "tbi,ib->tb", _sliding_windows(padded, p)[..., ::-1], ar
        )
        errors = _inverse_ma_filter(errors, ma)
        in_sample = np.arange(n.min(), len(errors) - q)[:, None, None] < n
        errors[q + n.min() :] *= in_sample.astype(float)
        w_head = _inverse_ma_filter(head.copy(), ma)
        edge = np.einsum("scbi,ib->scb", _presample_terms(w_head, p), ar)

        norms = np.empty(head.shape[1:])
        for c in range(len(norms)):
            inner = np.einsum("tb,tcb->cb", errors[:, c], errors[:, c:])
            inner -= np.einsum("sb,scb->cb", edge[:, c], edge[:, c:])
            norms[c] = inner[0]
            if len(inner) == 1:
                break
            projection_coefs = inner[1:] / np.where(inner[0] == 0, 1.0, inner[0])
            for part in (head, w_head, errors, edge):
                part[:, c + 1 :] -= projection_coefs * part[:, c, None]

        value = _deviance(norms[-1], n, params[:, :p]) + np.log(norms[:q]).sum(axis=0)
        return value, _FilteredColumns(
            ar_stages, ma, padded, head, w_head, errors, edge, norms
        )


def _deviance(
    sum_squares: np.ndarray, n: np.ndarray, ar_params: np.ndarray
) -> np.ndarray:
    """Compute the sum-of-squares and AR log-determinant terms of the deviance."""
    log_det = 2 * np.log(np.cosh(ar_params)) @ np.arange(1, ar_params.shape[1] + 1)
    is_degenerate = np.abs(sum_squares) < DEGENERATE_VARIANCE * n
    return np.where(is_degenerate, -np.inf, n * np.log(sum_squares / n) + log_det)


def _ar_gradient(coef_grad: np.ndarray, stages: np.ndarray) -> np.ndarray:
    """Map a coefficient gradient to optimiser parameters and add the log-determinant gradient."""
    reflections = np.einsum("kkb->kb", stages)[1:]
    log_det_grad = 2 * np.arange(1, len(stages))[:, None] * reflections
    return _backprop_levinson(coef_grad, stages) * (1 - reflections**2) + log_det_grad


def _get_latest_values(x: np.ndarray, n: np.ndarray, count: int) -> np.ndarray:
    """Return the last ``count`` of each fit's ``n`` values, newest first."""
    return np.take_along_axis(
        x, np.maximum(n - 1 - np.arange(count)[:, None], 0), axis=0
    )


def _lagged(x: np.ndarray, order: int) -> np.ndarray:
    """Return ``x[t - i]`` for i from 0 to ``order`` on a new last axis, zero-padded at the start."""
    padded = np.empty((order + len(x), *x.shape[1:]))
    padded[:order], padded[order:] = 0.0, x
    return _sliding_windows(padded, order)[..., ::-1]


def _presample_terms(x: np.ndarray, order: int) -> np.ndarray:
    """Return the inputs of the time-reversed AR filter at the ``order`` presample time steps."""
    padded = np.zeros((2 * order + 1, *x.shape[1:]))
    padded[order : order + len(x[:order])] = x[:order]
    return _sliding_windows(padded, order)[:order]


def _sliding_windows(x: np.ndarray, order: int) -> np.ndarray:
    """Return ``x[t + i]`` for i from 0 to ``order``, avoiding ``sliding_window_view``'s slow checks."""
    shape = len(x) - order, *x.shape[1:], order + 1
    return np.ndarray(shape, x.dtype, x, strides=(*x.strides, x.strides[0]))


def _inverse_ma_filter(x: np.ndarray, polynomial: np.ndarray) -> np.ndarray:
    """Apply, in place, the inverse of the MA filter with coefficients ``polynomial``."""
    # This loop dominates optimisation time. Flat, equal-sized operands minimise numpy call overhead.
    flat = x.reshape(len(x), -1)
    weights = list(np.tile(polynomial[1:], flat.shape[1] // x.shape[-1]))
    buffer = np.empty(flat.shape[1])
    prev_rows = deque(maxlen=len(weights))
    subtract, multiply = np.subtract, np.multiply
    for row in flat:
        for weight, prev_row in zip(weights, prev_rows):
            subtract(row, multiply(weight, prev_row, buffer), row)
        prev_rows.appendleft(row)
    return flat.reshape(x.shape)


def _make_invertible(ma: np.ndarray) -> np.ndarray:
    """Return MA coefficients with every root inside the unit circle reflected to the outside."""
    # The Schur-Cohn recursion detects the few non-invertible polynomials without finding roots.
    reduced = ma
    non_invertible = np.zeros(ma.shape[1], bool)
    while len(reduced):
        non_invertible |= np.abs(reduced[-1]) >= 1
        reduced = (reduced[:-1] - reduced[-1] * reduced[-2::-1]) / (
            1 - reduced[-1] ** 2
        )
    non_invertible &= np.isfinite(ma).all(axis=0)
    if not non_invertible.any():
        return ma
    companion = np.tile(np.eye(len(ma), k=-1), (non_invertible.sum(), 1, 1))
    companion[:, 0] = -ma[:, non_invertible].T
    product = np.zeros((len(ma) + 1, len(companion)), complex)
    product[0] = 1.0
    for pole in np.linalg.eigvals(companion).T:
        product[1:] -= pole / np.maximum(1.0, np.abs(pole)) ** 2 * product[:-1]
    invertible_ma = ma.copy()
    invertible_ma[:, non_invertible] = product[1:].real
    return invertible_ma


def _backprop_invertible(
    gradient: np.ndarray, ma: np.ndarray, invertible_ma: np.ndarray
) -> np.ndarray:
    """Backpropagate a gradient through ``_make_invertible`` using a finite-difference Jacobian."""
    changed = (ma != invertible_ma).any(axis=0)
    result = gradient.copy()
    if changed.any():
        perturbed = ma[:, None, changed] + MIRROR_DIFF_STEP * np.eye(len(ma))[..., None]
        outputs = _make_invertible(perturbed.reshape(len(ma), -1)).reshape(
            perturbed.shape
        )
        jacobian = (outputs - invertible_ma[:, None, changed]) / MIRROR_DIFF_STEP
        result[:, changed] = (jacobian * gradient[:, None, changed]).sum(axis=0)
    return result


def _levinson(reflections: np.ndarray) -> np.ndarray:
    """Return the AR polynomial at each stage of the Levinson recursion.

    All roots of the final polynomial lie outside the unit circle.
    """
    order, n_fits = reflections.shape
    stages = np.zeros((order + 1, order + 1, n_fits))
    stages[0, 0] = 1.0
    for k, reflection in enumerate(reflections, start=1):
        stages[k, : k + 1] = stages[k - 1, : k + 1] + reflection * stages[k - 1, k::-1]
    return stages


def _backprop_levinson(gradient: np.ndarray, stages: np.ndarray) -> np.ndarray:
    """Backpropagate a gradient with respect to the polynomial coefficients through ``_levinson``."""
    result = np.empty_like(gradient[1:])
    for k in range(len(result), 0, -1):
        result[k - 1] = (gradient[: k + 1] * stages[k - 1, k::-1]).sum(axis=0)
        gradient = gradient[: k + 1] + stages[k, k] * gradient[k::-1]
    return result


def _burg(x: np.ndarray, inside: np.ndarray, order: int) -> np.ndarray:
    """Compute Burg's reflection coefficients, a stationary starting point close to the optimum."""
    reflections = np.zeros((order, x.shape[1]))
    forward = backward = x
    for k in range(order):
        forward = forward[1:]
        backward = backward[:-1] * inside[k + 1 :]
        power = np.einsum("tb,tb->b", forward, forward) + np.einsum(
            "tb,tb->b", backward, backward
        )
        cross = np.einsum("tb,tb->b", forward, backward)
        reflections[k] = np.clip(
            -2 * cross / np.where(power > 0, power, 1.0), -0.995, 0.995
        )
        forward, backward = (
            forward + reflections[k] * backward,
            backward + reflections[k] * forward,
        )
    return reflections


def _burg_from_lag_products(
    lag_products: np.ndarray, earliest: np.ndarray, latest: np.ndarray
) -> np.ndarray:
    """Compute ``_burg`` from the inputs of ``_ArObjective``, demeaning if the model has a mean."""
    weights = np.ones(earliest.shape[1:])
    weights[:-1] = -lag_products[:-1, -1, 0] / lag_products[:-1, 0, 0]
    centred = np.einsum("cdkb,cb,db->kb", lag_products, weights, weights)
    edges = [np.einsum("tcb,cb->tb", edge, weights) for edge in (earliest, latest)]
    reflections = np.zeros_like(edges[0])
    for k in range(1, len(reflections) + 1):
        products = centred[np.abs(np.arange(k + 1) - np.arange(k + 1)[:, None])]
        for edge_terms in (_presample_terms(edge, k) for edge in edges):
            products -= np.einsum("tbi,tbj->ijb", edge_terms, edge_terms)
        forward = _levinson(reflections[:k])[-1]
        linear_form = np.einsum("ijb,jb->ib", products + products[::-1, ::-1], forward)
        power = (linear_form * forward).sum(axis=0)
        cross = (linear_form * forward[::-1]).sum(axis=0)
        reflections[k - 1] = np.clip(
            -cross / np.where(power > 0, power, 1.0), -0.995, 0.995
        )
    return reflections
