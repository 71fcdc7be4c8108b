"""Detection of series that are exactly a sum of a few cycles and trends.

Such a series is annihilated by a lag polynomial with all its roots on the unit circle. Stationary
autoregressions get arbitrarily close to that polynomial, so their likelihood has no maximum. This
can happen to any series that is short relative to the order, and a local optimiser may miss it.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# MSE thresholds for standardised series: needs a full check, and zero up to rounding error.
SUSPECT, EXACT = 1e-12, 1e-18
STARTS, STEPS = 24, 60


def fits_unit_root_recurrence(
    x: np.ndarray, n: np.ndarray, p: np.ndarray, has_mean: np.ndarray
):
    """Check if a degree-``p`` unit-root polynomial annihilates each row's first ``n`` values."""
    is_exact_fit = p >= n
    for order in np.unique(p[(p > 0) & ~is_exact_fit]):
        series_idx = np.flatnonzero((p == order) & ~is_exact_fit)
        n_equations = (n[series_idx] - order)[:, None, None]
        valid_mask = np.arange(x.shape[1] - order) < n_equations
        uncentred = (
            sliding_window_view(x[series_idx], x.shape[1] - order, axis=1) * valid_mask
        )
        centred = uncentred
        if has_mean[series_idx].any():
            # A mean term absorbs a constant residual, unless the polynomial has a root at 1.
            means = (
                has_mean[series_idx, None, None]
                * uncentred.sum(axis=2, keepdims=True)
                / n_equations
            )
            centred = uncentred - means * valid_mask

        # The polynomial is palindromic up to sign, so it also annihilates the time-reversed
        # series.
        gram = centred @ centred.mT
        is_candidate = (
            np.linalg.eigvalsh(gram + gram[:, ::-1, ::-1])[:, 0]
            < SUSPECT * n[series_idx]
        )
        if is_candidate.any():
            series_idx = series_idx[is_candidate]
            real_factors = ([1, 1], [1, -1]) if order % 2 else ([1], [1, 0, -1])
            for lagged, factor in zip((centred, uncentred), real_factors):
                equations = np.linalg.qr(lagged[is_candidate].mT, mode="r")
                is_exact_fit[series_idx] |= (
                    _minimise_residual(equations, factor) < EXACT * n[series_idx]
                )
    return is_exact_fit


def _minimise_residual(equations: np.ndarray, real_factor: list[int]) -> np.ndarray:
    """Minimise the sum of squares over the complex roots' angles using damped Gauss-Newton."""
    n_pairs = (equations.shape[2] - len(real_factor)) // 2

    def compute_residuals(cosines: np.ndarray) -> np.ndarray:
        # Store coefficients on the first axis after two zeros, so shifts are views, not copies.
        padded = np.zeros((2 + equations.shape[2], *cosines.shape[:-1]))
        polynomial = padded[2:]
        lag1 = padded[1:-1]
        lag2 = padded[:-2]
        polynomial.T[..., : len(real_factor)] = real_factor
        for cosine in cosines.transpose(2, 0, 1):
            polynomial += lag2 - 2 * cosine * lag1
        return polynomial.transpose(1, 2, 0).copy() @ equations.mT

    initial_angles = np.random.default_rng(0).uniform(
        0, np.pi, (STARTS if n_pairs > 1 else 2, n_pairs)
    )
    angles = np.tile(initial_angles, (len(equations), 1, 1))
    residuals = compute_residuals(np.cos(angles))
    damping = np.ones(angles.shape[:2])
    for _ in range(STEPS if n_pairs else 0):
        # The residuals are linear in each cosine, so finite differences give exact derivatives.
        jacobian = np.stack(
            [
                compute_residuals(np.cos(angles) + unit) - residuals
                for unit in np.eye(n_pairs)
            ],
            -2,
        )
        jacobian *= -np.sin(angles)[..., None]
        normal_matrix = jacobian @ jacobian.mT
        ridge = damping + 1e-14 * np.einsum("...ii", normal_matrix)
        system = normal_matrix + ridge[..., None, None] * np.eye(n_pairs)
        trial_angles = (
            angles - np.linalg.solve(system, jacobian @ residuals[..., None])[..., 0]
        )
        trial_residuals = compute_residuals(np.cos(trial_angles))
        improved = np.vecdot(trial_residuals, trial_residuals) < np.vecdot(
            residuals, residuals
        )
        angles[improved], residuals[improved] = (
            trial_angles[improved],
            trial_residuals[improved],
        )
        damping *= np.where(improved, 0.2, 5.0)
    return np.vecdot(residuals, residuals).min(axis=1)
