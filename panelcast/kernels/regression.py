"""Batched least squares and Lasso for many small regressions."""

import numpy as np

# Added to the diagonal of correlation matrices so that singular ones can still be factorised.
RIDGE = 1e-13
# Normal equations square the condition number; above this limit, use an SVD of the examples.
CONDITION_LIMIT = 1e5
# Updating an inverse accumulates error; above this condition number each fold is refitted.
UPDATE_CONDITION_LIMIT = 1e4
# Singular values below this fraction of the largest are treated as rounding noise.
RANK_CUTOFF = 1e-13
LASSO_STEPS_PER_FEATURE = 100


def fit(
    examples: np.ndarray, n_features: int, train_sizes: np.ndarray, alpha: np.ndarray
) -> np.ndarray:
    """Fit every series on its first ``train_sizes[j]`` examples, for each j.

    ``examples`` has shape (series, example, features then labels) and ``train_sizes`` is ascending.
    ``alpha`` holds each series' L1 penalty; if all are 0 the fit is minimum-norm least squares.
    Returns weights of shape (series, size, label, 1 + n_features), with the intercept first.
    """
    k, n_sizes = n_features, len(train_sizes)
    # Subtract the first example so that constant features are exactly zero.
    shifted = np.subtract(examples.mT, examples.mT[..., :1], order="C").mT
    means, covariance = _running_moments(shifted, train_sizes)
    means = (means + examples[:, :1]).reshape(-1, examples.shape[2])
    covariance = covariance.reshape(-1, *covariance.shape[2:])

    variance = np.einsum("bii->bi", covariance)[:, :k, None]
    std = np.sqrt(np.where(variance > 0, variance, 1.0))
    gram = covariance[:, :k, :k] / (std * std.mT)
    gram[:, np.arange(k), np.arange(k)] = 1.0
    xty = covariance[:, :k, k:] / std

    inv_gram = np.linalg.inv(gram + RIDGE * np.eye(k))
    coefs = inv_gram @ xty
    # One step of iterative refinement removes the ridge bias.
    coefs += inv_gram @ (xty - gram @ coefs)
    if alpha.any():
        penalty = np.repeat(alpha, n_sizes)[:, None, None] / std
        coefs = _solve_lasso(gram, xty, penalty, coefs) / std
    else:
        coefs /= std
        ill_conditioned = np.flatnonzero(
            np.abs(np.einsum("bii->b", inv_gram)) > CONDITION_LIMIT
        )
        if len(ill_conditioned):
            coefs[ill_conditioned] = _solve_minimum_norm(
                shifted[ill_conditioned // n_sizes],
                k,
                train_sizes[ill_conditioned % n_sizes],
            )

    coefs = np.where(variance > 0, coefs, 0.0)
    intercept = means[:, None, k:] - means[:, None, :k] @ coefs
    return np.concatenate([intercept, coefs], axis=1).mT.reshape(
        len(examples), n_sizes, -1, k + 1
    )


def walk_forward(examples: np.ndarray, n_tests: int, alpha: np.ndarray) -> np.ndarray:
    """Predict each of the last ``n_tests`` labels from a fit on all preceding examples."""
    n_series, n, n_columns = examples.shape
    k = n_columns - 1
    if alpha.any():
        predictions = np.empty((n_series, n_tests))
        needs_refit = np.ones(n_series, bool)
    else:
        predictions, needs_refit = _recursive_least_squares(examples, n - n_tests)
    if needs_refit.any():
        weights = fit(
            examples[needs_refit], k, np.arange(n - n_tests, n), alpha[needs_refit]
        )[:, :, 0]
        features = examples[needs_refit, -n_tests:, :k]
        predictions[needs_refit] = weights[..., 0] + np.vecdot(
            weights[..., 1:], features
        )
    return predictions


def _recursive_least_squares(
    examples: np.ndarray, n_train: int
) -> tuple[np.ndarray, np.ndarray]:
    """Predict by recursive least squares (Plackett 1950) and flag ill-conditioned series."""
    label_mean = examples[:, :n_train, -1].mean(axis=1, keepdims=True)
    # An intercept column followed by the examples, with the time axis contiguous in memory.
    design = np.ones((len(examples), examples.shape[2] + 1, examples.shape[1])).mT
    np.subtract(examples.mT, label_mean[..., None], out=design.mT[:, 1:])
    cross_products = design[:, :n_train].mT @ design[:, :n_train]
    squared_norms = np.einsum("bii->bi", cross_products)[:, :-1, None]
    norms = np.sqrt(np.where(squared_norms > 0, squared_norms, 1.0))
    gram = cross_products[:, :-1, :-1] / (norms * norms.mT)
    inv_gram = np.linalg.inv(gram + RIDGE * np.eye(gram.shape[1]))
    weights = (inv_gram @ (cross_products[:, :-1, -1:] / norms))[..., 0]
    features = design[:, n_train:, :-1] / norms.mT
    labels = design[:, n_train:, -1]

    # The inverse's trace estimates the condition number, which large new examples can increase.
    growth_factor = 1 + np.einsum("bti,bti->b", features, features)
    ill_conditioned = (
        np.abs(np.einsum("bii->b", inv_gram)) * growth_factor > UPDATE_CONDITION_LIMIT
    )
    inv_gram[ill_conditioned] = 0.0
    predictions = np.empty_like(labels)
    for t in range(labels.shape[1]):
        predictions[:, t] = np.vecdot(weights, features[:, t])
        unscaled_gain = np.einsum("bij,bj->bi", inv_gram, features[:, t])
        gain = unscaled_gain / (1 + np.vecdot(unscaled_gain, features[:, t]))[:, None]
        weights += gain * (labels[:, t] - predictions[:, t])[:, None]
        inv_gram -= gain[:, :, None] * unscaled_gain[:, None, :]
    return predictions + label_mean, ill_conditioned


def _running_moments(
    examples: np.ndarray, train_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute means and covariances incrementally over expanding windows."""
    sums = np.empty((len(examples), len(train_sizes), examples.shape[2]))
    cross_products = np.empty((*sums.shape, sums.shape[2]))
    for j, chunk in enumerate(np.split(examples, train_sizes, axis=1)[:-1]):
        sums[:, j] = chunk.sum(axis=1) + (sums[:, j - 1] if j else 0)
        cross_products[:, j] = chunk.mT @ chunk + (cross_products[:, j - 1] if j else 0)
    n = train_sizes[:, None, None].astype(float)
    return (
        sums / train_sizes[:, None],
        (n * cross_products - sums[..., None] * sums[..., None, :]) / n**2,
    )


def _solve_minimum_norm(
    examples: np.ndarray, n_features: int, train_sizes: np.ndarray
) -> np.ndarray:
    """Solve for least-squares coefficients by SVD, for collinear or underdetermined problems."""
    n = train_sizes[:, None, None]
    train_mask = np.arange(train_sizes.max())[:, None] < n
    examples = examples[:, : train_sizes.max()] * train_mask
    # Centring without a division is exact for counts, which keeps collinear features collinear.
    centred = (n * examples - examples.sum(axis=1, keepdims=True)) * train_mask
    return (
        np.linalg.pinv(centred[..., :n_features], RANK_CUTOFF)
        @ centred[..., n_features:]
    )


def _solve_lasso(
    gram: np.ndarray, xty: np.ndarray, penalty: np.ndarray, initial_coefs: np.ndarray
):
    """Minimise ``b'Gb/2 - xty'b + penalty'|b|`` with an active-set method (Osborne et al. 2000).

    Coordinate descent is slow when the penalty is tiny relative to the variance of the counts,
    whereas this finds the exact minimiser in a few linear solves. Vectors have shape
    (problem, k, 1). Problems that hit the iteration limit return NaN, not an unconverged solution.
    """
    k = gram.shape[1]
    coefs = initial_coefs.copy()
    signs = np.sign(initial_coefs)
    tolerance = RIDGE * np.abs(xty).max(axis=1, keepdims=True)
    feature_idx = np.arange(k)[:, None]
    unconverged = np.arange(len(gram))
    for _ in range(LASSO_STEPS_PER_FEATURE * k):
        g = gram[unconverged]
        b = coefs[unconverged]
        s = signs[unconverged]
        active = s != 0
        system = g * (active & active.mT) + np.eye(k) * np.where(active, RIDGE, 1.0)
        direction = np.linalg.solve(
            system, (xty[unconverged] - g @ b - penalty[unconverged] * s) * active
        )

        # Stop at the first zero crossing and remove that coefficient from the active set.
        step_to_zero = np.divide(
            -b, direction, out=np.full_like(b, np.inf), where=s * direction < 0
        )
        max_step = step_to_zero.min(axis=1, keepdims=True)
        leaving = (max_step < 1) & (
            feature_idx == step_to_zero.argmin(axis=1, keepdims=True)
        )
        b = np.where(leaving, 0.0, b + np.minimum(max_step, 1.0) * direction)

        # After a full step, add the inactive coefficient with the largest KKT violation.
        residual_corr = xty[unconverged] - g @ b
        violation = np.where(
            active,
            0.0,
            np.abs(residual_corr) - penalty[unconverged] - tolerance[unconverged],
        )
        entering = (
            (max_step >= 1)
            & (violation > 0)
            & (feature_idx == violation.argmax(axis=1, keepdims=True))
        )

        coefs[unconverged] = b
        signs[unconverged] = np.where(entering, np.sign(residual_corr), s * ~leaving)
        unconverged = unconverged[(leaving | entering).any(axis=(1, 2))]
        if not len(unconverged):
            break
    coefs[unconverged] = np.nan
    return coefs
