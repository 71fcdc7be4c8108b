"""Batched quasi-Newton minimisation of many small independent problems."""

from collections.abc import Callable

import numpy as np

# Maps points (one per row) and their problem indices to values and gradients.
Objective = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

MAX_RESTARTS = 400
STEPS_PER_RESTART = 40
MAX_STEP_SIZE = 1.0
# Finite-difference step for the Hessian, and the floor on its absolute eigenvalues.
FINITE_DIFF_STEP = 1e-6
MIN_CURVATURE = 1e-4
# Accept a step if it achieves this fraction of the predicted decrease (Armijo condition).
SUFFICIENT_DECREASE = 1e-4
# Curvature below this indicates a saddle point, which is escaped with a step of the given length.
SADDLE_CURVATURE = -1e-3
SADDLE_STEP = 0.1
# A problem has converged when a restart improves its objective by less than this.
CONVERGENCE_THRESHOLD = 1e-4


def minimise(
    objective: Objective,
    x0: np.ndarray,
    free_mask: np.ndarray,
    tolerance: float,
    canonicalise: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Run BFGS from each row of ``x0`` and return the local minimisers and convergence flags.

    Only coordinates in ``free_mask`` are optimised. Each restart recomputes the Hessian, so neither
    a saddle point nor a stale estimate causes false convergence. A value of minus infinity marks a
    problem as unbounded and stops it. ``canonicalise`` maps equivalent points to a preferred one.
    """

    def masked_objective(points: np.ndarray, problem_idx: np.ndarray):
        values, gradients = objective(points, problem_idx)
        return values, gradients * free_mask[problem_idx]

    x = x0.copy()
    value, grad = masked_objective(x, np.arange(len(x)))
    unconverged = np.flatnonzero(free_mask.any(axis=1) & np.isfinite(value))
    for restart in range(MAX_RESTARTS):
        if not len(unconverged):
            break
        if restart:
            value[unconverged], grad[unconverged] = masked_objective(
                x[unconverged], unconverged
            )
        prev_value = value[unconverged]
        active = unconverged
        inv_hessian, escape_step = _inverse_hessian(
            masked_objective, x[active], grad[active], free_mask[active], active
        )
        step = _newton_step(inv_hessian, grad[active]) + escape_step
        for _ in range(STEPS_PER_RESTART):
            new_value, new_grad = masked_objective(x[active] + step, active)
            predicted_decrease = -np.vecdot(grad[active], step)
            actual_decrease = value[active] - new_value
            accepted = (
                actual_decrease
                >= SUFFICIENT_DECREASE * predicted_decrease - tolerance / 100
            )
            updated = active[accepted]
            inv_hessian[accepted] = _bfgs_update(
                inv_hessian[accepted],
                step[accepted],
                new_grad[accepted] - grad[updated],
            )
            x[updated] += step[accepted]
            value[updated], grad[updated] = new_value[accepted], new_grad[accepted]

            step = np.where(
                accepted[:, None], _newton_step(inv_hessian, grad[active]), 0.3 * step
            )
            still_active = (
                np.fmax(predicted_decrease, actual_decrease) > tolerance
            ) & np.isfinite(value[active])
            active = active[still_active]
            inv_hessian = inv_hessian[still_active]
            step = step[still_active]
            if not len(active):
                break
        x[unconverged] = canonicalise(x[unconverged])
        improvement = prev_value - value[unconverged]
        unconverged = unconverged[
            (improvement > CONVERGENCE_THRESHOLD) & np.isfinite(improvement)
        ]
    return x, ~np.isin(np.arange(len(x)), unconverged)


def _inverse_hessian(objective: Objective, x, grad, free_mask, problem_idx):
    """Return a positive definite inverse Hessian and a descent step to escape saddle points."""
    k = x.shape[1]
    hessian = np.tile(np.eye(k), (len(x), 1, 1))
    free_coords = np.argwhere(free_mask)
    for chunk in np.array_split(free_coords, -(-len(free_coords) // max(len(x), 256))):
        row, axis = chunk.T
        perturbed_grad = objective(
            x[row] + FINITE_DIFF_STEP * np.eye(k)[axis], problem_idx[row]
        )[1]
        hessian[row, axis] = np.nan_to_num(
            (perturbed_grad - grad[row]) / FINITE_DIFF_STEP, posinf=0, neginf=0
        )
    eigvals, eigvecs = np.linalg.eigh((hessian + hessian.mT) / 2)
    eigvecs *= free_mask[:, :, None]
    inv_hessian = (
        eigvecs / np.maximum(np.abs(eigvals), MIN_CURVATURE)[:, None]
    ) @ eigvecs.mT
    is_saddle = eigvals[:, 0] < SADDLE_CURVATURE
    escape_scale = (
        np.copysign(SADDLE_STEP, -np.vecdot(grad, eigvecs[..., 0])) * is_saddle
    )
    return inv_hessian, escape_scale[:, None] * eigvecs[..., 0]


def _newton_step(inv_hessian: np.ndarray, grad: np.ndarray) -> np.ndarray:
    step = -np.einsum("bij,bj->bi", inv_hessian, grad)
    return step / np.maximum(
        1.0, np.abs(step).max(axis=1, keepdims=True) / MAX_STEP_SIZE
    )


def _bfgs_update(
    inv_hessian: np.ndarray, step: np.ndarray, grad_diff: np.ndarray
) -> np.ndarray:
    """Apply the BFGS update, or lengthen later steps where the curvature is not positive."""
    curvature = np.vecdot(step, grad_diff)[:, None]
    scaled_diff = np.einsum("bij,bj->bi", inv_hessian, grad_diff)
    update_vector = (
        step * (1 + np.vecdot(grad_diff, scaled_diff)[:, None] / curvature) / 2
        - scaled_diff
    ) / curvature
    half_update = update_vector[:, :, None] * step[:, None, :]
    return np.where(
        curvature[..., None] > 0,
        inv_hessian + half_update + half_update.mT,
        2 * inv_hessian,
    )
