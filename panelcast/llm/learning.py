"""Numerical utilities shared by the classifiers."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates ``parameters`` in place."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        decays: tuple[float, float] = (0.9, 0.99),
    ):
        self.parameters = parameters
        self.decays = decays
        self.steps = 0
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        beta1, beta2 = self.decays
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self.parameters, gradients, self.moments
        ):
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - beta2**self.steps)) + 1e-8
            param -= learning_rate * exp_avg / (1 - beta1**self.steps) / denominator
