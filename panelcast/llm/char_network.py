"""A small character-level CNN that classifies candidate strings as secrets or false positives.

Each input row holds a candidate's left context, a window of the candidate, and its right context.
Filters are convolved over the row and max-pooled within each of the three segments; a hidden layer
combines the pooled features with the candidate's length.
"""

from collections.abc import Sequence
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np

from panelcast.llm.learning import Adam, sigmoid

BEFORE, WINDOW, AFTER = 32, 48, 16
KERNEL, FILTERS, HIDDEN = 5, 48, 32
INPUT_SEGMENTS = tuple(pairwise((0, BEFORE, BEFORE + WINDOW, BEFORE + WINDOW + AFTER)))
# ASCII vocabulary: 0 is padding, and all non-ASCII characters map to the last code.
SYMBOLS, PADDING = 128, "\0"

BATCH_ROWS, FIRST_RATE = 64, 0.01


class Candidate(NamedTuple):
    before: str
    value: str
    after: str


class Windows(NamedTuple):
    """Encoded input rows, each with the log length and index of its candidate."""

    symbols: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, candidates: Sequence[Candidate]) -> "Windows":
        """Split each candidate into windows that cover it fully; the last two may overlap."""
        margin = KERNEL // 2
        rows = []
        lengths = []
        candidate_indices = []
        for index, (before, value, after) in enumerate(candidates):
            left = before[-BEFORE:].rjust(BEFORE + margin, PADDING)
            right = after[:AFTER].ljust(AFTER + margin, PADDING)
            last_start = max(len(value) - WINDOW, 0)
            for start in (*range(0, last_start, WINDOW), last_start):
                rows.append(
                    left + value[start : start + WINDOW].ljust(WINDOW, PADDING) + right
                )
                lengths.append(log((len(value) + 1) / WINDOW))
                candidate_indices.append(index)
        code_points = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32)
        symbols = np.minimum(code_points, SYMBOLS - 1).astype(np.uint8)
        symbols = symbols.reshape(-1, INPUT_SEGMENTS[-1][1] + 2 * margin)
        return cls(
            symbols,
            np.array(lengths, np.float32),
            np.array(candidate_indices, np.int64),
        )

    def take(self, indices: np.ndarray | slice) -> "Windows":
        return Windows(*(field[indices] for field in self))


class CharNetwork(NamedTuple):
    """Model weights. Convolving one-hot input reduces to summing one ``kernels`` row per offset."""

    kernels: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> "CharNetwork":
        pooled_dim = len(INPUT_SEGMENTS) * FILTERS + 1
        shapes = [(KERNEL, SYMBOLS, FILTERS), (pooled_dim, HIDDEN), HIDDEN, HIDDEN, 1]
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def logits(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return the log odds that each candidate is a secret, averaged over its windows."""
        windows = Windows.of(candidates)
        logit_sums = np.zeros(len(candidates))
        for start in range(0, len(windows.owners), BATCH_ROWS):
            batch = windows.take(slice(start, start + BATCH_ROWS))
            np.add.at(logit_sums, batch.owners, self._forward(batch)[0])
        return logit_sums / np.bincount(windows.owners, minlength=len(candidates))

    def gradients(self, batch: Windows, labels: np.ndarray) -> "CharNetwork":
        """Return the gradient of the mean log loss with respect to every weight."""
        logits, hidden, pooled, feature_maps = self._forward(batch)
        grad_output = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_output, self.output_weights) * (hidden > 0)
        grad_pooled = ((grad_hidden @ self.hidden_weights.T) * (pooled > 0))[
            :, :-1
        ].ravel()
        # Max pooling backpropagates only through the argmax position.
        max_positions = np.hstack(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in INPUT_SEGMENTS
            ]
        )
        filter_idx = np.tile(np.arange(FILTERS), len(INPUT_SEGMENTS))
        grad_kernels = np.empty_like(self.kernels)
        for offset in range(KERNEL):
            symbols = np.take_along_axis(
                batch.symbols, max_positions + offset, axis=1
            ).astype(np.int64)
            flat_idx = (symbols * FILTERS + filter_idx).ravel()
            flat_grad = np.bincount(flat_idx, grad_pooled, SYMBOLS * FILTERS)
            grad_kernels[offset] = flat_grad.reshape(SYMBOLS, FILTERS)
        return CharNetwork(
            grad_kernels,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_output @ hidden,
            grad_output.sum(keepdims=True),
        )

    def _forward(self, batch: Windows) -> tuple[np.ndarray, ...]:
        seq_len = INPUT_SEGMENTS[-1][1]
        feature_maps = sum(
            kernel.take(batch.symbols[:, offset : offset + seq_len], axis=0)
            for offset, kernel in enumerate(self.kernels)
        )
        maxima = [
            feature_maps[:, start:end].max(axis=1, initial=0)
            for start, end in INPUT_SEGMENTS
        ]
        pooled = np.column_stack([*maxima, batch.lengths])
        hidden = np.maximum(pooled @ self.hidden_weights + self.hidden_bias, 0)
        return (
            hidden @ self.output_weights + self.output_bias,
            hidden,
            pooled,
            feature_maps,
        )


def train_network(
    candidates: Sequence[Candidate], is_secret: np.ndarray, steps: int, seed: int
) -> CharNetwork:
    """Minimise log loss over seeded mini-batches, sampling candidates uniformly."""
    rng = np.random.default_rng(seed)
    network = CharNetwork.random(rng)
    windows = Windows.of(candidates)
    window_offsets = np.searchsorted(windows.owners, np.arange(len(candidates) + 1))
    optimiser = Adam(network)
    for learning_rate in np.linspace(FIRST_RATE, 0, steps, endpoint=False).tolist():
        sample_idx = rng.integers(len(candidates), size=BATCH_ROWS)
        batch = windows.take(
            rng.integers(window_offsets[sample_idx], window_offsets[sample_idx + 1])
        )
        optimiser.step(network.gradients(batch, is_secret[sample_idx]), learning_rate)
    return network
