"""Vectorised hashing of 64-bit integer arrays."""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a uint64 bijection in which every output bit depends on every input bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
