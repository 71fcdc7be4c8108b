"""Vectorised character n-gram hashing, in chunks of bounded size."""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from panelcast.llm.hashing import splitmix64

CHUNK_CHARS = 1 << 16
WORD_BOUNDARY = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ngrams(NamedTuple):
    """N-gram ``hashes`` and, in ascending ``rows``, the index of the text each one came from."""

    rows: np.ndarray
    hashes: np.ndarray


def word_ngrams(texts: Iterable[str | None], orders: Sequence[int]) -> Iterator[Ngrams]:
    """Yield the character n-grams of each lower-cased word, including its boundaries.

    Orders must be at least 3. Words are runs of letters and combining marks. Long texts are split
    into overlapping chunks so that no n-gram is dropped or duplicated.
    """
    overlap = max(orders) - 1
    rows = []
    segments = []
    remaining_chars = CHUNK_CHARS
    for row, text in enumerate(texts):
        padded = f" {text or ''}" + " " * overlap
        for start in range(0, len(padded) - overlap, CHUNK_CHARS):
            rows.append(row)
            segments.append(padded[start : start + CHUNK_CHARS + overlap])
            remaining_chars -= len(segments[-1])
            if remaining_chars <= 0:
                yield from _chunk_ngrams(rows, segments, orders)
                rows = []
                segments = []
                remaining_chars = CHUNK_CHARS
    if segments:
        yield from _chunk_ngrams(rows, segments, orders)


def _chunk_ngrams(
    rows: list[int], segments: list[str], orders: Sequence[int]
) -> Iterator[Ngrams]:
    overlap = max(orders) - 1
    code_points = _normalise_code_points(
        np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)
    )
    lengths = np.array([len(segment) for segment in segments])
    row_indices = np.repeat(rows, lengths)
    is_valid_start = np.ones(len(code_points), bool)
    is_valid_start[np.cumsum(lengths)[:, None] - np.arange(1, overlap + 1)] = False
    count = len(code_points) - overlap
    is_valid_start = is_valid_start[:count]
    hashes = code_points[:count]
    for offset in range(1, overlap + 1):
        next_chars = code_points[offset : offset + count]
        hashes = hashes * HASH_MULTIPLIER + next_chars
        if offset + 1 in orders:
            starts = np.flatnonzero(is_valid_start)
            yield Ngrams(row_indices[starts], splitmix64(hashes[starts]))
        is_valid_start = is_valid_start & (next_chars != WORD_BOUNDARY)


def _normalise_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lower-case word characters and map all other code points to ``WORD_BOUNDARY``."""
    lookup = np.bincount(code_points).astype(np.uint64)
    for code_point in np.flatnonzero(lookup).tolist():
        is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
        lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if is_word_char else WORD_BOUNDARY
        )
    return lookup[code_points]
