"""Executor-side near-duplicate detection: shingling, sketching and Jaccard comparison."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from panelcast.llm.hashing import splitmix64

SKETCH_SCHEMA = (
    "row_key struct<doc_id: bigint, text_hash: bigint>, size bigint, text_bytes bigint,"
    " digest binary, buckets array<bigint>"
)
LINK_SCHEMA = "node bigint, partner bigint, centrality bigint"
SET_SCHEMA = (
    "node bigint, family bigint, shingles array<bigint>, parities array<bigint>"
)
PARITY_WORDS = 16

# The low bits of a hash are its value, and the remaining high bits select its bin.
VALUE_BITS, BIN_BITS = 40, 24
EMPTY_BIN = np.iinfo(np.uint64).max


def fast_sketch(elements: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
    """Compute the fast similarity sketch of a non-empty set (Dahlgaard, Knudsen and Thorup, 2017).

    There are two rounds per bin. Each round in the first half hashes every element to a random bin;
    each round in the second half assigns all elements to one bin, so no bin stays empty. A bin
    keeps its minimum (round, value), which allows an early exit once all bins are filled, after
    O(n + t log t) hashes for t bins. Two sets match in a bin with probability equal to their
    Jaccard similarity, and the number of matching bins satisfies the same Chernoff bounds as
    independent MinHashes.
    """
    num_bins = len(round_keys) // 2
    sketch = np.full(num_bins, EMPTY_BIN, np.uint64)
    rounds_per_batch = ceil(num_bins * (log(num_bins) + 1) / len(elements))
    for start in range(0, 2 * num_bins, rounds_per_batch):
        rounds = np.arange(start, min(start + rounds_per_batch, 2 * num_bins))[:, None]
        hashes = splitmix64(elements ^ round_keys[rounds])
        random_bins = ((hashes >> VALUE_BITS) * num_bins >> BIN_BITS).view(np.int64)
        bin_indices = np.where(rounds < num_bins, random_bins, rounds - num_bins)
        values = rounds.astype(np.uint64) << VALUE_BITS | hashes & (1 << VALUE_BITS) - 1
        np.minimum.at(sketch, bin_indices.ravel(), values.ravel())
        if sketch.max() < EMPTY_BIN:
            break
    return sketch


@dataclass(frozen=True)
class Similarity:
    """Links texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Sketches use enough LSH bands of ``band_width`` bins that a pair exactly at the threshold shares
    no band with a probability of about ``miss_rate``. More similar pairs are missed less often.
    """

    shingle_words: int = 5
    percent: int = 80
    band_width: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_width) < 1 or not 0 < self.percent <= 100:
            raise ValueError("Widths must be positive, and percent between 1 and 100.")

    @property
    def bands(self) -> int:
        band_match_prob = (self.percent / 100) ** self.band_width
        return (
            1
            if self.percent == 100
            else ceil(log(self.miss_rate) / log1p(-band_match_prob))
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
        words = _split_words(text)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if len(words) <= 1:
            return word_hashes
        num_shingles = max(len(words) - self.shingle_words + 1, 1)
        shingles = word_hashes[:num_shingles]
        for shift in range(1, min(self.shingle_words, len(words))):
            shingles = splitmix64(shingles) + word_hashes[shift : shift + num_shingles]
        return _sorted_unique(shingles)

    def numbered_sets(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle id sets of ``texts`` and the size of each set.

        Each text must contain at least one word. Shingles are dictionary-encoded from 0 by their
        words instead of hashed, so ids cannot collide.
        """
        width = self.shingle_words
        padded = (
            words + [b""] * (width - len(words)) for words in map(_split_words, texts)
        )
        word_arrays = [pa.array(words, pa.large_binary()) for words in padded]
        encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        radix = len(encoded.dictionary)
        num_shingles = len(word_ids) - width + 1
        ids, id_bound = word_ids[:num_shingles].astype(np.int64), radix
        for shift in range(1, width):
            if id_bound * radix >= 1 << 63:
                ids, id_bound = _factorize(ids)
            ids, id_bound = (
                ids * radix + word_ids[shift : shift + num_shingles],
                id_bound * radix,
            )
        ids = _factorize(ids)[0]
        text_bounds = pairwise(accumulate(map(len, word_arrays), initial=0))
        id_sets = [
            _sorted_unique(ids[start : end - width + 1]) for start, end in text_bounds
        ]
        return np.concatenate(id_sets), np.array([len(id_set) for id_set in id_sets])

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the size and digest of each text's shingle set, and its LSH bucket per band."""
        round_numbers = np.arange(2 * self.bands * self.band_width, dtype=np.uint64)
        round_keys = splitmix64(splitmix64(round_numbers) + np.uint64(self.seed))
        for batch in batches:
            sizes, digests, buckets = [], [], []
            for shingles in self._sets(batch):
                sizes.append(len(shingles))
                digests.append(xxh3_128_digest(shingles.tobytes()))
                bins = fast_sketch(shingles, round_keys) if len(shingles) else shingles
                bands = splitmix64(bins ^ round_keys[: len(bins)]).reshape(
                    -1, self.band_width
                )
                buckets.append(bands.sum(axis=1).view(np.int64))
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "size": pa.array(sizes, pa.int64()),
                    "text_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": pa.array(buckets, pa.list_(pa.int64())),
                }
            )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with ``shingles`` and ``parities``, a bitmap with one flip per shingle."""
        num_bits = 64 * PARITY_WORDS
        for batch in batches:
            sets = [shingles.view(np.int64) for shingles in self._sets(batch)]
            bit_counts = (
                np.bincount(shingles % num_bits, minlength=num_bits)
                for shingles in sets
            )
            parities = [np.packbits(counts % 2).view(np.int64) for counts in bit_counts]
            result = batch.drop_columns("text")
            for name, arrays in ("shingles", sets), ("parities", parities):
                result = result.append_column(
                    name, pa.array(arrays, pa.list_(pa.int64()))
                )
            yield result

    def link(self, tile: pa.Table) -> pa.Table:
        """Link each ``probe`` to other components in its tile by exact Jaccard similarity.

        Texts with the same ``family`` are already known to be in one connected component. Linked
        components are merged, so a tile returns fewer edges than it has rows, with the same
        connectivity as all of its similar pairs.
        """
        shingle_ids, sizes = self.numbered_sets(text.as_py() for text in tile["text"])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        vocab_size = shingle_ids.max() + 1
        components = tile["family"].to_numpy().copy()
        match_indices, probe_indices = [], []
        for probe in np.flatnonzero(tile["probe"].to_numpy()):
            is_candidate = components != components[probe]
            if not is_candidate.any():
                break
            in_probe = np.zeros(vocab_size, np.int32)
            in_probe[shingle_ids[starts[probe] : ends[probe]]] = 1
            intersection = np.add.reduceat(
                in_probe[shingle_ids], starts, dtype=np.int64
            )
            union = sizes + sizes[probe] - intersection
            matches = np.flatnonzero(
                is_candidate & (100 * intersection >= self.percent * union)
            )
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            match_indices.extend(matches[first_indices])
            probe_indices.extend([probe] * len(first_indices))
        partners = tile.select(["node", "centrality"]).take(
            pa.array(probe_indices, pa.int64())
        )
        matched_nodes = tile["node"].take(pa.array(match_indices, pa.int64()))
        return pa.table(
            [matched_nodes, *partners.columns], ["node", "partner", "centrality"]
        )

    def _sets(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (self.shingles(text.as_py()) for text in batch["text"])


def _split_words(text: bytes) -> list[bytes]:
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    return text.lower().split()


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a dense zero-based code for each value, and the number of distinct values."""
    uniques, codes = np.unique(values, return_inverse=True)
    return codes, len(uniques)
