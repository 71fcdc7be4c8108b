"""Mergeable counts of where strings occur, as tasks build and combine them.

A row has a ``key`` and its packed ``entries``. Each entry says how often the key occurs in one
document of one language and source.

All that is asked about documents is whether a language has ``enough`` of them. So beyond that many,
a key's further documents are entered under the last id named. Occurrences stay exact, the answer
stays exact under any merging of keys, and a row is no longer than its sources require.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm import varints

POSTINGS_SCHEMA = "key string, entries binary"
COUNT_SCHEMA = "term string, lang_no int, source_no int, count bigint"

# The text or entries that are unpacked at once, and the rows that are combined before a shuffle.
PIECE_BYTES, BLOCK_BYTES = 1 << 21, 1 << 25

Tokeniser = Callable[[pa.Array], pa.ListArray]


class PostingEntries(NamedTuple):
    """The entries of several rows; ``owners`` are positions among their keys."""

    owners: np.ndarray
    langs: np.ndarray
    sources: np.ndarray
    doc_ids: np.ndarray
    counts: np.ndarray


def count_chunks(
    enough: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each document's chunks, the runs between white space, and combine them in blocks."""

    def counted(documents: pa.RecordBatch) -> pa.RecordBatch:
        split = pc.ascii_split_whitespace(documents["text"])
        chunks = split.flatten().dictionary_encode()
        holders = pc.list_parent_indices(split)
        pairs = (
            chunks.indices.to_numpy().astype(np.int64) * len(documents)
            + holders.to_numpy()
        )
        distinct, counts = np.unique(pairs, return_counts=True)
        owners, rows = np.divmod(distinct, len(documents))
        about = (
            documents[name].to_numpy()[rows]
            for name in ("lang_no", "source_no", "doc_id")
        )
        return _encode_postings(
            chunks.dictionary,
            _merge_entries(PostingEntries(owners, *about, counts), enough),
        )

    pieces = (piece for batch in batches for piece in _split_batch(batch, "text"))
    return combine_locally(enough, map(counted, pieces))


def join_terms(
    enough: int, batches: Iterator[pa.RecordBatch], tokenise: Tokeniser
) -> Iterator[pa.RecordBatch]:
    """Tokenise each chunk of a sorted stream once, and join its terms back to its entries."""

    def joined(chunks: pa.RecordBatch) -> pa.RecordBatch:
        terms = tokenise(chunks["key"])
        entries = chunks["entries"].take(pc.list_parent_indices(terms))
        rows = pa.record_batch({"key": terms.flatten(), "entries": entries})
        return rows.filter(pc.not_equal(rows["key"], ""))

    return combine_locally(
        enough, map(joined, filter(len, combine_sorted(enough, batches)))
    )


def combine_locally(
    enough: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """One row per key and block, so that a frequent key sends few rows into a shuffle."""

    def combined() -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(block)
        block.clear()
        together = rows.take(
            np.argsort(rows["key"].dictionary_encode().indices.to_numpy())
        )
        return combine_sorted(enough, [together])

    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield from combined()
            size = 0
    if block:
        yield from combined()


def combine_sorted(
    enough: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """One row per key of a stream in which equal keys are neighbours. One row is carried over."""
    carried = []
    for piece in (
        piece for batch in batches for piece in _split_batch(batch, "entries")
    ):
        keys, entries = decode_postings(pa.concat_batches([*carried, piece]))
        rows = _encode_postings(keys, _merge_entries(entries, enough)).cast(
            piece.schema
        )
        yield rows[:-1]
        carried = [rows.take([len(rows) - 1])]
    yield from carried


def common_keys(
    enough: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """From a sorted stream, a key's count per source in each language with enough documents."""
    for rows in filter(len, combine_sorted(enough, batches)):
        keys, (owners, langs, sources, doc_ids, counts) = decode_postings(rows)
        use_no = _factorize_groups(owners, langs)[1]
        documents = np.bincount(
            use_no[_factorize_groups(use_no, _dictionary_encode(doc_ids))[0]]
        )
        examples, cell_no = _factorize_groups(use_no, sources)
        numbers = (values[examples].astype(np.int32) for values in (langs, sources))
        columns = [
            keys.take(owners[examples]),
            *numbers,
            _sum_by_group(counts, cell_no),
        ]
        cells = pa.record_batch(columns, ["term", "lang_no", "source_no", "count"])
        yield cells.filter(documents[use_no[examples]] >= enough)


def decode_postings(rows: pa.RecordBatch) -> tuple[pa.Array, PostingEntries]:
    """The distinct keys in order of first appearance, and all their entries."""
    keys = rows["key"].dictionary_encode()
    packed = pa.concat_arrays([rows["entries"]])
    ends = pc.binary_length(packed).to_numpy().cumsum()
    numbers, last_bytes = varints.decode_varints(
        np.frombuffer(packed.buffers()[2], np.uint8, ends[-1])
    )
    sizes = np.diff(np.searchsorted(last_bytes[::4], ends), prepend=0)
    owners = np.repeat(keys.indices.to_numpy(), sizes)
    return keys.dictionary, PostingEntries(owners, *numbers.reshape(-1, 4).T)


def _encode_postings(keys: pa.Array, entries: PostingEntries) -> pa.RecordBatch:
    data, offsets = varints.encode_varints(np.column_stack(entries[1:]).ravel())
    firsts = np.append(0, np.bincount(entries.owners).cumsum())
    buffers = [
        None,
        pa.py_buffer(offsets[4 * firsts].astype(np.int32)),
        pa.py_buffer(data),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(keys), buffers)
    return pa.record_batch({"key": keys, "entries": packed})


def _merge_entries(entries: PostingEntries, enough: int) -> PostingEntries:
    """The entries in order of their keys, under at most ``enough`` ids per key and language."""
    owners, langs, sources, doc_ids, counts = entries
    holdings, holding_no = _factorize_groups(owners, langs, _dictionary_encode(doc_ids))
    is_first = (
        np.diff(owners[holdings], prepend=-1) | np.diff(langs[holdings], prepend=-1)
    ) != 0
    numbers = np.arange(len(holdings))
    last_named = np.maximum.accumulate(numbers * is_first) + enough - 1
    entered_as = np.minimum(numbers, last_named)[holding_no]
    examples, entry_no = _factorize_groups(entered_as, sources)
    named = holdings[entered_as[examples]]
    about = owners[named], langs[named], sources[examples], doc_ids[named]
    return PostingEntries(*about, _sum_by_group(counts, entry_no))


def _factorize_groups(*codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct combination in rising order, and each position's class."""
    joint = np.ravel_multi_index(codes, [code.max(initial=0) + 1 for code in codes])
    distinct, class_no = np.unique(joint, return_inverse=True)
    examples = np.empty(len(distinct), np.int64)
    examples[class_no] = np.arange(len(joint))
    return examples, class_no


def _sum_by_group(counts: np.ndarray, class_no: np.ndarray) -> np.ndarray:
    sums = np.zeros(class_no.max(initial=-1) + 1, np.int64)
    np.add.at(sums, class_no, counts)
    return sums


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _split_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    piece_no = pc.binary_length(batch[column]).to_numpy().cumsum() // PIECE_BYTES
    starts = np.flatnonzero(np.diff(piece_no, prepend=-1))
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
