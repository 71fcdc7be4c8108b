"""Best-fit packing of documents into training sequences of several allowed lengths."""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from panelcast.operators.columns import with_columns
from panelcast.operators.ranking import rank_within_groups
from panelcast.sources.outputs import materialise

# Training cost of each allowed sequence length, in tokens: a fixed overhead, the length itself and
# a quadratic attention term. A length of 2,048 has the lowest cost per token.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}

PIECE_COLUMNS = ["doc_id", "copy", "start", "tokens"]
PLACEMENT_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, tokens bigint,"
    " sequence_id bigint, position bigint, sequence_tokens bigint, capacity bigint"
)


def pack_sequences(
    sizes: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_group: int = 20_000,
) -> DataFrame:
    """Pack documents (``doc_id``, ``size``) into sequences whose lengths are the keys of ``costs``.

    Only documents that exceed the maximum length are split, into full pieces and a remainder.
    Pieces are hash-partitioned into groups of about ``pieces_per_group``, and each group is packed
    by one task. Results are independent of row order and partitioning, as ties in size are broken
    by id.

    Returns one row per piece: ``tokens`` tokens of ``doc_id``, beginning at ``start``, are placed
    at ``position`` in ``sequence_id``, which uses ``sequence_tokens`` of its ``capacity``.
    Duplicate rows and rows with null ids are all packed, and are distinguished by ``copy``. Sizes
    that are null or below 1 produce no pieces, and empty input gives empty output.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "Give at least one length; lengths and costs must be positive."
        )
    max_length = max(costs)
    rows = sizes.selectExpr("bigint(doc_id) AS doc_id", "bigint(size) AS size")
    rows = materialise(rows.groupBy("doc_id", "size").count()).filter("size > 0")
    rows = with_columns(rows, copy="explode(sequence(0, count - 1))")
    rows = with_columns(rows, start=f"explode(sequence(0, size - 1, {max_length}))")
    pieces = with_columns(rows, tokens=f"least(size - start, {max_length})").select(
        PIECE_COLUMNS
    )
    num_groups = max(ceil(pieces.count() / pieces_per_group), 1)

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "copy", "start")]
        group = group.sort_by([("tokens", "descending"), *tie_breakers])
        bins, positions, loads = map(
            np.array, pack_best_fit(group["tokens"].to_pylist(), costs)
        )
        return pa.table(
            {
                **{name: group[name] for name in PIECE_COLUMNS},
                "sequence_id": bins * num_groups + key[0].as_py(),
                "position": positions,
                "sequence_tokens": loads[bins],
                "capacity": np.array(
                    [choose_sequence_length(load, costs) for load in loads.tolist()]
                )[bins],
            }
        )

    partitioned = pieces.withColumn(
        "group", pmod(xxhash64(*PIECE_COLUMNS), lit(num_groups))
    )
    return partitioned.groupBy("group").applyInArrow(pack_group, PLACEMENT_SCHEMA)


def build_training_sequences(
    documents: DataFrame,
    tokens: Column | str,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
) -> DataFrame:
    """Pack the documents' ``tokens`` arrays, of any element type, and assemble the sequences.

    Returns one row per sequence with its ``sequence_id``, ``capacity`` and unpadded ``tokens``,
    plus the ``doc_ids`` and start ``positions`` of its pieces for attention masks. Every row is
    packed with its own tokens, even if it is a duplicate or its id is null or not unique. Null or
    empty arrays are skipped. Otherwise, the behaviour matches ``pack_sequences``.
    """
    token_array = (col(tokens) if isinstance(tokens, str) else tokens).alias("whole")
    distinct_docs = (
        documents.select("doc_id", token_array).groupBy("doc_id", "whole").count()
    )
    identity = "struct(doc_id, xxhash64(whole) AS content)"
    keyed_docs = materialise(
        with_columns(distinct_docs, identity=identity, size="array_size(whole)")
    )
    # Ids may not be unique, so each token array is packed under a surrogate key.
    ranked = materialise(
        rank_within_groups(
            keyed_docs.select("identity", "size", "count"), [], ["identity"]
        )
    )
    sizes = ranked.selectExpr("place AS doc_id", "size", "explode(sequence(1, count))")
    pieces = (
        pack_sequences(sizes, costs)
        .withColumnRenamed("doc_id", "place")
        .join(ranked.select("place", "identity"), "place")
        .join(keyed_docs, "identity")
    )
    piece = expr(
        "struct(position, doc_id, slice(whole, int(start) + 1, int(tokens)) AS tokens)"
    )
    sorted_pieces = sort_array(collect_list(piece)).alias("pieces")
    return (
        pieces.groupBy("sequence_id", "capacity")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "capacity",
            "flatten(pieces.tokens) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.position AS positions",
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each item's bin, its position in that bin, and the load of each bin.

    Each item goes into the bin it leaves with the least free space, regardless of bin length. If
    none fits, a new bin is opened, using the length with the lowest cost per token that the
    remaining items could fill.
    """
    bins, positions, loads = [], [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_idx = bisect_left(free_spaces, size)
        if best_fit_idx < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx], bins_by_free_space[free_space]
        else:
            valid_lengths = (length for length in costs if length >= size)
            _, free_space = min(
                (costs[length] / min(length, remaining_tokens), length)
                for length in valid_lengths
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if new_free_space := free_space - size:
            if new_free_space not in bins_by_free_space:
                insort(free_spaces, new_free_space)
            bins_by_free_space.setdefault(new_free_space, []).append(bin_id)
    return bins, positions, loads


def choose_sequence_length(load: int, costs: Mapping[int, float]) -> int:
    """Return the cheapest allowed length that fits ``load`` tokens; ties go to the shorter."""
    return min((cost, length) for length, cost in costs.items() if length >= load)[1]
