"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks."""

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelcast.operators.columns import with_columns
from panelcast.operators.partitioning import salted_join
from panelcast.operators.ranking import rank_within_groups
from panelcast.sources.outputs import materialise

# Composite key of a document. ``copy`` numbers otherwise identical rows, starting from 0.
DOCUMENT_COLUMNS = ("doc_id", "source", "size", "copy")

# Leading bits of the shuffle hash used as a bucket id, so no single sort exceeds one bucket.
RANGE_BITS = 14
# Broadcast threshold for the per-source table, and estimated row size excluding the source name.
BROADCAST_BYTES, ROW_BYTES = 16 << 20, 64
# Quotients are generated in chunks of this size, so a large source can be spread across tasks.
CLAIMS_PER_RUN = 1 << 16


@dataclass(frozen=True)
class MixPlan:
    """Mixing settings. ``budget`` is a multiple of the corpus's total token count."""

    budget: float = 1.5
    max_epochs: int = 2
    block_tokens: int = 2048
    shard_tokens: int = 1 << 24
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_tokens, self.shard_tokens) < 1
        ):
            raise ValueError(
                "The budget must not be negative, and the other settings positive."
            )


class Mix(NamedTuple):
    """The result of mixing, from per-source totals down to individual document slices.

    ``sources`` has ``source``, ``source_size`` and ``target``. ``quotas`` has ``shard``,
    ``source``, ``first_block`` and ``blocks``. ``documents`` has the ``DOCUMENT_COLUMNS`` of every
    input row. Each row of ``pieces`` assigns a document slice, ``tokens`` long and beginning at
    ``start``, to a ``shard`` for a given ``epoch``.
    """

    sources: DataFrame
    quotas: DataFrame
    documents: DataFrame
    pieces: DataFrame


def mix_sources(sizes: DataFrame, weights: DataFrame, plan: MixPlan = MixPlan()) -> Mix:
    """Mix documents (``doc_id``, ``source``, ``size``) by ``weights`` (``source``, ``weight``).

    Each source's target is split into fixed-size blocks, the last of which may be shorter. Blocks
    are allocated to shards by highest quotient, giving each shard integer quotas. Each quota is
    filled with the source's next blocks, taken from a seeded shuffle that changes every epoch. No
    document is repeated until its source is exhausted, and only a source's last sampled document
    can be truncated. Results are independent of row order and partitioning.

    Null is treated as a regular source. Null or negative sizes and missing or negative weights
    count as 0, so nothing is sampled for them. Every row is a separate document, including
    duplicate rows and rows with a shared or null id. Ties between quotients go to the source that
    sorts first. Empty input gives an empty mix.
    """
    clamped_sizes = sizes.select("doc_id", "source", _tokens(col("size")))
    documents = materialise(_with_copy_number(clamped_sizes, col("size")).drop("alike"))
    sources = materialise(_compute_source_targets(documents, weights, plan))
    block = plan.block_tokens
    blocks_per_shard = ceil(plan.shard_tokens / plan.block_tokens)
    targets = with_columns(sources, wanted="bigint(round(target))").filter("wanted > 0")
    targets = with_columns(targets, seats=f"(wanted - 1) div {block} + 1")
    n_sources, seats = targets.selectExpr("count(*)", "coalesce(sum(seats), 0)").first()
    shares = targets.withColumn("share", col("seats") / max(seats, 1))
    quotas = materialise(
        allocate_sainte_lague(shares, n_sources, seats, blocks_per_shard)
    )

    source_layout = shares.select(
        "source",
        "wanted",
        F.ceil(col("wanted") / col("source_size")).cast("int").alias("epochs"),
        (F.ceil(col("share") * blocks_per_shard) * block).alias("cell_tokens"),
    )
    shuffled = _shuffle_documents(
        _with_source_columns(documents, source_layout), plan.seed
    )
    pieces = _fill_quotas(shuffled, _join_on_source(quotas, source_layout), block)
    return Mix(sources, quotas, documents, pieces)


def count_sampled_tokens(mix: Mix) -> DataFrame:
    """Return each document with its source totals and tokens sampled (``taken``) in all epochs."""
    sampled_tokens = mix.pieces.groupBy(_document_struct()).agg(
        F.sum("tokens").alias("taken")
    )
    rows = _with_source_columns(mix.documents, mix.sources).select(
        "*", _document_struct()
    )
    return (
        rows.join(sampled_tokens, "document", "left")
        .fillna(0, "taken")
        .drop("document")
    )


def select_mixed_documents(documents: DataFrame, size: Column, mix: Mix) -> DataFrame:
    """Return each full row of ``documents`` once per epoch that samples at least half of it.

    ``size`` must compute the same row size that was used to build the mix.
    """
    epoch_tokens = mix.pieces.groupBy(_document_struct(), "epoch").agg(
        F.sum("tokens").alias("tokens")
    )
    selected = epoch_tokens.filter("2 * tokens >= document.size").select("document.*")
    repeat_counts = selected.groupBy(_duplicate_key()).agg(count("*").alias("passes"))
    keyed_rows = documents.select(
        "doc_id", "source", _tokens(size), struct("*").alias("row")
    )
    rows = _with_copy_number(keyed_rows, xxhash64(col("row").cast("string")))
    rows = rows.withColumn("copies", count("*").over(Window.partitionBy("alike")))
    # Distribute the repeats round-robin across rows with the same duplicate key.
    explode_repeats = expr(
        "explode(array_repeat(0, int((passes + copies - 1 - copy) div copies)))"
    )
    return (
        rows.join(repeat_counts, "alike").select("row", explode_repeats).select("row.*")
    )


def allocate_sainte_lague(
    shares: DataFrame, n_sources: int, seats: int, blocks_per_shard: int
) -> DataFrame:
    """Allocate ``seats`` blocks to shards by highest ``share / (2 * allocated blocks + 1)``.

    All candidate quotients are ranked, and each shard gets the next ``blocks_per_shard`` of them.
    Rounding changes the total by at most half a seat per source, so there are only slightly more
    candidates than seats.
    """
    max_blocks_expr = f"floor(share * {seats + n_sources // 2 + 1} + 0.5)"
    chunks = with_columns(
        shares, first=f"explode(sequence(0L, {max_blocks_expr}, {CLAIMS_PER_RUN}))"
    )
    chunks = chunks.select("source", "share", "first").repartition(
        seats // (16 * CLAIMS_PER_RUN) + 1
    )
    block_index_expr = f"explode(sequence(first, least(first + {CLAIMS_PER_RUN - 1}, {max_blocks_expr})))"
    quotient = col("share") / (2 * col("held") + 1)
    ranked = rank_within_groups(
        with_columns(chunks, held=block_index_expr),
        [],
        [quotient.desc(), asc_nulls_last("source")],
    )
    allocated = with_columns(
        ranked.filter(col("place") <= seats),
        shard=f"(place - 1) div {blocks_per_shard}",
    )
    quota_aggs = F.min("held").alias("first_block"), count("*").alias("blocks")
    return allocated.groupBy("shard", "source").agg(*quota_aggs)


def _tokens(size: Column) -> Column:
    return greatest(size, lit(0)).cast("bigint").alias("size")


def _with_copy_number(rows: DataFrame, order: Column) -> DataFrame:
    copy_number = row_number().over(Window.partitionBy("alike").orderBy(order)) - 1
    return rows.select("*", _duplicate_key()).withColumn("copy", copy_number)


def _duplicate_key() -> Column:
    """Build the duplicate key with a fixed type, so joins on it reuse the window's partitioning."""
    fields = struct("doc_id", "source", "size")
    return fields.cast("struct<doc_id: bigint, source: string, size: bigint>").alias(
        "alike"
    )


def _document_struct() -> Column:
    return struct(*DOCUMENT_COLUMNS).alias("document")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, plan: MixPlan
) -> DataFrame:
    """Split the budget by weight, redistributing any source's shortfall to the others by weight.

    Sources that reach their cap at a given rate of tokens per unit weight raise the rate for the
    rest. This is Newton's method on a concave function, so it converges in a few aggregations.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = _join_on_source(totals, weights, "left")
    max_tokens = col("source_size") * plan.max_epochs
    sources = materialise(
        with_columns(weighted, weight="greatest(weight, 0)", ceiling=max_tokens)
    )

    rate, next_rate = -1.0, 0.0
    while next_rate is not None and next_rate > rate:
        rate = next_rate
        is_capped = col("weight") * rate >= col("ceiling")
        capped_tokens = F.sum(when(is_capped, col("ceiling")).otherwise(0))
        remaining_budget = F.sum("source_size") * float(plan.budget) - capped_tokens
        (next_rate,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
    target = least("ceiling", col("weight") * rate)
    return sources.select("source", "source_size", target.alias("target"))


def _shuffle_documents(sizes: DataFrame, seed: int) -> DataFrame:
    """Shuffle documents per source and epoch, adding a token ``offset`` that runs across epochs."""
    rows = with_columns(
        sizes.filter("size > 0"), epoch="explode(sequence(0, epochs - 1))"
    )
    rows = with_columns(
        rows, draw=xxhash64(lit(seed), "epoch", "doc_id", "size", "copy")
    )
    rows = with_columns(rows, stretch=shiftright("draw", 64 - RANGE_BITS))
    bucket_keys = ["epoch", "stretch"]
    bucket_sizes = rows.groupBy("source", *bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("source").orderBy(*bucket_keys)
    ) - col("size")
    rows = _join_on_source(
        rows,
        bucket_sizes.select("source", *bucket_keys, bucket_offset.alias("ahead")),
        also=bucket_keys,
    )
    bucket_window = Window.partitionBy("source", *bucket_keys).orderBy(
        "draw", "doc_id", "size", "copy"
    )
    return rows.withColumn(
        "offset", col("ahead") + F.sum("size").over(bucket_window) - col("size")
    )


def _fill_quotas(shuffled: DataFrame, quotas: DataFrame, block: int) -> DataFrame:
    """Range-join documents to quotas, using an equi-join on bins about one quota long."""

    def explode_bins(rows: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
        bins_expr = (
            f"sequence({start_expr} div cell_tokens, ({end_expr} - 1) div cell_tokens)"
        )
        return with_columns(rows, cell=f"explode({bins_expr})")

    quota_end_expr = f"least((first_block + blocks) * {block}, wanted)"
    quota_ranges = with_columns(
        quotas, low=f"first_block * {block}", high=quota_end_expr
    )
    quota_ranges = explode_bins(quota_ranges, "low", "high").select(
        "source", "cell", "shard", "low", "high"
    )
    overlaps = _join_on_source(
        explode_bins(shuffled, "offset", "offset + size"), quota_ranges, also=["cell"]
    )
    overlaps = with_columns(
        overlaps, low="greatest(low, offset)", high="least(high, offset + size)"
    )
    overlaps = overlaps.filter("low < high AND low div cell_tokens = cell")
    slice_exprs = "low - offset AS start", "high - low AS tokens"
    return overlaps.selectExpr("shard", *DOCUMENT_COLUMNS, "epoch", *slice_exprs)


def _with_source_columns(documents: DataFrame, per_source: DataFrame) -> DataFrame:
    """Add per-source columns with a broadcast or salted join to avoid skew from large sources."""
    row_bytes = coalesce(octet_length("source"), lit(0)) + ROW_BYTES
    if (per_source.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return _join_on_source(documents, broadcast(per_source))
    lookup = _with_source_key(per_source).drop("source")
    return salted_join(
        _with_source_key(documents), lookup, "source_key", "doc_id"
    ).drop("source_key")


def _join_on_source(
    rows: DataFrame, other: DataFrame, how: str = "inner", also: list[str] | None = None
) -> DataFrame:
    join_keys = ["source_key", *(also or [])]
    return (
        _with_source_key(rows)
        .join(_with_source_key(other).drop("source"), join_keys, how)
        .drop("source_key")
    )


def _with_source_key(rows: DataFrame) -> DataFrame:
    """Add a null-safe join key for ``source``, since nulls compare equal inside a struct."""
    return rows.withColumn("source_key", struct("source"))
