"""Divergence between the term distributions of the sources within each language.

Distributions are smoothed, stored in fixed point (parts per billion), and compared by triangular
discrimination, the sum of (p - q)^2 / (p + q). All arithmetic is on integers, so results are
reproducible regardless of corpus size or execution order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
)

from panelcast.llm.term_counts import GROUP_KEYS, TermCounts
from panelcast.operators.columns import with_columns
from panelcast.sources.outputs import materialise

FIXED_POINT_SCALE = 1_000_000_000

# Each tile compares two blocks of TILE_SOURCES sources on roughly TILE_TERMS terms.
TILE_SOURCES, TILE_TERMS = 64, 256
PAIR_SCHEMA = "lang string, source string, item string, value bigint"


def source_divergence(
    term_counts: TermCounts, smoothing: int = 2, top_terms: int = 10
) -> DataFrame:
    """Return ``item``, ``value`` and 1-based ``rank`` per ``lang``, ``source`` and ``part``.

    - ``pair``: every other source in the language, with the divergence over the full vocabulary.
    - ``term``: the source's ``top_terms`` most over-represented terms relative to its language,
      among those it uses.

    ``smoothing`` is added to every count, so a source with no terms has a uniform distribution, and
    a language with no terms has zero divergence. Rows are ranked by descending value, with ties
    broken by item in UTF-8 order. Single-source languages have no pairs; no groups yields no rows.
    """
    if smoothing < 1:
        raise ValueError(f"smoothing must be at least 1, got {smoothing}")

    def smoothed_prob(count_expr: str, total_expr: str) -> Column:
        # The product overflows a bigint once a term has ten billion occurrences.
        scaled = (
            f"CAST({count_expr} + {smoothing} AS decimal(20, 0)) * {FIXED_POINT_SCALE}"
        )
        return expr(
            f"1 + ({scaled}) div greatest({total_expr} + {smoothing} * n_terms, 1)"
        )

    groups = materialise(
        _with_totals(term_counts).withColumn("unseen", smoothed_prob("0", "total"))
    )
    term_probs = with_columns(
        term_counts.counts.join(groups, GROUP_KEYS), p=smoothed_prob("count", "total")
    )
    lang_count = F.sum("count").over(Window.partitionBy("lang", "term"))
    with_lang_probs = with_columns(
        with_columns(term_probs, lang_count=lang_count),
        q=smoothed_prob("lang_count", "lang_total"),
    )
    overrepresented = with_lang_probs.filter("p > q").selectExpr(
        "lang", "source", "term AS item", "(p - q) * (p - q) div (p + q) AS value"
    )
    ranked_terms = _rank_items(overrepresented, "term").filter(col("rank") <= top_terms)
    return _rank_items(_pairwise_divergence(term_probs, groups), "pair").union(
        ranked_terms
    )


def compare_tile(tile: pa.Table) -> pa.Table:
    """Compute a tile's partial divergence for each pair of its ``low`` and ``high`` sources.

    A row with a null ``term`` holds its source's probability for unseen terms. The first shard
    counts the whole vocabulary as unseen, and every tile then corrects that for its own terms.
    """
    is_term = tile["term"].is_valid()
    term_rows = tile.filter(is_term)
    sources = tile.filter(tile["term"].is_null()).sort_by("source_no")
    source_ids = sources["source_no"].to_numpy()
    unseen_probs = sources["p"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    probs = np.repeat(unseen_probs[:, None], len(terms.dictionary), axis=1)
    source_idx = np.searchsorted(source_ids, term_rows["source_no"].to_numpy())
    probs[source_idx, terms.indices.to_numpy()] = term_rows["p"].to_numpy()

    metadata = sources.slice(0, 1).to_pylist()[0]
    blocks = sources["block"].to_numpy()
    low = np.flatnonzero(blocks == metadata["low"])
    high = np.flatnonzero(blocks == metadata["high"])
    unseen_weight = metadata["n_terms"] * (metadata["shard"] == 0) - len(
        terms.dictionary
    )
    divergences = unseen_weight * _triangular_discrimination(
        unseen_probs[low, None], unseen_probs[high]
    )
    divergences += [
        _triangular_discrimination(probs[i], probs[high]).sum(axis=1) for i in low
    ]
    left_idx, right_idx = np.nonzero(low[:, None] < high)
    left = sources.take(low[left_idx])
    right = sources.take(high[right_idx])
    columns = [
        left["lang"],
        left["source"],
        right["source"],
        divergences[left_idx, right_idx],
    ]
    return pa.table(columns, ["lang", "source", "item", "value"])


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _with_totals(term_counts: TermCounts) -> DataFrame:
    """Add each group's ``total`` and its language's total, vocabulary size and source count."""
    groups, counts = term_counts
    totals = counts.groupBy(GROUP_KEYS).agg(F.sum("count").alias("total"))
    by_language = counts.join(groups, GROUP_KEYS).groupBy("lang")
    vocab_sizes = by_language.agg(count_distinct("term").alias("n_terms"))
    group_stats = (
        groups.join(totals, GROUP_KEYS, "left")
        .join(vocab_sizes, "lang", "left")
        .fillna(0)
    )
    lang_window = Window.partitionBy("lang")
    return group_stats.withColumns(
        {
            "lang_total": F.sum("total").over(lang_window),
            "n_sources": count("*").over(lang_window),
        }
    )


def _pairwise_divergence(term_probs: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum divergences over bounded-size tiles to avoid one row per source pair and term."""
    n_shards_expr = f"(n_terms div {TILE_TERMS} + 1)"
    metadata_cols = "lang", "source_no", "n_sources", "n_terms"
    terms = term_probs.selectExpr(
        *metadata_cols, "term", "p", f"pmod(xxhash64(term), {n_shards_expr}) AS shard"
    )
    all_shards_expr = f"explode(sequence(0, {n_shards_expr} - 1)) AS shard"
    sources = groups.selectExpr(
        *metadata_cols, "source", "unseen AS p", all_shards_expr
    )
    rows = terms.unionByName(sources, allowMissingColumns=True).filter("n_sources > 1")
    rows = with_columns(rows, block=f"source_no div {TILE_SOURCES}")
    rows = with_columns(
        rows, other=f"explode(sequence(0, (n_sources - 1) div {TILE_SOURCES}))"
    )
    tiled = with_columns(rows, low="least(block, other)", high="greatest(block, other)")
    tiles = tiled.drop("n_sources", "other").groupBy("lang", "shard", "low", "high")
    partial_sums = tiles.applyInArrow(compare_tile, PAIR_SCHEMA)
    pairs = partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )
    symmetric_expr = "stack(2, source, item, item, source) AS (source, item)"
    return pairs.selectExpr("lang", symmetric_expr, "value")


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank_window = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    rank = row_number().over(rank_window).alias("rank")
    return df.select("lang", "source", lit(part).alias("part"), "item", "value", rank)
