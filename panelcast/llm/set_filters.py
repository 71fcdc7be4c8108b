"""Set-similarity filters that rule out matches across families without reading the text.

``shingle_sets`` has a ``node``, its ``family``, its hashed ``shingles`` and their ``parities``: a
bitmap in which each shingle toggles one bit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count_if, desc, explode, expr, row_number

from panelcast.llm.frames import with_group_totals
from panelcast.llm.similarity import PARITY_WORDS
from panelcast.operators.columns import with_columns
from panelcast.sources.outputs import materialise

# Sets that share a shingle are compared in tiles with about this many sets on each side.
SETS_PER_TILE = 4096


def find_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return a row per ``node`` and ``shingle`` that also occurs in another family.

    ``holders`` is the number of sets that contain the shingle.
    """
    shingles = shingle_sets.select(
        "node", "family", explode("shingles").alias("shingle")
    )
    totals = {"common": F.min("family") < F.max("family"), "holders": F.count("*")}
    return with_group_totals(shingles, "shingle", "node", **totals).filter("common")


def find_similarity_candidates(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each ``probe`` node that may be ``percent`` similar to a set in another family.

    Applies a prefix filter, as similar sets must share one of their rarest shingles (Chaudhuri et
    al., 2006), and a bitmap filter, as sets differ in at least as many shingles as parity bits
    (Sandes et al., 2020). The semi join stops at the first match, so pairs are never enumerated.
    """
    by_frequency = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    # "reach" is an upper bound on the overlap with a set that has none of the rarer shingles.
    ranked = find_shared_shingles(shingle_sets).withColumn(
        "reach", row_number().over(by_frequency)
    )
    parity_words = {f"word_{i}": f"parities[{i}]" for i in range(PARITY_WORDS)}
    metadata = with_columns(
        shingle_sets, size="bigint(array_size(shingles))", **parity_words
    ).drop("shingles", "parities")
    prefixes = ranked.select("node", "shingle", "reach").join(metadata, "node")
    prefixes = materialise(prefixes.filter(f"100 * reach >= {percent} * size"))

    set_counts = {"n_rows": count_if("probe"), "n_columns": F.count("*")}
    grid_dims = {
        name: ceil(count / SETS_PER_TILE) for name, count in set_counts.items()
    }
    with_grid = with_group_totals(prefixes, "shingle", "node", **grid_dims).filter(
        "n_rows > 0"
    )
    hash_block = "pmod(xxhash64(node), {})".format
    all_blocks = "explode(sequence(0L, {} - 1))".format
    probes = with_columns(
        with_grid.filter("probe"),
        row=hash_block("n_rows"),
        column=all_blocks("n_columns"),
    )
    targets = with_columns(
        with_grid, row=all_blocks("n_rows"), column=hash_block("n_columns")
    )

    hamming_distance = " + ".join(
        f"bit_count(a.{word} ^ b.{word})" for word in parity_words
    )
    join_condition = f"""
        a.shingle = b.shingle AND a.row = b.row AND a.column = b.column AND a.family <> b.family
        AND {100 + percent}L * least(a.reach, b.reach) >= {percent} * (a.size + b.size)
        AND {100 + percent} * ({hamming_distance}) <= {100 - percent} * (a.size + b.size)"""
    matched = probes.alias("a").join(
        targets.alias("b"), expr(join_condition), "left_semi"
    )
    return matched.select("node").distinct()
