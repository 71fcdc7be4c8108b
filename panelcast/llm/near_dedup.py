"""Near-duplicate detection using fast similarity sketching, LSH banding and exact verification.

Texts whose sketches match in a band share a bucket. Buckets are never expanded into pairs:

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each bucket's most central member is its pivot, and buckets with the same pivot form a
   neighbourhood. Comparing each member with the pivot clusters any number of near duplicates into
   one family in linear time.
3. Neighbourhoods that still contain several families are resolved exactly. In large neighbourhoods,
   members that provably match no other family are pruned before their texts are shuffled, which
   excludes texts that only share a passage or a template. The rest are compared in tiles of bounded
   size, skipping comparisons within the largest family.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.components import connected_components
from panelcast.llm.frames import (
    select_kept_rows,
    broadcast_if_small,
    row_key,
    with_group_totals,
)
from panelcast.llm.set_filters import find_shared_shingles, find_similarity_candidates
from panelcast.llm.similarity import LINK_SCHEMA, SET_SCHEMA, SKETCH_SCHEMA, Similarity
from panelcast.llm.words import or_empty
from panelcast.operators.columns import with_columns
from panelcast.operators.partitioning import salted_join
from panelcast.sources.outputs import materialise

# Target shingles per block. Each text counts as at least MIN_LOAD, which also caps texts per block.
BLOCK_SHINGLES = 1 << 18
MIN_LOAD = 1 << 9
# Long, repetitive texts have few distinct shingles, so their load is estimated from byte length.
BYTES_PER_SHINGLE = 8


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents transitively by ``text`` similarity, keeping each smallest ``doc_id``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row. Texts are never
    truncated. A null text or one without words has an empty shingle set and matches nothing.
    Duplicate rows are all returned with the same result, rows that share an id are evaluated on
    their own texts, null ids sort last, and empty input gives empty output.
    ``block_shingles`` controls the work per task and does not affect the result.
    """
    return _flag_duplicates(documents, similarity, block_shingles).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, deduplicated and with all columns."""
    return select_kept_rows(
        documents, _flag_duplicates(documents, similarity, BLOCK_SHINGLES)
    )


def _flag_duplicates(
    documents: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    rows = documents.select(row_key(), or_empty("text").cast("binary").alias("text"))
    raw_sketches = rows.mapInArrow(similarity.sketch, SKETCH_SCHEMA)
    # Ids may be duplicated or null, so links use surrogate node ids, made stable by materialising.
    sketches = materialise(
        raw_sketches.withColumn("node", monotonically_increasing_id())
    )
    load = expr(f"greatest(size, text_bytes div {BYTES_PER_SHINGLE}, {MIN_LOAD})")
    distinct_sets = sketches.groupBy("digest", "size").agg(
        F.min("node").alias("node"),
        min_by(load, "node").alias("load"),
        first("buckets").alias("buckets"),
        expr("min(struct(row_key.doc_id IS NULL, row_key)) AS first_row"),
    )
    members = _build_neighbourhoods(distinct_sets, block_shingles)
    candidate_keys = sketches.select("row_key", "node").join(
        members, "node", "left_semi"
    )
    candidates = rows.join(
        broadcast_if_small(materialise(candidate_keys)), "row_key"
    ).select("node", "text")
    texts = materialise(candidates.dropDuplicates(["node"]))

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        by_tile = tiles.join(texts, "node").groupBy("tile")
        return materialise(
            by_tile.applyInArrow(lambda tile: similarity.link(tile), LINK_SCHEMA)
        )

    pivot_links = verify_tiles(_build_pivot_tiles(members))
    unresolved = _get_unresolved_members(members, pivot_links)
    unresolved = _prune_isolated_members(unresolved, texts, similarity, block_shingles)
    links = pivot_links.union(
        verify_tiles(_build_family_tiles(unresolved, block_shingles))
    )
    roots = connected_components(links.select("node", "partner"))

    components = with_columns(
        distinct_sets.join(roots, "node", "left"), root="coalesce(root, node)"
    )
    components = materialise(components.select("digest", "node", "root", "first_row"))
    leaders = with_group_totals(
        components, "root", "node", leader=F.min("first_row")["row_key"]
    )
    labelled = salted_join(
        sketches, leaders.select("digest", "leader"), "digest", "node"
    )
    return with_columns(labelled, leader="if(size = 0, row_key, leader)").selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "row_key = leader AS kept",
        "row_key",
    )


def _block_count(load: Column, block_shingles: int) -> Column:
    return ceil(load / block_shingles)


def _assign_block(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _build_neighbourhoods(distinct_sets: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per ``pivot`` and text in its buckets, including the pivot itself.

    A text's centrality is the total size of its shared buckets. Among near duplicates, the most
    central text is the one closest to the original. It becomes the pivot of all its buckets, so few
    pairs need to be verified.
    """
    bucketed = distinct_sets.select(
        "node", "size", "load", explode("buckets").alias("bucket")
    )
    shared = with_group_totals(bucketed, "bucket", "node", members=count("*"))
    shared = shared.filter("members > 1")
    centrality = F.sum("members").over(Window.partitionBy("node"))
    scored = materialise(shared.withColumn("centrality", centrality).drop("members"))
    pivot = max_by("node", struct("centrality", "node"))
    members = (
        with_group_totals(scored, "bucket", "node", pivot=pivot)
        .drop("bucket")
        .distinct()
    )
    totals = {
        "blocks": _block_count(F.sum("load"), block_shingles),
        "least_size": F.min("size"),
    }
    return materialise(with_group_totals(members, "pivot", "node", **totals))


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each pivot, as the probe, with one block of its neighbourhood."""
    is_pivot = col("node") == col("pivot")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(is_pivot, all_blocks).otherwise(array(_assign_block("blocks")))
    return members.withColumn("block", explode(blocks)).selectExpr(
        "xxhash64(pivot, block) AS tile",
        "node",
        "node AS family",
        "centrality",
        "node = pivot AS probe",
    )


def _get_unresolved_members(members: DataFrame, pivot_links: DataFrame) -> DataFrame:
    """Return non-pivot members and their ``family`` for neighbourhoods with several families."""
    best_pivot = max_by("partner", struct("centrality", "partner"))
    families = pivot_links.groupBy("node").agg(best_pivot.alias("family"))
    non_pivots = members.filter("node <> pivot").join(families, "node", "left")
    non_pivots = non_pivots.withColumn("family", coalesce("family", "node"))
    non_pivots = with_group_totals(
        non_pivots, "pivot", "node", mixed=F.min("family") < F.max("family")
    )
    return materialise(non_pivots.filter("mixed").drop("mixed"))


def _prune_isolated_members(
    members: DataFrame, texts: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Prune members of large neighbourhoods that provably match no other family in them.

    The first filter is an upper bound on similarity. The best possible match contains all of the
    text's shingles that occur in other families, and is as small as that overlap and the
    neighbourhood's minimum set size allow. If several blocks still remain outside the largest
    family, each text in them must also pass ``find_similarity_candidates``.
    """
    multi_block = members.filter("blocks > 1")
    if multi_block.isEmpty():
        return members
    member_texts = multi_block.select("node", "family").distinct().join(texts, "node")
    shingle_sets = materialise(
        member_texts.mapInArrow(similarity.list_shingles, SET_SCHEMA)
    )
    shared_counts = (
        find_shared_shingles(shingle_sets)
        .groupBy("node")
        .agg(count("*").alias("in_common"))
    )
    min_union_size = "size + greatest(least_size - in_common, 0)"
    may_match = f"100 * in_common >= {similarity.percent} * ({min_union_size})"
    candidates = materialise(
        multi_block.join(shared_counts, "node").filter(may_match).drop("in_common")
    )

    layouts = materialise(
        _compute_block_layouts(candidates, block_shingles).filter("outer_blocks > 1")
    )
    if layouts.count():
        oversized = salted_join(candidates, layouts, "pivot", "node")
        probe_flags = oversized.groupBy("node").agg(
            expr("bool_or(family <> largest) AS probe")
        )
        matched = find_similarity_candidates(
            shingle_sets.join(probe_flags, "node"), similarity.percent
        )
        isolated = materialise(
            probe_flags.filter("probe").join(matched, "node", "left_anti")
        )
        candidates = candidates.join(isolated, "node", "left_anti")
    return members.filter("blocks = 1").unionByName(candidates)


def _compute_block_layouts(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return each neighbourhood's ``largest`` family and the block counts inside and outside it."""
    families = members.groupBy("pivot", "family").agg(F.sum("load").alias("load"))
    return families.groupBy("pivot").agg(
        max_by("family", struct("load", "family")).alias("largest"),
        _block_count(F.sum("load") - F.max("load"), block_shingles).alias(
            "outer_blocks"
        ),
        _block_count(F.max("load"), block_shingles).alias("inner_blocks"),
    )


def _build_family_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build two-block tiles comparing members outside the largest family with their neighbourhood.

    Those members fill the first blocks and probe every later block. Probes in the same tile are
    also compared with each other, so no block needs to be paired with itself.
    """
    layouts = _compute_block_layouts(members, block_shingles)
    outer = col("outer_blocks")
    inner = col("inner_blocks")
    is_outer = col("family") != col("largest")
    block = when(is_outer, _assign_block(outer)).otherwise(outer + _assign_block(inner))
    target_blocks = sequence(lit(0), when(is_outer, outer + inner).otherwise(outer) - 1)
    with_layout = salted_join(members, layouts.filter(outer > 0), "pivot", "node")
    block_pairs = with_layout.withColumn("block", block).withColumn(
        "other", explode(target_blocks)
    )
    return block_pairs.filter("block <> other").selectExpr(
        "xxhash64(pivot, least(block, other), greatest(block, other)) AS tile",
        "node",
        "family",
        "centrality",
        "block < other AS probe",
    )
