"""Join and sampling helpers with bounded memory use, regardless of corpus size or key skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from panelcast.llm.words import or_empty
from panelcast.operators.partitioning import NUM_SALTS
from panelcast.sources.outputs import materialise

# Maximum number of keys (about 100 MB in memory) to broadcast to avoid shuffling the texts.
MAX_BROADCAST_ROWS = 1_000_000


def with_group_totals(
    rows: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates like a window, without moving a key's rows to one partition.

    Aggregates are combined map-side and replicated to each salt present in the key's rows, so a
    hot key is spread over many tasks. Rows with a null key are dropped.
    """
    salted = rows.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)).cast("smallint")
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(key).agg(collect_set("salt").alias("salt"), *agg_exprs)
    return salted.join(groups.withColumn("salt", explode("salt")), [key, "salt"]).drop(
        "salt"
    )


def broadcast_if_small(materialised_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if it has few enough rows."""
    count = materialised_df.count()
    if count == 0:
        # Lets the optimiser eliminate the join, along with any scan that only feeds it.
        return materialised_df.filter(lit(False))
    return (
        broadcast(materialised_df) if count <= MAX_BROADCAST_ROWS else materialised_df
    )


def row_key() -> Column:
    """Build a composite row key from the nullable ``doc_id`` and a hash of the text."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(or_empty("text")).alias("text_hash")).alias(
        "row_key"
    )


def select_kept_rows(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``documents`` for each ``row_key`` that ``keep_flags`` marks as ``kept``.

    ``keep_flags`` must have a row for every row of ``documents``. The selection is deterministic.
    """
    key_stats = keep_flags.groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialise(key_stats.filter("NOT kept OR rows > 1"))
    keyed = documents.select(row_key(), struct("*").alias("row"))
    unaffected = keyed.join(
        broadcast_if_small(affected_keys.select("row_key")), "row_key", "left_anti"
    )
    duplicates = keyed.join(
        broadcast_if_small(affected_keys.filter("kept").select("row_key")),
        "row_key",
        "left_semi",
    )
    dedup_window = Window.partitionBy("row_key").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = duplicates.withColumn(
        "turn", row_number().over(dedup_window)
    ).filter("turn = 1")
    return unaffected.union(deduplicated.drop("turn")).select("row.*")


def bounded_sample(rows: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows using a seeded hash of their values."""
    sample_key = xxhash64(lit(seed), *rows.columns) / 2.0**64 + 0.5
    distinct_rows = rows.distinct()
    # Pre-filter to keep the final sort small, oversampling so that enough rows remain.
    prefiltered = distinct_rows.filter(
        sample_key <= (2 * max_rows + 100) / max(distinct_rows.count(), 1)
    )
    return prefiltered.orderBy(sample_key).limit(max_rows)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct ``labels`` rows and join one ``text`` on ``doc_id``."""
    sample = bounded_sample(labels, max_rows, seed)
    texts = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return texts.groupBy(*labels.columns).agg(F.min("text").alias("text"))
