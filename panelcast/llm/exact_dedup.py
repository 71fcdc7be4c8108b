"""Exact duplicates by skew-safe combining, in built-in expressions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    sha2,
    xxhash64,
)

from panelcast.llm.frames import select_kept_rows, row_key
from panelcast.llm.words import lower_ascii, or_empty
from panelcast.operators.columns import with_columns
from panelcast.sources.outputs import materialise

NUM_SALTS = 256


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Group the rows whose normalised ``text`` is identical; the largest ``doc_id`` stays.

    Copies are combined in three stages: within each input partition, then within each of the
    ``salts``, which follow from the ids, then across salts. A stage passes on only a text's largest
    id and its count, and the verdicts go back to the rows salt by salt. Every stage compares the
    text itself, so a digest collision merges nothing.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every row. A null
    text equals the empty one, and texts of any length are compared whole. A repeated row counts and
    is returned each time, and exactly one row of a group is ``kept``. Rows that share an id are
    judged by their own texts, a null id is the smallest, and no rows give no rows.
    """
    return _flag_duplicates(documents, normalise, digest, salts).drop("row_key")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, with all their columns."""
    return select_kept_rows(
        documents, _flag_duplicates(documents, lower_ascii, sha256, NUM_SALTS)
    )


def _flag_duplicates(
    documents: DataFrame, normalise: Callable, digest: Callable, salts: int
) -> DataFrame:
    salt = pmod(xxhash64("doc_id"), lit(salts)).alias("salt")
    content = normalise(or_empty("text")).alias("content")
    rows = documents.select("doc_id", row_key(), salt, content)
    rows = rows.withColumn("digest", digest(col("content")))

    # The partial step of this aggregate is the local stage.
    by_salt = rows.groupBy("digest", "salt", "content")
    merged = by_salt.agg(F.max("doc_id").alias("winner"), count("*").alias("copies"))
    merged = merged.withColumn(
        "digest_size", F.sum("copies").over(Window.partitionBy("digest"))
    )
    across_salts = Window.partitionBy("digest", "content")
    combined = with_columns(
        merged,
        keep_id=F.max("winner").over(across_salts),
        group_size=F.sum("copies").over(across_salts),
    )
    # A verdict has to name its text only where another text has the same digest.
    named = with_columns(
        combined, only_for="if(group_size < digest_size, content, NULL)"
    )
    verdicts = materialise(
        named.select("digest", "salt", "keep_id", "group_size", "only_for")
    )

    judged = rows.join(verdicts, ["digest", "salt"])
    if verdicts.filter("only_for IS NOT NULL").count():
        judged = judged.filter("only_for IS NULL OR only_for = content")
    in_salt = Window.partitionBy("digest", "salt", "only_for").orderBy(desc("row_key"))
    kept = col("doc_id").eqNullSafe(col("keep_id")) & (row_number().over(in_salt) == 1)
    return judged.select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "digest", "row_key"
    )
