"""Term counts per language and source, computed by tokenising each distinct chunk once.

Splitting on whitespace is cheap, and a corpus has far fewer distinct chunks than chunk occurrences.
Chunks are therefore counted per document and aggregated across the corpus. Each distinct chunk is
then tokenised, and its terms are joined back to its counts and aggregated by term.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, row_number, xxhash64

from panelcast.llm import postings
from panelcast.llm.words import or_empty
from panelcast.operators.partitioning import task_count
from panelcast.sources.outputs import materialise

# Separators are the non-letter ASCII characters; a term is a run of any other characters.
SEPARATORS = r"\x00-\x40\x5B-\x60\x7B-\x7F"
TERM_PATTERN = f"[^{SEPARATORS}]+"
GROUP_KEYS = ["lang_no", "source_no"]


class TermCounts(NamedTuple):
    """``groups`` maps each distinct (``lang``, ``source``) pair to its ``GROUP_KEYS``, with sources
    numbered from 0. ``counts`` holds the positive ``count`` for each group and ``term``.
    """

    groups: DataFrame
    counts: DataFrame


def letter_terms(chunks: pa.Array) -> pa.ListArray:
    """Split chunks into ASCII-lowercased ``TERM_PATTERN`` matches, possibly with empty strings."""
    return pc.split_pattern_regex(pc.ascii_lower(chunks), f"[{SEPARATORS}]+")


def count_terms(
    documents: DataFrame,
    min_documents: int = 10,
    tokenise: postings.Tokeniser = letter_terms,
) -> TermCounts:
    """Count the terms that occur in at least ``min_documents`` documents of their ``lang``.

    ``tokenise`` returns a list of terms for each chunk; empty terms are ignored. A null ``text``,
    ``lang`` or ``source`` is treated as an empty string, and texts are never truncated. Rows that
    share a ``doc_id``, including duplicates, count as one document for document frequency, but all
    of their term occurrences are counted. Rows with a null id count as one document per distinct
    text. Empty input produces no groups.
    """
    if min_documents < 1:
        raise ValueError(f"min_documents must be at least 1, got {min_documents}")

    def map_batches(
        df: DataFrame, func: Callable, schema: str = postings.POSTINGS_SCHEMA
    ) -> DataFrame:
        return df.mapInArrow(partial(func, min_documents), schema)

    def shuffle_and_sort(df: DataFrame) -> DataFrame:
        return df.repartition(task_count(documents), "key").sortWithinPartitions("key")

    doc_id = coalesce(col("doc_id").cast("bigint"), xxhash64("text")).alias("doc_id")
    filled_cols = (or_empty(name).alias(name) for name in ("lang", "source", "text"))
    filled_df = documents.select(doc_id, *filled_cols)
    groups = materialise(_assign_group_ids(filled_df))
    texts = filled_df.join(groups, ["lang", "source"]).select(
        "doc_id", *GROUP_KEYS, "text"
    )

    chunks = shuffle_and_sort(map_batches(texts, postings.count_chunks))
    terms = shuffle_and_sort(
        map_batches(chunks, partial(postings.join_terms, tokenise=tokenise))
    )
    counts = map_batches(terms, postings.common_keys, postings.COUNT_SCHEMA)
    return TermCounts(groups, materialise(counts))


def _assign_group_ids(df: DataFrame) -> DataFrame:
    groups = df.select("lang", "source").distinct()
    lang_no = row_number().over(Window.orderBy("lang"))
    languages = groups.select("lang").distinct().withColumn("lang_no", lang_no)
    source_no = row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    return groups.join(languages, "lang").withColumn("source_no", source_no)
