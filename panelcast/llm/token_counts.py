"""Token counts per field or section, attributed from a single encoding of the whole document.

Tokens can cross section boundaries, so encoding sections separately would not add up to the token
count that a model sees.
"""

from collections.abc import Iterator, Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    greatest,
    lit,
    regexp_extract,
    struct,
    substring_index,
)

from panelcast.llm.tokenizer_files import TokenizerFile
from panelcast.llm.words import or_empty

COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "n_crossing": pa.int64(),
        "n_outside": pa.int64(),
        "section_tokens": pa.map_(pa.string(), pa.float64()),
    }
)
COUNTS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_crossing bigint, n_outside bigint,"
    " section_tokens map<string, double>"
)
PROSE_SECTIONS = ("lead", "body", "closing")


class BoundaryRule(StrEnum):
    """How to attribute a token that overlaps several sections. Ties go to the first one listed."""

    FIRST = "first"  # Assign to the section whose overlap starts earliest.
    MAJORITY = "majority"  # Assign to the section with the largest character overlap.
    PROPORTIONAL = (
        "proportional"  # Split across sections in proportion to character overlap.
    )


def section(name: str, start: Column, end: Column) -> Column:
    """Build a struct for the named span ``[start, end)``, in zero-based code point offsets."""
    bounds = start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
    return struct(lit(name).alias("name"), *bounds)


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field. Null fields are treated as empty."""
    start, sections = lit(0), []
    for name in fields:
        end = start + F.length(or_empty(name))
        sections.append(section(name, start, end))
        start = end + len(separator)
    return concat_ws(separator, *map(or_empty, fields)), array(*sections)


def prose_sections(text: Column | str) -> Column:
    """Split a text into ``lead``, ``body`` and ``closing`` sections.

    ``lead`` is the first sentence and the whitespace character after it; ``closing`` is the last
    line.
    """
    text = or_empty(text)
    length = F.length(text)
    lead_end = F.length(regexp_extract(text, r"(?s)\A.*?(?:[.!?]\s|\n|\z)", 0))
    body_end = greatest(lead_end, length - F.length(substring_index(text, "\n", -1)))
    boundaries = lit(0), lead_end, body_end, length
    return array(*map(section, PROSE_SECTIONS, boundaries, boundaries[1:]))


def count_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer: TokenizerFile,
    rule: BoundaryRule = BoundaryRule.MAJORITY,
    text: Column | str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``section_tokens`` (counts by section name).

    ``sections`` is an array of ``section`` structs, which may be unordered, overlap, leave gaps and
    share names. ``n_crossing`` counts tokens that overlap several sections and are attributed by
    ``rule``; ``n_outside`` counts tokens that overlap none. The section counts and ``n_outside``
    always sum to ``n_tokens``.

    Texts are never truncated, and a null text is treated as empty. Sections that are null or have a
    null field are ignored. Rows are processed independently, so null ids and duplicate rows pass
    through, and empty input produces empty output.
    """
    rule = BoundaryRule(rule)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in batches:
            rows = [
                attribute_tokens(
                    *encode(doc_text.as_py()), doc_sections.as_py() or [], rule
                )
                for doc_text, doc_sections in zip(batch["text"], batch["sections"])
            ]
            yield pa.RecordBatch.from_pylist(rows, COUNTS_ARROW_SCHEMA).add_column(
                0, "doc_id", batch["doc_id"]
            )

    def is_complete(span: Column) -> Column:
        return (
            span["name"].isNotNull()
            & span["start"].isNotNull()
            & span["end"].isNotNull()
        )

    return documents.select(
        col("doc_id").cast("bigint"),
        or_empty(text).alias("text"),
        F.filter(sections, is_complete).alias("sections"),
    ).mapInArrow(count_partition, COUNTS_SCHEMA)


def attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, sections: Sequence[dict], rule: BoundaryRule
) -> dict:
    """Interval-join a text's token spans to its sections; return a ``COUNTS_ARROW_SCHEMA`` row."""
    section_starts, section_ends = (
        np.array([(s["start"], s["end"]) for s in sections], np.int64).reshape(-1, 2).T
    )
    # Tokens are sorted, so those that overlap a section form a contiguous range.
    first_tokens = np.searchsorted(ends, section_starts, side="right")
    sizes = np.where(
        section_starts < section_ends,
        np.searchsorted(starts, section_ends) - first_tokens,
        0,
    )
    section_idx = np.repeat(np.arange(len(sections)), sizes)
    token_idx = (
        np.arange(len(section_idx))
        + (first_tokens + sizes - np.cumsum(sizes))[section_idx]
    )
    sections_per_token = np.bincount(token_idx, minlength=len(starts))

    is_crossing = sections_per_token[token_idx] > 1
    section_idx = section_idx[is_crossing]
    token_idx = token_idx[is_crossing]
    overlap_starts = np.maximum(starts[token_idx], section_starts[section_idx])
    shares = _compute_token_shares(
        token_idx,
        overlap_starts,
        np.minimum(ends[token_idx], section_ends[section_idx]) - overlap_starts,
        rule,
    )
    counts = sizes + np.bincount(section_idx, shares - 1, len(sections))
    counts_by_name = dict.fromkeys((span["name"] for span in sections), 0.0)
    for span, count in zip(sections, counts.tolist()):
        counts_by_name[span["name"]] += count
    return {
        "n_tokens": len(starts),
        "n_crossing": np.count_nonzero(sections_per_token > 1),
        "n_outside": np.count_nonzero(sections_per_token == 0),
        "section_tokens": counts_by_name,
    }


def _compute_token_shares(
    token_idx: np.ndarray,
    overlap_starts: np.ndarray,
    overlap_sizes: np.ndarray,
    rule: BoundaryRule,
) -> np.ndarray:
    """Return the section's share of the token for each overlapping (token, section) pair."""
    if rule == BoundaryRule.PROPORTIONAL:
        return overlap_sizes / np.bincount(token_idx, overlap_sizes)[token_idx]
    order = np.lexsort(
        (overlap_starts if rule == BoundaryRule.FIRST else -overlap_sizes, token_idx)
    )
    shares = np.zeros(len(token_idx))
    shares[order[np.unique(token_idx[order], return_index=True)[1]]] = 1
    return shares
