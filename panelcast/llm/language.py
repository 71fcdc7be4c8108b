"""Language identification with bit-sliced Bloom filters of character n-grams.

All filters share the same slots, and each slot stores one bit per language. ANDing an n-gram's
slots therefore gives a bitmask of all languages that contain it, in a single lookup.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, expr, get, lit, when

from panelcast.llm.ngrams import word_ngrams
from panelcast.sources.outputs import materialise

UNDETERMINED = "und"

# Hash probes per n-gram, and slots per n-gram of capacity. A full filter has 3% false positives.
PROBES, SLOTS_PER_NGRAM = 3, 8
# Lookup table: row m contains the eight bits of mask m.
MASK_BITS = np.arange(256)[:, None] >> np.arange(8) & 1
# Number of n-gram chunks a task pre-aggregates before Spark sums the partial counts.
CHUNKS_PER_COUNT = 128


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``i % 8`` of ``slices[i // 8]`` is for ``languages[i]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate each filter's false-positive rate from its fill ratio."""
        set_bits = np.array(
            [np.bincount(masks, minlength=256) @ MASK_BITS for masks in self.slices]
        )
        return (
            set_bits.ravel()[: len(self.languages)] / self.slices.shape[1]
        ) ** PROBES

    def coverage(self, texts: Sequence[str | None]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains.

        With a true fraction s and a false-positive rate p, the observed hit rate is s + (1 - s) p.
        The result is corrected for this.
        """
        hits = np.zeros((len(texts), len(self.slices), 8), np.int64)
        totals = np.zeros(len(texts), np.int64)
        for row_ids, hashes in word_ngrams(texts, self.orders):
            if not len(row_ids):
                continue
            start = row_ids[0]
            n_rows = row_ids[-1] - row_ids[0] + 1
            totals[start : start + n_rows] += np.bincount(row_ids - start)
            bin_offsets = (row_ids - start) << 8
            slots = self._slots(hashes)
            for slice_index, slot_masks in enumerate(self.slices):
                masks = reduce(np.bitwise_and, map(slot_masks.take, slots))
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=n_rows << 8
                ).reshape(n_rows, 256)
                hits[start : start + n_rows, slice_index] += mask_counts @ MASK_BITS
        hits = hits.reshape(len(texts), 8 * len(self.slices))[:, : len(self.languages)]
        fp_rates = self.false_positive_rates()
        return (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (1 - fp_rates)

    def _slots(self, hashes: np.ndarray) -> list[np.ndarray]:
        stride = hashes >> 32 | 1
        index_mask = self.slices.shape[1] - 1
        return [
            (hashes + probe * stride & index_mask).view(np.int64)
            for probe in range(PROBES)
        ]


def train_language_filters(
    documents: DataFrame,
    orders: Sequence[int] = (3, 4),
    min_share: float = 1e-5,
    min_ratio: float = 0.2,
) -> LanguageFilters:
    """Build a Bloom filter for each ``lang`` from the n-grams in ``text``.

    An n-gram is included if its relative frequency in the language is at least ``min_share``. This
    bounds the filter size regardless of corpus size: by default, eight languages fit in 1 MB. The
    frequency must also be at least ``min_ratio`` times the n-gram's highest frequency in any
    language, which excludes quoted foreign passages. Rows with no language or no words are ignored,
    and duplicate rows are counted each time.
    """
    if min(orders) != 3 or not 0 < min_share <= 1:
        raise ValueError("The lowest order must be 3, and min_share between 0 and 1.")
    orders = tuple(orders)
    n_slots = 1 << ceil(log2(SLOTS_PER_NGRAM / min_share))
    labelled = documents.select("lang", "text").dropna()
    schema = "lang string, ngram bigint, count bigint"
    partial_counts = labelled.mapInArrow(partial(_count_ngrams, orders=orders), schema)
    counts = materialise(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total")).collect()
    totals.sort(key=lambda row: (-row.total, row.lang))
    slices = np.zeros((ceil(len(totals) / 8), n_slots), np.uint8)
    if totals:
        languages, ngram_totals = map(list, zip(*totals))
        lang_index = array_position(lit(languages), col("lang")).cast("int") - 1
        share = col("count") / get(lit(ngram_totals), lang_index)
        frequent_ngrams = counts.filter(share >= min_share).withColumn(
            "number", lang_index
        )
        is_typical = share >= min_ratio * F.max(share).over(Window.partitionBy("ngram"))
        typical_ngrams = frequent_ngrams.withColumn("is_typical", is_typical).filter(
            "is_typical"
        )
        slot_masks = _build_slot_masks(typical_ngrams, n_slots).toArrow()
        slices[slot_masks["slice"].to_numpy(), slot_masks["slot"].to_numpy()] = (
            slot_masks["mask"].to_numpy()
        )
    return LanguageFilters(tuple(row.lang for row in totals), orders, slices)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    The prediction is the language with the highest n-gram coverage. The score is that coverage,
    from 0 to 1, corrected for false positives. Texts are never truncated, and ties go to the more
    common language. Null texts, texts without letters and filters with no languages give ``und``
    with a score of 0. Rows are scored independently, so null ids and duplicate rows pass through,
    and empty input gives empty output.
    """
    labels = np.array([*filters.languages, UNDETERMINED], dtype=object)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coverage = filters.coverage(batch["text"].to_pylist())
            undetermined_score = np.where(batch["text"].is_null(), np.inf, -np.inf)
            best_index = np.column_stack([coverage, undetermined_score]).argmax(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(labels[best_index], pa.string()),
                    "score": coverage.max(axis=1, initial=0.0),
                }
            )

    text_with_letters = when(col("text").rlike(r"\p{L}"), col("text"))
    texts = documents.select(
        col("doc_id").cast("bigint"), text_with_letters.alias("text")
    )
    return texts.mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            hashes = (ngrams.hashes for ngrams in word_ngrams(texts, orders))
            for chunks in batched(hashes, CHUNKS_PER_COUNT):
                unique_hashes, counts = np.unique(
                    np.concatenate(chunks), return_counts=True
                )
                columns = [
                    pa.repeat(language, len(unique_hashes)),
                    unique_hashes.view(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "ngram", "count"])


def _build_slot_masks(ngrams: DataFrame, n_slots: int) -> DataFrame:
    """Compute the language bitmask of each occupied slot, probing as ``LanguageFilters`` does."""
    slot_expr = f"((ngram & {n_slots - 1}) + probe * (shiftrightunsigned(ngram, 32) | 1)) & {n_slots - 1}"
    probes = ngrams.withColumn("probe", explode(lit(list(range(PROBES)))))
    by_slot = probes.groupBy(
        expr("number div 8").alias("slice"), expr(slot_expr).alias("slot")
    )
    return by_slot.agg(expr("bit_or(shiftleft(1, number % 8))").alias("mask"))
