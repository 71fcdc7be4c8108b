"""Secret detection using regex patterns, plus a character-level network for unknown formats."""

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched
from math import floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.llm.char_network import (
    AFTER,
    BEFORE,
    Candidate,
    CharNetwork,
    train_network,
)
from panelcast.llm.frames import bounded_sample
from panelcast.llm.learning import Adam, sigmoid
from panelcast.llm.words import or_empty

# Reported regardless of the model's score. Each pattern's capture group is the secret itself.
KNOWN_SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
# Other candidates for the model: any assigned value, and long tokens that are not plain words.
CANDIDATE_PATTERNS = {
    "value": re.compile(r"""[:=] *["']?(?!//)([^\s"':=,;]+={0,2})"""),
    "opaque": re.compile(
        r"(?a)(?<![\w+/.-])(?=[\w+/.-]{12})(?=[\w+/.-]*?(?:\d|[a-z][A-Z]))([\w+/.-]*[\w+/-]={0,2})"
    ),
}
MIN_SECRET_CHARS = 6
ASSIGNMENT_END = re.compile(r"""[:=] *["']?\Z""")

# Every nth finding is held out from training to calibrate scores and set thresholds.
CALIBRATION_SPLIT_MODULUS = 4
SPANS_PER_BATCH = 4096
FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "match_start": pa.int64(),
    }
)
SCAN_SCHEMA = (
    "doc_id bigint, findings array<struct<"
    "kind: string, start: bigint, end: bigint, score: double, match_start: bigint>>"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    # Number of characters that a known-secret pattern matched before the secret itself.
    lead: int = 0

    def within(self, text: str) -> Candidate:
        before = text[max(self.start - BEFORE, 0) : self.start]
        return Candidate(
            before, text[self.start : self.end], text[self.end : self.end + AFTER]
        )


@dataclass(frozen=True)
class SecretModel:
    """A character-level network with its Platt scaling parameters and decision thresholds.

    A preceding assignment is a strong signal either way, so ``thresholds`` has separate values for
    candidates that follow one (``True``) and for standalone candidates (``False``).
    """

    network: CharNetwork
    slope: float
    intercept: float
    thresholds: Mapping[bool, float]

    def judge(self, candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's secret probability and whether it meets the threshold."""
        scores = sigmoid(self.slope * self.network.logits(candidates) + self.intercept)
        return scores, scores >= [
            self.thresholds[_follows_assignment(candidate)] for candidate in candidates
        ]


def train_secret_model(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_findings: int = 20_000,
    steps: int = 1200,
    seed: int = 0,
) -> SecretModel:
    """Train on at most ``max_findings`` rows of ``text``, ``start``, ``end`` and ``is_secret``.

    Offsets are in code points, and ``end`` is exclusive. Thresholds are the highest values, capped
    at 0.5, that give an expected recall of ``min_recall`` on new secrets from the same
    distribution. Rows with a null or an empty span are ignored, and duplicates count once. Raises
    ``ValueError`` if there are too few positive or negative examples for calibration.
    """
    excerpts = findings.filter("0 <= start AND start < end").selectExpr(
        "boolean(is_secret) AS is_secret",
        f"right(left(text, start), {BEFORE}) AS before",
        "substr(text, start + 1, end - start) AS value",
        f"substr(text, end + 1, {AFTER}) AS after",
    )
    sample = bounded_sample(excerpts.dropna(), max_findings, seed).collect()
    sample.sort(key=lambda row: row.is_secret)
    held_out = sample[CALIBRATION_SPLIT_MODULUS - 1 :: CALIBRATION_SPLIT_MODULUS]
    del sample[CALIBRATION_SPLIT_MODULUS - 1 :: CALIBRATION_SPLIT_MODULUS]
    if len({row.is_secret for row in held_out}) < 2:
        raise ValueError(
            f"Training needs {CALIBRATION_SPLIT_MODULUS} secrets and as many harmless findings."
        )
    network = train_network(*_to_training_examples(sample), steps, seed)

    candidates, is_secret = _to_training_examples(held_out)
    logits = network.logits(candidates)
    slope, intercept = fit_platt_scaling(logits, is_secret)
    scores = sigmoid(slope * logits + intercept)
    is_assigned = np.array([_follows_assignment(candidate) for candidate in candidates])
    thresholds = {
        group: recall_threshold(scores[is_secret & (is_assigned == group)], min_recall)
        for group in (False, True)
    }
    return SecretModel(network, slope, intercept, thresholds)


def scan_secrets(documents: DataFrame, model: SecretModel | None) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings`` (``kind``, ``start``, ``end``, ``score``).

    ``start`` is the offset of the secret itself. ``match_start`` is the offset of a known-secret
    pattern's full match, which for an assignment includes the name; for all other kinds the two are
    equal.

    Matches of ``KNOWN_SECRET_PATTERNS`` are always reported. The model scores them and adds the
    ``CANDIDATE_PATTERNS`` matches it classifies as secrets, including those that extend beyond a
    known match. Without a model, scores are null. Findings are ordered by start, then by pattern
    definition order. Texts are never truncated, and a null text is treated as empty. Rows are
    scanned independently, so null ids and duplicate rows pass through, and empty input gives empty
    output.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings_per_row = [
                list(_scan_text(text.as_py(), model)) for text in batch["text"]
            ]
            findings = pa.array(findings_per_row, pa.list_(FINDING_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "findings": findings})

    texts = documents.select(
        col("doc_id").cast("bigint"), or_empty("text").alias("text")
    )
    return texts.mapInArrow(scan_batches, SCAN_SCHEMA)


def find_candidate_spans(text: str) -> list[Span]:
    """Return the spans of known secrets, plus other candidates not contained in an earlier span."""
    spans = []
    for kind, pattern in (KNOWN_SECRET_PATTERNS | CANDIDATE_PATTERNS).items():
        starts = [span.start for span in spans]
        max_ends = [0, *accumulate((span.end for span in spans), max)]
        for match in pattern.finditer(text):
            start, end = match.span(1)
            is_new = (
                kind in KNOWN_SECRET_PATTERNS
                or max_ends[bisect_right(starts, start)] < end
            )
            if is_new and end - start >= MIN_SECRET_CHARS:
                prefix_length = (
                    start - match.start() if kind in KNOWN_SECRET_PATTERNS else 0
                )
                spans.append(Span(kind, start, end, prefix_length))
        spans.sort(key=lambda span: span.start)
    return spans


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map logits to calibrated log odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    weights = np.array([1.0, 0.0])
    optimiser = Adam([weights])
    for learning_rate in np.linspace(0.1, 0, 300):
        optimiser.step([(sigmoid(inputs @ weights) - targets) @ inputs], learning_rate)
    return tuple(weights.tolist())


def recall_threshold(secret_scores: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold, capped at 0.5, with an expected recall of ``min_recall``.

    A new secret scores below the k-th lowest of n scores with probability k / (n + 1). If there are
    too few scores to guarantee ``min_recall``, the lowest score is used.
    """
    rank = max(floor((1 - min_recall) * (len(secret_scores) + 1)), 1)
    return min([0.5, *np.sort(secret_scores)[rank - 1 : rank].tolist()])


def _scan_text(text: str, model: SecretModel | None) -> Iterator[tuple]:
    for spans in batched(find_candidate_spans(text), SPANS_PER_BATCH):
        scores = predictions = [None] * len(spans)
        if model is not None:
            scores, predictions = model.judge([span.within(text) for span in spans])
        for span, score, is_secret in zip(spans, scores, predictions):
            if is_secret or span.kind in KNOWN_SECRET_PATTERNS:
                yield span.kind, span.start, span.end, score, span.start - span.lead


def _to_training_examples(rows: Sequence[tuple]) -> tuple[list[Candidate], np.ndarray]:
    return [Candidate(*row[1:]) for row in rows], np.array([row[0] for row in rows])


def _follows_assignment(candidate: Candidate) -> bool:
    return ASSIGNMENT_END.search(candidate.before) is not None
