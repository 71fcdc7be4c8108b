"""Toxicity scoring with a classifier chain: one logistic regression model per category.

Each model uses the predicted probabilities of earlier categories as features. It is trained on
out-of-fold predictions, which are as uncertain as those it will see at inference time. Feature
selection is also repeated for each fold to prevent label leakage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    transform,
)

from panelcast.llm.frames import sample_labelled_texts
from panelcast.llm.learning import Adam, sigmoid
from panelcast.llm.words import or_empty
from panelcast.sources.outputs import materialise

# Terms are words, symbol sequences, and their prefix stems, which generalise to unseen inflections.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+|[\p{P}\p{S}]+"
STEM_LENGTH = 5

# Minimum z-score for selecting a term, comparing its frequency in positive and negative examples.
MIN_ASSOCIATION = 3.0
# L2 penalties. Each term's penalty is divided by its squared z-score, so spurious terms shrink most.
TERM_PENALTY, DENSE_PENALTY = 10.0, 0.01
FIT_STEPS, FIRST_RATE = 200, 0.3


class Presence(NamedTuple):
    """Binary document-term matrix in COO format: document ``rows[i]`` contains ``terms[i]``."""

    rows: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, term_lists: pa.ListArray, vocabulary: Sequence[str]) -> "Presence":
        term_indices = pc.index_in(
            term_lists.flatten(), pa.array(vocabulary, pa.string())
        )
        row_indices = pc.list_parent_indices(term_lists).filter(term_indices.is_valid())
        return cls(row_indices.to_numpy(), term_indices.drop_null().to_numpy())


class LinearModel(NamedTuple):
    term_weights: np.ndarray
    dense_weights: np.ndarray

    def probabilities(self, presence: Presence, dense: np.ndarray) -> np.ndarray:
        term_logits = np.bincount(
            presence.rows, self.term_weights[presence.terms], len(dense)
        )
        return sigmoid(term_logits + dense @ self.dense_weights)


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category models over term presence, an intercept, term count and earlier predictions."""

    categories: tuple[str, ...]
    vocabulary: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def probabilities(self, terms: pa.ListArray) -> np.ndarray:
        """Return a (documents, categories) probability matrix; documents without terms score 0."""
        presence = Presence.of(terms, self.vocabulary)
        term_counts = terms.value_lengths().to_numpy()
        dense = _base_features(term_counts)
        for model in self.models:
            dense = np.column_stack([dense, model.probabilities(presence, dense)])
        return dense[:, -len(self.models) :] * (term_counts > 0)[:, None]


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled: int = 30_000,
    num_folds: int = 5,
    seed: int = 0,
) -> ClassifierChain:
    """Train a chain on at most ``max_labelled`` rows of ``labels``, in ``categories`` order.

    ``labels`` has ``doc_id`` and a 0/1 column per category. Feature selection runs in Spark over
    the full sample for each model, and only the selected terms are collected to the driver for
    fitting. Term weights are constrained to be non-negative, so benign words cannot offset toxic
    ones. A null label excludes its row from that category only, and duplicate rows count once. A
    category without examples flags no documents.
    """
    if not categories or num_folds < 2:
        raise ValueError("A chain needs a category and at least two folds.")
    label_array = array(
        *(coalesce(labels[name].cast("int"), lit(-1)) for name in categories)
    )
    labelled_df = labels.select("doc_id", label_array.alias("labels")).filter(
        "array_max(labels) >= 0"
    )
    fold_col = pmod(F.hash(lit(seed), "doc_id"), lit(num_folds)).alias("fold")
    sample_df = sample_labelled_texts(documents, labelled_df, max_labelled, seed)
    sample_df = materialise(
        sample_df.select(
            "doc_id", "labels", fold_col, _extract_terms("text").alias("terms")
        )
    )
    selected_terms = _select_informative_terms(sample_df, len(categories), num_folds)
    vocabulary = tuple(sorted(set().union(*selected_terms.values())))

    def filter_to_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary_set = frozenset(vocabulary)
        for batch in batches:
            matched_terms = [
                sorted(vocabulary_set.intersection(terms.as_py()))
                for terms in batch["terms"]
            ]
            yield batch.set_column(
                0, "terms", pa.array(matched_terms, batch["terms"].type)
            )

    features_df = sample_df.select(
        "terms", size("terms").alias("size"), "doc_id", "fold", "labels"
    )
    table = (
        features_df.mapInArrow(filter_to_vocabulary, features_df.schema)
        .toArrow()
        .sort_by("doc_id")
    )
    presence = Presence.of(table["terms"].combine_chunks(), vocabulary)
    label_matrix = (
        pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
    )
    fold_ids, dense = table["fold"].to_numpy(), _base_features(table["size"].to_numpy())

    def fit(category: int, left_out: int) -> LinearModel:
        z_scores = np.array(
            [selected_terms[category, left_out].get(term, 0.0) for term in vocabulary]
        )
        targets = np.where(fold_ids == left_out, -1, label_matrix[:, category])
        return fit_logistic(presence, dense, targets, z_scores)

    models = []
    for category in range(len(categories)):
        models.append(fit(category, left_out=num_folds))
        fold_predictions = np.array(
            [fit(category, k).probabilities(presence, dense) for k in range(num_folds)]
        )
        dense = np.column_stack(
            [dense, fold_predictions[fold_ids, np.arange(len(dense))]]
        )
    return ClassifierChain(tuple(categories), vocabulary, tuple(models))


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, plus a ``<category>_score`` and a boolean flag for each category.

    Texts are never truncated; null or blank text scores 0. A flag is set only when its score is
    strictly greater than ``cutoff``. Rows are scored independently, so null ids and duplicate rows
    are preserved, and empty input produces empty output.
    """
    score_cols = [f"{category}_score" for category in chain.categories]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = chain.probabilities(batch["terms"])
            yield pa.record_batch([batch["doc_id"], *scores.T], ["doc_id", *score_cols])

    terms_df = documents.select(
        col("doc_id").cast("bigint"), _extract_terms("text").alias("terms")
    )
    schema = ", ".join(["doc_id bigint", *(f"`{name}` double" for name in score_cols)])
    scored_df = terms_df.mapInArrow(score_batches, schema)
    flags = {
        category: scored_df[name] > cutoff
        for category, name in zip(chain.categories, score_cols)
    }
    return scored_df.withColumns(flags)


def fit_logistic(
    presence: Presence, dense: np.ndarray, targets: np.ndarray, z_scores: np.ndarray
) -> LinearModel:
    """Fit logistic regression on terms with a positive z-score, ignoring rows with target -1.

    When positives are the minority class, they are upweighted by the square root of the
    negative-to-positive ratio. This is a compromise between unweighted and fully balanced classes,
    and trades a few false positives for fewer false negatives.
    """
    imbalance_ratio = max((targets == 0).sum() / max((targets == 1).sum(), 1), 1)
    sample_weights = np.select(
        [targets == 0, targets == 1], [1, np.sqrt(imbalance_ratio)]
    )
    train_mask = (z_scores > 0)[presence.terms] & (targets >= 0)[presence.rows]
    presence = Presence(presence.rows[train_mask], presence.terms[train_mask])
    penalties = TERM_PENALTY / np.maximum(z_scores, MIN_ASSOCIATION) ** 2, DENSE_PENALTY
    model = LinearModel(np.zeros(len(z_scores)), np.zeros(dense.shape[1]))
    optimiser = Adam(model)
    for learning_rate in np.linspace(FIRST_RATE, 0, FIT_STEPS, endpoint=False):
        errors = sample_weights * (model.probabilities(presence, dense) - targets)
        term_grad = np.bincount(presence.terms, errors[presence.rows], len(z_scores))
        param_groups = zip((term_grad, errors @ dense), penalties, model)
        optimiser.step(
            [grad + penalty * weights for grad, penalty, weights in param_groups],
            learning_rate,
        )
        np.maximum(model.term_weights, 0, out=model.term_weights)
    return model


def _extract_terms(text_col: str) -> Column:
    tokens = array_distinct(
        regexp_extract_all(lower(or_empty(text_col)), lit(TERM_PATTERN), 0)
    )
    with_stems = transform(
        tokens, lambda term: array(term, left(term, lit(STEM_LENGTH)))
    )
    return array_distinct(flatten(with_stems))


def _base_features(term_counts: np.ndarray) -> np.ndarray:
    """Return an intercept column and the log term count, centred on that of a typical document."""
    return np.column_stack([np.ones(len(term_counts)), np.log((term_counts + 1) / 256)])


def _select_informative_terms(
    sample_df: DataFrame, num_categories: int, num_folds: int
) -> dict[tuple[int, int], dict[str, float]]:
    """Return the selected terms and their z-scores, keyed by (category, held-out fold).

    A fold index of ``num_folds`` means that no fold is held out.
    """
    count_keys = list(product(range(num_categories), range(num_folds), (0, 1)))
    count_exprs = ", ".join(
        f"count_if(fold = {k} AND labels[{c}] = {label})" for c, k, label in count_keys
    )
    counts = expr(f"array({count_exprs})").alias("counts")
    totals = sample_df.agg(counts).first().counts

    def build_z_score_sql(category: int, left_out: int) -> str:
        """Build the SQL expression for a term's two-proportion z statistic from its ``counts``."""
        neg_indices, pos_indices = (
            [
                count_keys.index((category, k, label))
                for k in range(num_folds)
                if k != left_out
            ]
            for label in (0, 1)
        )
        a, b = (
            f"({' + '.join(f'counts[{i}]' for i in indices)})"
            for indices in (pos_indices, neg_indices)
        )
        m, n = (
            f"{sum(totals[i] for i in indices)}D"
            for indices in (pos_indices, neg_indices)
        )
        variance = (
            f"try_divide(({a} + {b}) * ({m} + {n} - {a} - {b}) * {m} * {n}, {m} + {n})"
        )
        return f"try_divide({a} * {n} - {b} * {m}, sqrt({variance}))"

    model_keys = list(product(range(num_categories), range(num_folds + 1)))
    z_exprs = ", ".join(build_z_score_sql(*key) for key in model_keys)
    by_term = sample_df.select(
        "fold", "labels", explode("terms").alias("term")
    ).groupBy("term")
    scored_df = by_term.agg(counts).selectExpr(
        "term", f"posexplode(array({z_exprs})) AS (model, z)"
    )
    selected_terms = {key: {} for key in model_keys}
    for row in scored_df.filter(col("z") >= MIN_ASSOCIATION).collect():
        selected_terms[model_keys[row.model]][row.term] = row.z
    return selected_terms
