"""Test the toxicity classifier chain on held-out labels. The offensive words are made up."""

import random
import re

import numpy as np
import pytest

from panelcast.llm.tables import read_corpus_table
from panelcast.llm.toxicity import Presence, fit_logistic, score_toxicity, train_chain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int"


def make_labelled_data(count, seed):
    """Generate texts and labels. A text is severe if it contains both an insult and a threat."""
    rng, texts, labels = random.Random(seed), [], []
    for i in range(count):
        has_insult = rng.random() < 0.3
        has_threat = rng.random() < 0.3
        words = generate_text((seed, i).__repr__(), rng.randrange(10, 200)).split()
        words += [rng.choice(["Blorg!", "snarfle", "GRUMPUS"])] * has_insult
        words += [rng.choice(["zapyou", "kwash"])] * has_threat
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append(
            (i, int(has_insult), int(has_threat), int(has_insult and has_threat))
        )
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = make_labelled_data(800, seed=0)
    labels += [(0, None, None, None), labels[1], (None, 1, 1, 1), (10**6, 1, 1, 1)]
    labels[5] = (5, None, *labels[5][2:])
    return train_chain(
        make_documents_df(spark, texts),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_chain_learns_every_category_and_uses_earlier_predictions(spark, chain):
    texts, labels = make_labelled_data(400, seed=1)
    predictions_df = score_toxicity(make_documents_df(spark, texts), chain).select(
        "doc_id", *CATEGORIES
    )
    assert (np.array(sorted(predictions_df.collect()), int) == labels).mean(
        axis=0
    ).min() > 0.98
    assert [len(model.dense_weights) for model in chain.models] == [2, 3, 4]
    assert (chain.models[2].dense_weights[2:] > 0).all()


def test_scores_match_per_document_reference(spark, chain):
    def reference_scores(text):
        words = re.findall(r"\w+|!+", text.lower())
        terms = {*words, *(word[:5] for word in words)}
        term_presence = np.array([term in terms for term in chain.vocabulary])
        dense_features = [1, np.log((len(terms) + 1) / 256)]
        for model in chain.models:
            logit = (
                model.term_weights @ term_presence
                + model.dense_weights @ dense_features
            )
            dense_features.append(1 / (1 + np.exp(-logit)))
        return dense_features[2:]

    texts = make_labelled_data(40, seed=3)[0]
    score_cols = [f"{category}_score" for category in CATEGORIES]
    scores_df = (
        score_toxicity(make_documents_df(spark, texts), chain)
        .orderBy("doc_id")
        .select(score_cols)
    )
    np.testing.assert_allclose(
        scores_df.collect(), list(map(reference_scores, texts)), rtol=1e-9
    )


def test_logistic_fit_matches_dense_newtons_method():
    rng = np.random.default_rng(0)
    term_presence = rng.random((400, 4)) < 0.3
    features = np.column_stack([term_presence, np.ones(400)])
    labels = rng.random(400) < 1 / (1 + np.exp(-features @ [3, 2, 2, 1, -4]))
    sample_weights = np.where(labels, np.sqrt((~labels).sum() / labels.sum()), 1)
    weights = np.zeros(5)
    ridge = np.diag([10 / 5**2] * 4 + [0.01])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (sample_weights * (probs - labels)) + ridge @ weights
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(hessian, gradient)
    model = fit_logistic(
        Presence(*term_presence.nonzero()), features[:, 4:], labels * 1, np.full(4, 5.0)
    )
    assert np.concatenate(model) == pytest.approx(weights, abs=0.01)


def test_memorised_labels_do_not_leak_into_next_model(spark):
    """Both categories share a random label that only in-sample probabilities could predict."""
    rng = random.Random(2)
    random_labels = [int(rng.random() < 0.1) for _ in range(600)]
    texts = [f"{generate_text(i, 5)} {i:05}" for i in range(600)]
    labels_df = spark.createDataFrame(
        [(i, y, y, None) for i, y in enumerate(random_labels)], LABELS_SCHEMA
    )
    chain = train_chain(make_documents_df(spark, texts), labels_df, CATEGORIES[:2])
    assert chain.vocabulary and chain.models[1].dense_weights[-1] < 1


def test_detects_toxic_words_at_end_of_long_benign_text(spark, chain):
    texts = [
        f"{generate_text(0, 50_000)} {suffix}" for suffix in ("", "snarfle grumpus")
    ]
    actual = (
        score_toxicity(make_documents_df(spark, texts), chain)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.insult for row in actual] == [False, True]


def test_handles_edge_case_rows_and_empty_input(spark, odd, empty, chain):
    texts = {row[0]: row[1] for row in EDGE_CASE_ROWS}
    untrained_chain = train_chain(
        empty, spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    all_negative_chain = train_chain(
        odd,
        spark.createDataFrame([(i, 0, 0, 0) for i in texts], LABELS_SCHEMA),
        CATEGORIES,
    )
    for model in (chain, untrained_chain, all_negative_chain):
        actual = score_toxicity(odd, model).collect()
        assert len(actual) == len(EDGE_CASE_ROWS)
        assert not any(row[category] for row in actual for category in CATEGORIES)
        assert all(
            row.insult_score == 0
            for row in actual
            if not split_words(texts[row.doc_id])
        )
    assert score_toxicity(empty, chain).count() == 0
    zero_cutoff_rows = score_toxicity(odd, chain, cutoff=0).collect()
    assert all(row.insult == (row.insult_score > 0) for row in zero_cutoff_rows)


def test_precision_and_recall_on_held_out_sample_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    documents_df, labels_df = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    chain = train_chain(documents_df, labels_df.filter("doc_id % 4 > 0"), ["toxic"])
    holdout_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    rows = (
        score_toxicity(documents_df.join(holdout_df, "doc_id"), chain)
        .join(holdout_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.truth for row in rows)
    assert true_positives >= 0.9 * sum(row.truth for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
