"""Test secret scanning against reference regexes and held-out findings. All credentials are fake."""

import hashlib
import random
import re
from string import ascii_letters, digits

import numpy as np
import pytest

from panelcast.llm.char_network import Candidate, CharNetwork, Windows
from panelcast.llm.jobs import build_secret_report
from panelcast.llm.learning import sigmoid
from panelcast.llm.secret_scan import (
    fit_platt_scaling,
    recall_threshold,
    scan_secrets,
    train_secret_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)

FINDINGS_SCHEMA = "text string, start int, end int, is_secret boolean"
SECRET_NAME_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_report(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS]
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


def make_finding(seed):
    """Generate a labelled finding.

    Secrets differ from non-secrets only by context for assigned values, and only by format for
    standalone values.
    """
    rng = random.Random(seed)
    is_secret = rng.random() < 0.5
    random_value = "7" + "".join(rng.choices(ascii_letters + digits, k=19))
    if rng.random() < 0.5:
        assignment = rng.choice(["pwd=", "auth: "] if is_secret else ["build=", "id: "])
        value = random_value
    else:
        assignment = ""
        value = (
            f"zk_{random_value}" if is_secret else "".join(rng.choices(digits, k=16))
        )
    prefix = f"{generate_text(seed, rng.randrange(8))} {assignment}"
    return (
        f"{prefix}{value} {generate_text(-seed, 3)}",
        len(prefix),
        len(prefix) + len(value),
        is_secret,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [make_finding(seed) for seed in range(2000)]
    rows += [rows[0], (None, 0, 1, True), ("text", 3, 3, True), ("text", 0, 4, None)]
    return train_secret_model(spark.createDataFrame(rows, FINDINGS_SCHEMA), steps=300)


def test_fixed_patterns_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "toKen",
        "Secret'",
        "=",
        ": ",
        ' = "',
        " ",
        "\n",
        "🦩",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "cafe", "x", "=="]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        "token: token: abcdefgh",
        "token=" + "a" * 24,
        "AKIA" + "0" * 15,
        "AKIA" + "0" * 24,
    ]
    actual = build_secret_report(make_documents_df(spark, texts), None).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_report(*row) for row in enumerate(texts)
    )
    assert all(sum(row[col_index] for row in actual) > 2 for col_index in (1, 2, 3))


def test_assignment_span_starts_at_name_in_report_and_at_value_in_scan(spark):
    documents_df = make_documents_df(
        spark, ["🦩 Token = '" + "a" * 24 + "' secret=short"]
    )
    spans = "assign:2:35,hex:11:35"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert build_secret_report(documents_df, None).first() == (
        0,
        1,
        0,
        1,
        digest,
        spans,
    )
    assert scan_secrets(documents_df, None).first().findings[0] == (
        "assign",
        11,
        35,
        None,
        2,
    )


def test_model_detects_held_out_secrets_by_format_and_context(spark, model):
    holdout = [make_finding(seed) for seed in range(5000, 5600)]
    rows = scan_secrets(
        make_documents_df(spark, [text for text, *_ in holdout]), model
    ).collect()
    detected = {
        (row.doc_id, finding.start, finding.end)
        for row in rows
        for finding in row.findings
    }
    secrets = {
        (i, start, end)
        for i, (_, start, end, is_secret) in enumerate(holdout)
        if is_secret
    }
    assert len(detected & secrets) >= 0.98 * max(len(secrets), len(detected))


def test_model_keeps_regex_matches_and_scans_entire_document(spark, model):
    text = f"build={'0' * 30} {generate_text(0, 100_000)} {'7Q' * 100_000} pwd=7hG2kLq9ZxW4mNb8RtYc"
    findings = scan_secrets(make_documents_df(spark, [text]), model).first().findings
    assert findings[0][:3] == ("hex", 6, 36) and findings[0].score < 0.5
    assert findings[-1][:3] == ("value", len(text) - 20, len(text))


def test_secret_extending_past_regex_match_is_detected_in_full(spark, model):
    key = "zk_7hG2kLq9ZxW4" + "0123456789abcdef" * 2 + "mNbR"
    findings = (
        scan_secrets(make_documents_df(spark, [f"use {key} here"]), model)
        .first()
        .findings
    )
    assert [finding[:3] for finding in findings] == [
        ("opaque", 4, 4 + len(key)),
        ("hex", 18, 51),
    ]


def test_training_raises_on_too_few_findings(spark):
    with pytest.raises(ValueError, match="harmless findings"):
        train_secret_model(
            spark.createDataFrame([make_finding(0)] * 50, FINDINGS_SCHEMA)
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork(*(param.astype(float) for param in CharNetwork.random(rng)))
    candidates = [
        Candidate("key = ", "Zk39aé", " and"),
        Candidate("", "0123456789", ""),
    ]
    labels = np.array([True, False])

    def loss(weights):
        return np.logaddexp(
            0, np.where(labels, -1, 1) * weights.logits(candidates)
        ).mean()

    for name, gradient in (
        network.gradients(Windows.of(candidates), labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_platt_scaling_recovers_parameters_and_threshold_meets_target_recall():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 6, 20_000)
    probs = sigmoid(0.4 * logits - 1)
    labels = rng.random(len(logits)) < probs
    assert fit_platt_scaling(logits, labels) == pytest.approx((0.4, -1), abs=0.05)
    calibration, holdout = np.array_split(probs[labels], 2)
    assert (holdout >= recall_threshold(calibration, 0.95)).mean() == pytest.approx(
        0.95, abs=0.015
    )
    assert recall_threshold(np.array([0.3, 0.2]), 0.95) == 0.2
    assert recall_threshold(np.array([]), 0.95) == 0.5


def test_handles_edge_case_rows_and_empty_input(odd, empty, model):
    actual = scan_secrets(odd, model).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], []) for row in EDGE_CASE_ROWS
    )
    assert scan_secrets(empty, model).count() == 0
