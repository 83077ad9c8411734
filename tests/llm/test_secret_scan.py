"""Tests for secret scanning. All keys and passwords here are fake and grant no access."""

import random
import string

import numpy as np
import pytest

from cohortsmith.llm.arrays import sigmoid
from cohortsmith.llm.character_network import CharacterNetwork, encode_span_windows
from cohortsmith.llm.queries import build_secret_report
from cohortsmith.llm.secret_scan import (
    fit_secret_model,
    fit_platt_scaling,
    find_recall_threshold,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_prose,
)
from tests.support import table

FINDINGS_SCHEMA = "text string, start int, end int, is_secret boolean"


def make_synthetic_findings(seed, count):
    """Generate labelled findings in which only random values not preceded by "etag" are secrets."""
    rng, findings = random.Random(seed), []
    for _ in range(count):
        size = rng.randint(28, 44)
        random_value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=size)
        )
        words = "_".join(generate_prose(rng.random(), 30).replace(".", "").split())[
            :size
        ]
        keyword, value, is_secret = rng.choice(
            [
                ("", random_value, True),
                ("pwd: ", random_value, True),
                ("", words, False),
                ("etag ", random_value, False),
            ]
        )
        prefix = f"{generate_prose(rng.random(), 8)} {keyword}"
        findings.append(
            (f"{prefix}{value} on", len(prefix), len(prefix) + size, is_secret)
        )
    return findings


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        table(spark, FINDINGS_SCHEMA, make_synthetic_findings(0, 2400))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = CharacterNetwork.random(rng, depth=3, filters=4)
    network = CharacterNetwork(
        *[weights.astype(np.float64) for weights in initial_network.parameters]
    )
    windows = rng.integers(0, 256, (3, 80))
    labels = np.array([1, 0, 1])

    def compute_loss():
        logits = network.logits(windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        delta = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weights -= delta


def test_windows_cover_entire_long_candidate():
    windows, offsets = encode_span_windows(
        [("é " + "a" * 500 + "Z tail", 2, 503), ("", 0, 0)]
    )
    assert offsets.tolist() == [0, 11, 12]
    assert ord("Z") + 128 in windows[10] and ord("t") in windows[10]


def test_platt_scaling_recovers_parameters_and_threshold_meets_target_recall():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < sigmoid(0.5 * scores - 1)
    assert fit_platt_scaling(scores, labels) == pytest.approx((0.5, -1), abs=0.05)
    probabilities = np.arange(1, 11) / 10
    assert [
        find_recall_threshold(probabilities, recall) for recall in (0.8, 0.81, 1)
    ] == [0.3, 0.2, 0.1]


def test_model_classifies_held_out_findings_by_value_and_context(model):
    held_out = make_synthetic_findings(1, 1000)
    probabilities = model.probabilities(finding[:3] for finding in held_out)
    is_secret = np.array([finding[3] for finding in held_out])
    assert (probabilities[is_secret] >= model.threshold).mean() >= 0.97
    assert (probabilities[~is_secret] >= model.threshold).mean() <= 0.03


def test_model_filters_loose_pattern_candidates(spark, model):
    held_out = make_synthetic_findings(2, 60)
    findings_per_doc = collect_by_id(
        scan_secrets(make_documents(spark, [f[0] for f in held_out]), model), "findings"
    )
    expected_spans = [
        [(start, end)] * is_secret for _, start, end, is_secret in held_out
    ]
    actual_spans = [
        [(finding.value_start, finding.end) for finding in findings]
        for findings in findings_per_doc
    ]
    assert (
        sum(
            actual == expected for actual, expected in zip(actual_spans, expected_spans)
        )
        >= 58
    )


def test_strict_findings_are_reported_regardless_of_model_score(spark):
    hex_token = "0123456789abcdef" * 2
    access_key = "AKIA" + "MADEUP0123456789"
    texts = [
        f"é\U0001f600 TOKEN = '{hex_token}' and Api_Key\":{access_key}",
        f"password=short secret:longer passwd\t=tabbed {access_key[:-1]} {hex_token[:23]}",
        "token=token=abc ſecret=abcdefgh toKen=abcdefgh apikey:a.b/c+d",
        "token=token: hidden_by_the_failed_match",
        " " * 2_200_000 + hex_token,
        *EDGE_CASE_TEXTS,
    ]
    negative_examples = [
        (*finding[:3], False) for finding in make_synthetic_findings(3, 40)
    ]
    report_df = build_secret_report(
        make_documents(spark, texts), table(spark, FINDINGS_SCHEMA, negative_examples)
    )
    rows = collect_by_id(
        report_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    assert [row[:3] for row in rows[:5]] == [
        (2, 1, 1),
        (1, 0, 0),
        (2, 0, 0),
        (0, 0, 0),
        (0, 0, 1),
    ]
    assert rows[0][4] == "assign:3:44,hex:12:44,assign:50:79,access:59:79"
    for text, (*_, digest, spans) in zip(texts, rows):
        strict_spans = [
            ":".join(map(str, span)) for span in brute_force.find_strict_secrets(text)
        ]
        assert digest == brute_force.sha256(",".join(strict_spans))
        assert set(strict_spans) <= set(spans.split(","))
