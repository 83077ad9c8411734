"""Detect passwords, keys and tokens in documents.

Regular expressions find candidates, and a character-level network scores each one in context.
Matches of strict patterns are always reported. Non-strict patterns would produce too many false
positives on their own, so their matches are reported only if the calibrated score reaches a
threshold tuned for a target recall.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, substr, xxhash64

from cohortsmith.llm.arrays import sigmoid
from cohortsmith.llm.character_network import (
    AFTER,
    BEFORE,
    CharacterNetwork,
    encode_span_windows,
)
from cohortsmith.llm.corpus import annotate

_FINDINGS_SCHEMA = (
    "findings array<struct<kind: string, start: bigint, end: bigint, value_start: bigint,"
    " probability: double, is_strict: boolean>>"
)


@dataclass(frozen=True)
class Detector:
    """A regex that captures candidate values of at least ``min_length`` characters.

    The value is the last capture group, or the whole match if there are no groups. The pattern must
    behave the same in Python and in RE2, which is used to prefilter texts.
    """

    kind: str
    pattern: str
    min_length: int
    is_strict: bool = False

    def candidates(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, value_start) for each leftmost match whose value is long enough."""
        compiled = re.compile(self.pattern, re.ASCII)
        for match in compiled.finditer(text):
            if len(match[compiled.groups]) >= self.min_length:
                yield match.start(), match.end(compiled.groups), match.start(
                    compiled.groups
                )


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
DETECTORS = (
    Detector(
        "assign",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        6,
        is_strict=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", 20, is_strict=True),
    Detector("hex", r"[0-9a-f]{24,}", 24, is_strict=True),
    Detector("login", r"://[^ \n/:@]+:([^ \n/:@]+)@", 4),
    Detector(
        "keyed",
        rf"(?i)(?:(?:pwd|pass|key|auth|credentials?){_ASSIGNMENT_PATTERN}|bearer )([!#-&(-~]+)",
        8,
    ),
    Detector("opaque", r"[A-Za-z0-9+/_-]{28,}=*", 28),
)


@dataclass(frozen=True)
class SecretModel:
    """A scoring network with its Platt scaling parameters and decision threshold."""

    network: CharacterNetwork
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, spans: Iterable[tuple[str, int, int]]) -> np.ndarray:
        """Return the probability that each (text, start, end) span is a secret."""
        return sigmoid(
            self.slope * _compute_raw_scores(self.network, spans) + self.intercept
        )


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_findings: int = 5000,
    epochs: int = 6,
    seed: int = 0,
) -> SecretModel:
    """Train on labelled findings: ``text``, the value's ``start`` and ``end``, and ``is_secret``.

    Drops rows with nulls and samples at most ``max_findings`` distinct findings by hash. The split
    is stratified by label: 75% trains the network, and 25% is held out for Platt scaling and
    threshold selection. The threshold is 0.5, lowered as needed to reach ``min_recall`` on the
    holdout set. If that set has no secrets, the threshold is 0 and every candidate is reported.
    """
    if not 0 < min_recall <= 1:
        raise ValueError("The required recall must be above 0 and at most 1")
    start = col("start").cast("int")
    end = col("end").cast("int")
    context_start = greatest(start - BEFORE, lit(0))
    excerpts = findings.select(
        substr("text", context_start + 1, end - context_start + AFTER).alias("text"),
        (start - context_start).alias("start"),
        (end - context_start).alias("end"),
        col("is_secret").cast("boolean").alias("is_secret"),
    )
    sort_key = xxhash64(lit(seed), *excerpts.columns)
    rows = excerpts.dropna().distinct().orderBy(sort_key).limit(max_findings).collect()
    rows.sort(key=lambda row: row.is_secret)
    held_out = rows[3::4]
    del rows[3::4]

    windows, offsets = encode_span_windows(row[:3] for row in rows)
    labels = np.repeat([row.is_secret for row in rows], np.diff(offsets))
    network = CharacterNetwork.fit(windows, labels, epochs, seed)
    scores = _compute_raw_scores(network, (row[:3] for row in held_out))
    is_secret = np.array([row.is_secret for row in held_out], bool)
    slope, intercept = fit_platt_scaling(scores, is_secret)
    threshold = find_recall_threshold(
        sigmoid(slope * scores + intercept)[is_secret], min_recall
    )
    return SecretModel(network, slope, intercept, min(threshold, 0.5))


def scan_secrets(
    docs: DataFrame, model: SecretModel, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``findings`` column, sorted by start offset and then by detector order.

    Each finding has a ``kind``, code point offsets ``start``, ``end`` (exclusive) and
    ``value_start``, the model's ``probability``, and the detector's ``is_strict`` flag. Strict
    findings may overlap. A non-strict finding is dropped if its value is fully covered by findings
    from earlier detectors.

    Null and empty texts have no findings, and long texts are not truncated. Duplicate rows get the
    same findings, an existing ``findings`` column is overwritten, and empty input produces empty
    output.
    """

    def scan_batch(texts: pa.Array) -> list:
        findings = [[] for _ in range(len(texts))]
        for detector in detectors:
            matched_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, detector.pattern)
            )
            matched_texts = {
                row: texts[row].as_py() for row in matched_rows.to_pylist()
            }
            candidates = [
                (row, *candidate)
                for row, text in matched_texts.items()
                for candidate in _find_new_candidates(detector, text, findings[row])
            ]
            probs = model.probabilities(
                (matched_texts[row], value_start, end)
                for row, _, end, value_start in candidates
            )
            for (row, *span), prob in zip(candidates, probs.tolist()):
                if detector.is_strict or prob >= model.threshold:
                    findings[row].append(
                        (detector.kind, *span, prob, detector.is_strict)
                    )
        return [
            [
                sorted(doc_findings, key=lambda finding: finding[1])
                for doc_findings in findings
            ]
        ]

    return annotate(docs, scan_batch, _FINDINGS_SCHEMA)


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping scores to log odds (Platt, 1999) by Newton's method."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design, coefs = np.stack([scores, np.ones(len(scores))], axis=1), np.zeros(2)

    def loss(coefs: np.ndarray) -> float:
        return (np.logaddexp(0, design @ coefs) - targets * (design @ coefs)).sum()

    while True:
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probs))
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs + step) < 1e-10:
            return float(coefs[0]), float(coefs[1])
        coefs = coefs + step


def find_recall_threshold(positive_scores: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold that achieves ``min_recall``, or 0 if there are no scores."""
    if not len(positive_scores):
        return 0.0
    return float(-np.quantile(-positive_scores, min_recall, method="inverted_cdf"))


def _find_new_candidates(
    detector: Detector, text: str, prior_findings: list[tuple]
) -> list[tuple]:
    is_uncovered = bytearray(b"\1" * len(text))
    for _, start, end, *_ in [] if detector.is_strict else prior_findings:
        is_uncovered[start:end] = bytes(end - start)
    candidates = detector.candidates(text)
    return [
        (start, end, value_start)
        for start, end, value_start in candidates
        if 1 in is_uncovered[value_start:end]
    ]


def _compute_raw_scores(
    network: CharacterNetwork, spans: Iterable[tuple[str, int, int]]
) -> np.ndarray:
    windows, offsets = encode_span_windows(spans)
    return np.maximum.reduceat(network.logits(windows), offsets[:-1])
