"""A quality classifier that needs no labelled documents.

Several heuristics, which overlap and sometimes disagree, vote on each document or abstain.
Expectation-maximisation (Dawid and Skene, 1979) estimates from their agreements how accurate each
one is, and gives every document a probability of being good. Those probabilities train a linear
scorer on hashed features, which also judges documents on which the heuristics are silent.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from cohortsmith.llm.arrays import (
    as_bytes,
    to_list_array,
    hash_items,
    offsets_to_run_ids,
    mix64,
    sigmoid,
    sum_runs,
)
from cohortsmith.llm.corpus import annotate, sample_texts, collect_at_most
from cohortsmith.llm.text_statistics import CHARACTER_CLASSES, TextStatistics

BAD, GOOD, ABSTAIN = 0, 1, 2
MAX_VOTE_PATTERNS = 1_000_000
Labeller = Callable[[TextStatistics], np.ndarray]

_CLASS_OF_BYTE = np.zeros(256, np.uint64)
for _number, _members in enumerate(CHARACTER_CLASSES.values(), start=1):
    _CLASS_OF_BYTE[list(_members)] = _number


def vote(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Convert a labeller's boolean masks to votes, abstaining where neither is true."""
    return np.select([bad, good], [BAD, GOOD], ABSTAIN)


def _vote_on_symbols(text: TextStatistics) -> np.ndarray:
    n_symbols = text.count_of("symbol", "exclamation")
    return vote(
        good=n_symbols < 0.02 * text.n_words, bad=n_symbols > 0.2 * text.n_words
    )


def _vote_on_capitals(text: TextStatistics) -> np.ndarray:
    upper = text.count_of("upper")
    lower = text.count_of("lower")
    return vote(good=(upper > 0) & (upper < 0.1 * lower), bad=upper > 0.5 * lower + 3)


def _vote_on_letters(text: TextStatistics) -> np.ndarray:
    n_letters = text.count_of("lower", "upper", "two_bytes", "three_bytes")
    return vote(
        good=n_letters > 0.92 * text.word_chars, bad=n_letters <= 0.75 * text.word_chars
    )


def _vote_on_repetition(text: TextStatistics) -> np.ndarray:
    n_repeats = text.n_repeat_words
    n_words = text.n_words
    return vote(
        good=(n_words >= 20) & (n_repeats < 0.2 * n_words),
        bad=n_repeats > 0.6 * n_words,
    )


def _vote_on_vocabulary(text: TextStatistics) -> np.ndarray:
    """Vote on vocabulary size, which in prose grows as a power of text length (Heaps' law)."""
    vocab_size = max(len(text.vocabulary), 1)
    doc_word_keys = pd.unique(
        offsets_to_run_ids(text.words.bounds) * vocab_size + text.codes
    )
    n_distinct = np.bincount(doc_word_keys // vocab_size, minlength=len(text.n_words))
    return vote(
        good=n_distinct > text.n_words**0.8, bad=n_distinct + 1 < text.n_words**0.72
    )


def _vote_on_compressibility(text: TextStatistics) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=1).compress
    ratio = np.array([len(compress(doc)) / max(len(doc), 1) for doc in text.texts])
    return vote(good=(ratio > 0.3) & (ratio < 0.7), bad=ratio < 0.25)


def _vote_on_sentences(text: TextStatistics) -> np.ndarray:
    last_bytes = text.words.data[text.words.ends - 1]
    n_stops = text.count_words(np.isin(last_bytes, list(CHARACTER_CLASSES["stop"])))
    is_prose = (n_stops > 0.04 * text.n_words) & (n_stops < 0.4 * text.n_words + 1)
    return vote(
        good=is_prose, bad=(text.n_words >= 10) & (n_stops < 0.02 * text.n_words)
    )


def _vote_on_function_words(text: TextStatistics) -> np.ndarray:
    words = text.words
    ends_in_lower_case = np.isin(
        words.data[words.ends - 1], list(CHARACTER_CLASSES["lower"])
    )
    n_short = text.count_words((words.ends - words.starts <= 3) & ends_in_lower_case)
    ratio = n_short / np.maximum(text.n_words, 1)
    is_extreme = (text.n_words >= 20) & ((ratio < 0.05) | (ratio > 0.9))
    return vote(good=(ratio > 0.15) & (ratio < 0.6), bad=is_extreme)


# These heuristics assume whitespace-delimited languages.
LABELLERS: Mapping[str, Labeller] = {
    "symbols": _vote_on_symbols,
    "capitals": _vote_on_capitals,
    "letters": _vote_on_letters,
    "repetition": _vote_on_repetition,
    "vocabulary": _vote_on_vocabulary,
    "compressibility": _vote_on_compressibility,
    "sentences": _vote_on_sentences,
    "function_words": _vote_on_function_words,
}


@dataclass(frozen=True)
class LabelModel:
    """Class priors and ``vote_rates[labeller, class, vote]``, excluding abstentions.

    Abstentions carry no evidence, so a labeller is informative only if it can vote both ways.
    """

    class_shares: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
    ) -> "LabelModel":
        """Run expectation-maximisation on distinct vote patterns until the likelihood converges.

        At initialisation, each bad vote halves a pattern's probability of being good. A weak prior
        that labellers are better than chance prevents label switching.
        """
        one_hot_votes = _one_hot(patterns)
        prior = np.array([[2.0, 0.5], [0.5, 2.0]])
        p_good = 0.5 ** (patterns == BAD).sum(axis=1)
        objective = -np.inf
        while True:
            expected_counts = counts[:, None] * np.stack([1 - p_good, p_good], axis=1)
            vote_counts = (
                np.einsum("pc,plv->lcv", expected_counts, one_hot_votes) + prior
            )
            sizes = expected_counts.sum(axis=0) + 1
            model = cls(
                sizes / sizes.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            p_good = model.posterior(patterns)
            prev_objective = objective
            objective = counts @ np.logaddexp(*model._log_joint(patterns).T)
            objective += (prior * np.log(model.vote_rates)).sum() + np.log(
                model.class_shares
            ).sum()
            if objective - prev_objective <= tolerance * (counts.sum() + 1):
                return model

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labeller, excluding abstentions."""
        joint = self.vote_rates * self.class_shares[:, None]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of ``GOOD`` for each row of votes."""
        log_joint = self._log_joint(votes)
        return sigmoid(log_joint[:, GOOD] - log_joint[:, BAD])

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        log_likelihood = np.einsum(
            "plv,lcv->pc", _one_hot(votes), np.log(self.vote_rates)
        )
        return log_likelihood + np.log(self.class_shares)


@dataclass(frozen=True)
class QualityClassifier:
    """Linear model over hashed features, with estimated accuracies keyed by labeller name."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    hash_bits: int = 18,
    max_texts: int = 4000,
    max_bytes: int = 12_000_000,
) -> QualityClassifier:
    """Fit the label model on the votes for all documents, then train the scorer on a sample.

    The label model collects only document counts per vote pattern. The sample has at most
    ``max_texts`` distinct texts and stops growing once it reaches ``max_bytes``. With no training
    data, the classifier scores every text that contains words as 0.5.
    """

    def apply_labellers(stats: TextStatistics) -> pa.Array:
        votes = np.stack([labeller(stats) for labeller in labellers.values()], axis=1)
        return to_list_array(
            votes.astype(np.int8).ravel(), np.arange(len(votes) + 1) * len(labellers)
        )

    def label_batch(texts: pa.Array) -> list:
        return [apply_labellers(TextStatistics(as_bytes(texts)))]

    def extract_features(texts: pa.Array) -> tuple:
        stats = TextStatistics(as_bytes(texts))
        packed_keys = offsets_to_run_ids(
            stats.words.bounds
        ) << hash_bits | _hash_features(stats, hash_bits)
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        row_ids = packed_keys >> hash_bits
        indices = packed_keys & ((1 << hash_bits) - 1)
        offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
        freqs = counts / stats.n_words[row_ids]
        sort_keys = hash_items(stats.texts).view(np.int64)
        return (
            sort_keys,
            apply_labellers(stats),
            to_list_array(indices, offsets),
            to_list_array(freqs, offsets),
        )

    votes_df = annotate(docs.select("text"), label_batch, "votes array<tinyint>")
    pattern_counts = sorted(
        collect_at_most(
            votes_df.groupBy("votes").count(), MAX_VOTE_PATTERNS, "patterns"
        )
    )
    patterns = np.array([votes for votes, _ in pattern_counts], np.int64).reshape(
        -1, len(labellers)
    )
    label_model = LabelModel.fit(
        patterns, np.array([count for _, count in pattern_counts], np.float64)
    )

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    sample_df = sample_texts(docs, max_texts, max_bytes).repartition(
        min(parallelism, 16)
    )
    schema = (
        "order bigint, votes array<tinyint>, slots array<int>, shares array<double>"
    )
    examples = (
        annotate(sample_df, extract_features, schema)
        .drop("text")
        .toArrow()
        .sort_by("order")
    )
    votes, indices, freqs = (
        examples[c].combine_chunks() for c in ("votes", "slots", "shares")
    )
    targets = label_model.posterior(votes.values.to_numpy().reshape(-1, len(labellers)))
    weights, bias = _fit_scorer(
        indices.offsets.to_numpy(),
        indices.values.to_numpy(),
        freqs.values.to_numpy(),
        targets,
    )
    accuracies = dict(zip(labellers, label_model.accuracies.tolist()))
    padded_weights = np.pad(weights, (0, (1 << hash_bits) - len(weights)))
    return QualityClassifier(padded_weights, bias, accuracies)


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability that a document is good) and ``kept`` (``score >= threshold``).

    Null texts and texts without words score 0. Long texts are not truncated. Duplicate rows get the
    same score, existing output columns are overwritten, and empty input yields empty output.
    """
    hash_bits = len(classifier.weights).bit_length() - 1

    def score_batch(texts: pa.Array) -> tuple:
        stats = TextStatistics(as_bytes(texts))
        word_weights = classifier.weights[_hash_features(stats, hash_bits)].sum(axis=0)
        mean = sum_runs(word_weights, stats.words.bounds) / np.maximum(stats.n_words, 1)
        scores = sigmoid(mean + classifier.bias) * (stats.n_words > 0)
        return scores, scores >= threshold

    return annotate(docs, score_batch, "score double, kept boolean")


def _one_hot(votes: np.ndarray) -> np.ndarray:
    return (votes[..., None] == (BAD, GOOD)).astype(np.float64)


def _hash_features(stats: TextStatistics, hash_bits: int) -> np.ndarray:
    """Return three hashed feature indices per word: token, word shape and repetition flag."""
    words = stats.words
    token = hash_items(stats.vocabulary.to_numpy(zero_copy_only=False))[stats.codes]
    first, last = (
        _CLASS_OF_BYTE[words.data[pos]] for pos in (words.starts, words.ends - 1)
    )
    is_short = (words.ends - words.starts <= 3).astype(np.uint64)
    shape = mix64(((first * 16 + last) * 2 + is_short) * 4)
    repeat = mix64(stats.is_repeated.astype(np.uint64) + 1)
    return (np.stack([token, shape, repeat]) >> np.uint64(64 - hash_bits)).view(
        np.int64
    )


def _fit_scorer(
    offsets: np.ndarray,
    indices: np.ndarray,
    freqs: np.ndarray,
    targets: np.ndarray,
    l2: float = 0.1,
    tolerance: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression on soft labels using conjugate gradients with Newton steps."""
    row_ids = offsets_to_run_ids(offsets)
    n_features = int(indices.max(initial=0)) + 1

    def predict(weights: np.ndarray) -> np.ndarray:
        return sum_runs(weights[indices] * freqs, offsets) + weights[-1]

    def loss(weights: np.ndarray, logits: np.ndarray) -> float:
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2 * weights @ weights / 2

    weights, logits = np.zeros(n_features + 1), np.zeros(len(targets))
    direction = np.zeros(n_features + 1)
    prev_grad = np.ones(n_features + 1)
    while True:
        probs = sigmoid(logits)
        errors = probs - targets
        grad = np.append(
            np.bincount(indices, errors[row_ids] * freqs, n_features), errors.sum()
        )
        grad += l2 * weights
        if grad @ grad <= tolerance**2 * len(targets):
            return weights[:-1], float(weights[-1])
        direction = (
            max(0, grad @ (grad - prev_grad) / (prev_grad @ prev_grad)) * direction
            - grad
        )
        logit_delta, prev_grad = predict(direction), grad
        curvature = (probs * (1 - probs)) @ logit_delta**2 + l2 * direction @ direction
        step = -(grad @ direction) / curvature
        current_loss = loss(weights, logits)
        while (
            loss(weights + step * direction, logits + step * logit_delta) > current_loss
        ):
            step /= 2
        weights, logits = weights + step * direction, logits + step * logit_delta
