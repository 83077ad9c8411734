"""Tests for the divergence rules and weak-label classifier, evaluated on held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortsmith.llm import queries
from cohortsmith.llm.divergence import (
    QualityRules,
    apply_quality_rules,
    jensen_shannon_divergence,
    build_language_references,
)
from cohortsmith.llm.text_statistics import TextStatistics
from cohortsmith.llm.weak_labels import (
    ABSTAIN,
    LabelModel,
    fit_quality_classifier,
    score_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_documents,
    generate_prose,
)
from tests.support import table

PROSE_ROWS = [
    (n, generate_prose(n, 200, lang), lang, None)
    for n, lang in enumerate(["aa", "bb"] * 10)
]


@pytest.fixture(scope="module")
def references(spark):
    ineligible_rows = [
        (50, "short", "cc", None),
        (51, "on " * 900, "aa", None),
        (52, generate_prose(1), None, None),
    ]
    return build_language_references(
        table(spark, DOCUMENTS_SCHEMA, PROSE_ROWS + ineligible_rows).repartition(3)
    )


@settings(max_examples=300)
@given(st.lists(st.text("ab#é\U0001f600 \n\r\0", max_size=40), min_size=1, max_size=4))
def test_base_counts_match_brute_force(texts):
    stats = TextStatistics([text.encode() for text in texts])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    actual = list(zip(*[getattr(stats, name).tolist() for name in names]))
    assert actual == [brute_force.base_counts(text)[:-1] for text in texts]


def test_base_rules_at_threshold_boundaries():
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    stats = TextStatistics([" ".join(words).encode() for words in texts])
    assert QualityRules().fails_base(stats).tolist() == [True, False, False, True]


def test_jensen_shannon_divergence_matches_known_values():
    divergences = jensen_shannon_divergence(
        np.array([[3, 0], [0, 7], [5, 5]]), np.array([2, 0])
    )
    assert divergences == pytest.approx([0, 1, 1.5 - 0.75 * math.log2(3)])


def test_references_aggregate_all_eligible_documents_per_language(references):
    assert list(references) == ["aa", "bb"]
    counts = Counter(
        w.encode()
        for _, text, lang, _ in PROSE_ROWS
        if lang == "aa"
        for w in text.split()
    )
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:32]
    assert references["aa"].words == top_words
    assert references["aa"].word_counts[:-1].tolist() == [
        counts[word] for word in top_words
    ]
    assert references["aa"].word_counts.sum() == counts.total()
    assert references["aa"].class_counts.sum() == sum(
        len(word) * n for word, n in counts.items()
    )


def test_divergence_rules_reject_low_quality_texts_and_skip_short_texts(
    spark, references
):
    clean_text = generate_prose(90, 300)
    keywords = " ".join(
        word for word in generate_prose(91, 900).split() if len(word) > 7
    )
    cases = [
        (clean_text, "aa", True),
        (clean_text.replace(" ", "### ", 150), "aa", False),
        (keywords, "aa", False),
        (generate_prose(92, 300, "bb"), "aa", False),
        (generate_prose(92, 300, "bb"), None, True),
        (clean_text, "unheard of", True),
        ("SHORT ### SHOUT", "aa", True),
    ]
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [(n, *case[:2], None) for n, case in enumerate(cases)]
    )
    result_df = apply_quality_rules(docs_df, references, QualityRules(min_words=1))
    assert collect_by_id(result_df, "base_failed", "kept") == [
        (False, kept) for *_, kept in cases
    ]
    assert collect_by_id(result_df, "reference_lang")[4:6] == ["bb", "aa"]


def test_falls_back_to_base_rules_without_references(spark):
    result_df = apply_quality_rules(
        make_documents(spark, [generate_prose(1).upper(), None]), {}
    )
    assert collect_by_id(result_df, "kept", "word_distance") == [
        (True, None),
        (False, None),
    ]


def test_quality_rules_match_labels(spark, sample_corpus, sample_labels):
    result_pdf = (
        queries.quality_verdicts(spark, sample_corpus).toPandas().merge(sample_labels)
    )
    result_pdf = result_pdf[~result_pdf.base_failed]
    assert result_pdf.groupby("quality").kept.mean().tolist() == pytest.approx(
        [0, 1], abs=0.05
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    true_labels = rng.random(40_000) < 0.7
    votes = (true_labels[:, None] == (rng.random((40_000, 5)) < accuracies)).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.class_shares == pytest.approx([0.3, 0.7], abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > (
        majority_vote == true_labels
    ).mean() + 0.04


def test_classifier_matches_labels_on_held_out_documents(
    spark, sample_corpus, sample_labels
):
    docs_df = queries.documents(spark, sample_corpus)
    is_labelled = docs_df.doc_id.isin(sample_labels.doc_id.tolist())
    classifier = fit_quality_classifier(docs_df.where(~is_labelled))
    scored_pdf = (
        score_quality(docs_df.where(is_labelled), classifier)
        .toPandas()
        .merge(sample_labels)
    )
    assert scored_pdf.groupby("quality").kept.mean().tolist() == pytest.approx(
        [0, 1], abs=0.06
    )
    assert all(0.5 < accuracy < 1 for accuracy in classifier.accuracies.values())


def test_classifier_fit_on_empty_corpus_returns_neutral_score(spark):
    classifier = fit_quality_classifier(make_documents(spark, []))
    scored_df = score_quality(make_documents(spark, ["words", " ", None]), classifier)
    assert collect_by_id(scored_df, "score", "kept") == [
        (0.5, True),
        (0.0, False),
        (0.0, False),
    ]
