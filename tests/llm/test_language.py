"""Tests for code lengths against a byte-by-byte reference coder, and predictions on unseen text."""

import numpy as np
import pytest

from cohortsmith.llm import language
from cohortsmith.llm.language import fit_language_model, identify_languages
from cohortsmith.llm.queries import predict_languages
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    collect_by_id,
    make_documents,
    generate_prose,
)
from tests.parallel import side_by_side
from tests.support import table

LABELLED_ROWS = [
    (n, generate_prose(n, lang=lang), lang, None)
    for n, lang in enumerate([*SYLLABLES] * 6)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, DOCUMENTS_SCHEMA, LABELLED_ROWS))


@pytest.mark.parametrize("order", [0, 2, 6])
@side_by_side
def test_code_lengths_match_brute_force(spark, order):
    fitted_model = fit_language_model(
        table(spark, DOCUMENTS_SCHEMA, LABELLED_ROWS), order
    )
    texts = [
        b"",
        b"t",
        generate_prose(50).encode(),
        b"\0\0\xff",
        b"",
        generate_prose(51, lang="bb").encode(),
        b"th",
    ]
    for label, bits in zip(fitted_model.trees, fitted_model.code_lengths(texts).T):
        training_texts = [
            text.encode() for _, text, lang, _ in LABELLED_ROWS if lang == label
        ]
        expected = [
            brute_force.partial_match_bits(text, training_texts, order)
            for text in texts
        ]
        assert bits == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"", b"the on", b"qqqq", b"sch"])
def test_next_byte_probabilities_sum_to_one(model, context):
    extended_bits = model.code_lengths([context + bytes([byte]) for byte in range(256)])
    assert np.exp2(model.code_lengths([context]) - extended_bits).sum(
        axis=0
    ) == pytest.approx(1)


def test_context_is_preserved_across_chunk_boundaries(model, monkeypatch):
    texts = [generate_prose(60).encode(), b"on", generate_prose(61).encode()]
    unchunked_bits = model.code_lengths(texts)
    monkeypatch.setattr(language, "CHUNK_BYTES", 37)
    assert model.code_lengths(texts) == pytest.approx(unchunked_bits)


def test_identifies_unseen_text_and_rejects_non_alphabetic_text_and_unknown_scripts(
    spark, model
):
    texts = [
        *(generate_prose(99, 6, lang) for lang in SYLLABLES),
        None,
        "",
        "12 + 3",
        "中文的句子没有见过",
    ]
    predictions = collect_by_id(
        identify_languages(make_documents(spark, texts), model), "lang_pred", "accepted"
    )
    assert predictions[:-1] == [
        *((lang, True) for lang in SYLLABLES),
        *[("und", False)] * 3,
    ]
    assert predictions[-1] in [(lang, False) for lang in SYLLABLES]


def test_ties_are_broken_alphabetically(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "same words", "zz", None), (2, "same words", "mm", None)],
    )
    predictions = identify_languages(docs, fit_language_model(docs))
    assert collect_by_id(predictions, "lang_pred", "score") == [("mm", 0.5)] * 2


def test_model_without_languages_predicts_undetermined(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, "words", None, None)])
    assert collect_by_id(
        identify_languages(docs, fit_language_model(docs)), "lang_pred"
    ) == ["und"]


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out = collect_by_id(
        predict_languages(table(spark, DOCUMENTS_SCHEMA, LABELLED_ROWS)), "held_out"
    )
    relabelled_rows = [
        (n, text, "leak" if held_out[n] else lang, None)
        for n, text, lang, _ in LABELLED_ROWS
    ]
    assert any(held_out)
    predictions = collect_by_id(
        predict_languages(table(spark, DOCUMENTS_SCHEMA, relabelled_rows)), "lang_pred"
    )
    assert predictions == [lang for _, _, lang, _ in LABELLED_ROWS]
