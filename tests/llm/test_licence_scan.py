"""Tests that licence names match at any position and notices match fuzzily but need key phrases."""

import math
import random
import re

import pytest

from cohortsmith.llm.licence_notices import NOTICES, Template
from cohortsmith.llm.licence_scan import compute_licence_idf, scan_licences
from cohortsmith.llm.queries import licence_labels
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents, generate_prose
from tests.support import get_physical_plan


def run_licence_scan(spark, texts):
    docs = make_documents(spark, texts)
    return scan_licences(docs, compute_licence_idf(docs))


def test_licence_names_match_brute_force_on_random_name_fragments(spark):
    rng = random.Random(0)
    fragments = [
        "GNU general",
        "public License",
        "license",
        "MIT",
        "cc",
        "by",
        "Apache",
        "mİt",
    ]
    texts = [rng.choice(" -\n").join(rng.choices(fragments, k=n)) for n in range(60)]
    matches_per_doc = collect_by_id(run_licence_scan(spark, texts), "licences")
    names = [
        [(match.start, match.label) for match in matches if match.is_name]
        for matches in matches_per_doc
    ]
    assert names == [brute_force.find_licence_names(text) for text in texts]


def test_detects_every_notice_embedded_in_text(spark):
    texts = [
        f"{generate_prose(1, 20)}\n# {notice.text.upper()}.\n{generate_prose(2, 20)}"
        for notice in NOTICES
    ]
    for notice, matches in zip(
        NOTICES, collect_by_id(run_licence_scan(spark, texts), "licences")
    ):
        assert (notice.label, 20, 1.0) in [
            (match.label, match.start, match.score) for match in matches
        ]


def test_changed_wording_lowers_score_and_missing_key_phrase_prevents_match(spark):
    notice = next(notice.text for notice in NOTICES if notice.label == "bsd")
    texts = [
        notice.replace("modification", "any kind of change").removeprefix(
            "Redistribution "
        ),
        notice.replace("are permitted", "are not permitted"),
        " ".join(reversed(notice.split())),
        "Licensed under the Apache License, Version 1.1",
        None,
    ]
    (labels, score), *others = collect_by_id(
        run_licence_scan(spark, texts), "labels", "score"
    )
    assert labels == ["bsd"] and 0.75 < score < 1
    assert others == [([], 0.0), ([], 0.0), (["apache"], 1.0), ([], 0.0)]


def test_idf_counts_documents_and_single_word_custom_templates_match(spark):
    docs = make_documents(spark, ["Beerware, beerware", "free beerware", None])
    templates = [Template("beer", "Beerware"), Template("other", "unseen terms")]
    idf = compute_licence_idf(docs, templates)
    assert (idf["beerware"], idf["unseen"]) == pytest.approx(
        (1 + math.log(4 / 3), 1 + math.log(4))
    )
    assert collect_by_id(scan_licences(docs, idf, templates), "licences.start") == [
        [0, 1],
        [1],
        [],
    ]


def test_scan_runs_in_jvm_and_tokenizes_each_text_once(spark, sample_corpus):
    plan = get_physical_plan(licence_labels(spark, sample_corpus).where("score > 0.9"))
    assert not re.search("Python|Arrow|Pandas|Join|hashpartitioning", plan)
    assert plan.count("regexp_extract_all") == 1
