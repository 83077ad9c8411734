"""Tests that the multi-pattern search has no false negatives or false positives."""

import random

import pytest

from cohortsmith.llm.arrays import TokenizedTexts
from cohortsmith.llm.decontamination import PatternTable, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents, generate_prose
from tests.parallel import side_by_side
from tests.support import get_physical_plan, table

ITEMS_SCHEMA = "item_id bigint, text string"


def collect_contamination(spark, texts, items, **options):
    annotated = find_contamination(
        make_documents(spark, texts), table(spark, ITEMS_SCHEMA, items), **options
    )
    rows = collect_by_id(annotated, "n_words", "hit_spans", "item_ids")
    return [(n_words, list(map(tuple, spans)), ids) for n_words, spans, ids in rows]


@pytest.mark.parametrize(
    "window, max_bytes", [(1, 10**6), (4, 10**6), (7, 10**6), (6, 500)]
)
@side_by_side
def test_dense_hits_match_brute_force_in_single_or_multiple_passes(
    spark, window, max_bytes
):
    rng = random.Random(window)
    # Two of the words have the same length and first eight bytes, so their hashes collide.
    vocabulary = ["a", "B", "samestart1", "samestart2", "é"]

    def generate_text(max_words):
        return "-".join(
            rng.choices(vocabulary, k=rng.randint(min(window, 3), max_words))
        )

    texts = [generate_text(400) for _ in range(30)]
    items = [(n, generate_text(14)) for n in range(25)]
    expected = brute_force.contamination(texts, items, window)
    assert any(hits for _, hits, _ in expected)
    actual = collect_contamination(
        spark, texts, items, window=window, max_pattern_bytes=max_bytes
    )
    assert actual == [
        (n_words, brute_force.find_contiguous_runs(hits), ids)
        for n_words, hits, ids in expected
    ]


def test_handles_short_null_and_duplicate_items_and_document_boundaries(spark):
    items = [
        (10, "One, two!"),
        *[(9, "one two")] * 2,
        (None, "six"),
        (5, None),
        (6, "..."),
    ]
    texts = ["zero ONE\ntwo one two", "ends in one", "two begins", "six", None]
    assert collect_contamination(spark, texts, items) == [
        (5, [(1, 5)], ["10", "9"]),
        (3, [], []),
        (2, [], []),
        (1, [(0, 1)], []),
        (0, [], []),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_contamination(spark, ["some words"], []) == [(2, [], [])]


def test_shift_table_skips_most_of_uncontaminated_text(monkeypatch):
    items = TokenizedTexts([generate_prose(1, 200).encode()])
    text = TokenizedTexts([generate_prose(2, 20_000, "bb").encode()])
    patterns = PatternTable(items, items.encode()[0], items.window_starts(10), 10)
    hashed_positions = []
    block_hashes = patterns._block_hashes

    def spy_block_hashes(words, starts):
        hashed_positions.extend(starts)
        return block_hashes(words, starts)

    monkeypatch.setattr(patterns, "_block_hashes", spy_block_hashes)
    assert len(patterns.search(text)[0]) == 0
    assert len(hashed_positions) < len(text) / 6


def test_documents_are_not_shuffled(spark):
    annotated = find_contamination(
        make_documents(spark, ["a"]), table(spark, ITEMS_SCHEMA, [(1, "a")])
    )
    assert "Exchange" not in get_physical_plan(annotated)
