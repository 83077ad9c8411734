"""Check index search, connected components and the Jaccard join against brute-force results."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortsmith.llm.arrays import sizes_to_offsets
from cohortsmith.llm.block_search import TileSize
from cohortsmith.llm.components import connected_components
from cohortsmith.llm.divide_skip import InvertedIndex
from cohortsmith.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm import brute_force
from tests.llm.corpora import replace_random_words, generate_prose
from tests.parallel import side_by_side
from tests.support import assert_same_rows, measured, table

DOCS_SCHEMA = "doc_id bigint, text string"
RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def make_word_sequence(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@settings(max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=12),
    st.data(),
)
def test_search_returns_records_meeting_overlap_threshold(token_sets, data):
    records = [
        [token for token in tokens for _ in range(1 + token % 3)]
        for tokens in token_sets
    ]
    index = InvertedIndex(
        np.concatenate(records), sizes_to_offsets([len(tokens) for tokens in records])
    )
    threshold = data.draw(st.integers(1, len(records[0]) + 1))
    candidate_ids = range(
        data.draw(st.integers(0, len(token_sets) - 1)), len(token_sets)
    )
    overlaps = {
        record_id: sum(token in token_sets[record_id] for token in records[0])
        for record_id in candidate_ids
    }
    expected = {
        record_id: overlap
        for record_id, overlap in overlaps.items()
        if overlap >= threshold
    }
    assert dict(zip(*index.search(0, threshold, candidate_ids))) == expected


@pytest.mark.parametrize("edges_per_task", [10, 1000])
@side_by_side
def test_shuffled_chain_and_star_graphs_form_two_components(spark, edges_per_task):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(999, n) for n in range(200, 230)], (500, 500)]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in [*range(201, 230), 999]
    ]
    edges_df = table(spark, "a bigint, b bigint", edges * 2).repartition(7)
    assert_same_rows(connected_components(edges_df, edges_per_task), expected)


def test_handles_threshold_boundary_transitive_matches_short_texts_and_null_or_duplicate_ids(
    spark,
):
    docs = [
        *[
            (1, make_word_sequence(0, 13)),
            (2, make_word_sequence(1, 14)),
            (3, make_word_sequence(2, 15)),
        ],
        *[(4, make_word_sequence(100, 112)), (5, make_word_sequence(101, 113))],
        *[(6, "Two  Words"), (7, "two\nwords"), (8, "two words É"), (9, "two words é")],
        *[(10, None), (11, None), (12, " "), (12, " ")],
        *[
            (None, "no id"),
            (None, "no id"),
            (None, "half"),
            (13, "half"),
            (13, "other"),
        ],
    ]
    joined_df = jaccard_join(table(spark, DOCS_SCHEMA, docs))
    assert_same_rows(
        joined_df.select(RESULT_COLUMNS),
        [
            *[(1, 9, 1, 1), (2, 9, 1, 2), (3, 9, 1, 1), (4, 8, 4, 0), (5, 8, 5, 0)],
            *[(6, 1, 6, 1), (7, 1, 6, 1), (8, 1, 8, 0), (9, 1, 9, 0)],
            *[(10, 0, 10, 0), (11, 0, 11, 0), (12, 0, 12, 0), (12, 0, 12, 0)],
            *[(None, 1, None, 1), (None, 1, None, 1), (None, 1, 13, 1), (13, 1, 13, 1)],
            (13, 1, 13, 0),
        ],
    )
    expected_docs = [docs[row] for row in (0, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 16, 17)]
    assert_same_rows(
        drop_near_duplicates(table(spark, DOCS_SCHEMA, docs)), expected_docs
    )


def make_near_duplicate_clusters(seed):
    rng = random.Random(seed)
    originals = [generate_prose(1, 90)] * 4 + [
        generate_prose(2, 40),
        generate_prose(3, 12),
        generate_prose(1, 70),
        generate_prose(1, 104),
    ]
    texts = [
        replace_random_words(rng.choice(originals), n, rng.choice([0, 1, 1, 2, 3]))
        for n in range(200)
    ]
    texts += [
        f"{generate_prose(4, 30)} {make_word_sequence(9 * n, 9 * n + n % 7)}"
        for n in range(40)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "operator, words, threshold, tile",
    [
        (jaccard_join, 5, Fraction(4, 5), 500),
        (jaccard_join, 5, Fraction(4, 5), 9),
        (jaccard_join, 2, Fraction(1, 2), 25),
        (jaccard_join, 1, 1, 500),
        (drop_near_duplicates, 5, Fraction(4, 5), 4),
        (drop_near_duplicates, 2, Fraction(9, 10), 9),
    ],
)
@side_by_side
def test_dense_near_duplicate_clusters_match_brute_force(
    spark, as_if_large, operator, words, threshold, tile
):
    docs = make_near_duplicate_clusters(tile)
    expected = brute_force.find_jaccard_components(docs, words, threshold)
    result_df = operator(
        table(spark, DOCS_SCHEMA, docs), words, float(threshold), TileSize(records=tile)
    )
    if operator is jaccard_join:
        assert_same_rows(result_df.select(RESULT_COLUMNS), expected)
    else:
        assert_same_rows(
            result_df.select("doc_id"),
            {(component,) for _, _, component, _ in expected},
        )


def test_deduplicating_large_cluster_avoids_all_pairs_tile_comparison(spark):
    num_docs, words_per_doc = 3000, 20
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        [
            (n, replace_random_words(make_word_sequence(0, words_per_doc), n, 2))
            for n in range(num_docs)
        ],
    )
    with measured(spark) as metrics:
        assert drop_near_duplicates(docs_df, 1, 0.6, TileSize(records=8)).count() == 1
    assert (
        metrics.rows_shuffled
        < 4 * words_per_doc * num_docs
        < num_docs * num_docs / 8 / 4
    )
