"""Compare Burrows-Wheeler transform merging and repeated-span removal with brute-force results."""

import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortsmith.llm.burrows_wheeler import END_SYMBOL, Transform, merge
from cohortsmith.llm.repeated_spans import remove_repeated_spans
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents, generate_prose
from tests.parallel import side_by_side

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=20).map(bytes)


def collect_span_removals(spark, texts, *args):
    deduped_df = remove_repeated_spans(make_documents(spark, texts), *args)
    rows = collect_by_id(deduped_df, "n_bytes", "removed_spans", "kept")
    return [
        (size, list(map(tuple, spans)), bytes(deduped)) for size, spans, deduped in rows
    ]


@settings(max_examples=300)
@given(
    st.lists(st.lists(BYTE_STRINGS, max_size=4), min_size=1, max_size=4),
    st.integers(1, 25),
)
def test_bwt_merge_matches_full_suffix_sort(shards, depth):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (string[offset:], index, string[offset - 1] + 1 if offset else END_SYMBOL)
        for index, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    last_columns = [Transform.of(shard).last for shard in shards]
    interleave, _ = merge(last_columns, 21)
    assert np.concatenate(last_columns)[interleave].tolist() == [
        prev_symbol for *_, prev_symbol in suffixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)
    ]
    assert merge(last_columns, depth)[1].tolist() == [
        min(length, depth) for length in lcp_lengths
    ]


def test_span_removal_edge_cases(spark):
    texts = [
        "xx abcde yy",
        "zzabcdezz",
        "-abcd-",
        "mnmnmnm",
        "ééé",
        "1éé1",
        "tail12",
        "345",
    ]
    assert collect_span_removals(spark, [*texts, "12345", "2ééè"], 5) == [
        (11, [(3, 8)], b"xx  yy"),
        (9, [(2, 7)], b"zzzz"),
        (6, [], b"-abcd-"),
        (7, [(0, 7)], b""),
        (6, [(0, 5)], "é".encode()[1:]),
        (6, [], "1éé1".encode()),
        (6, [], b"tail12"),
        (3, [], b"345"),
        (5, [], b"12345"),
        (7, [(1, 6)], b"2" + "è".encode()[1:]),
    ]


@pytest.mark.parametrize(
    "length, max_task_bytes", [(1, 10**6), (13, 10**6), (13, 100), (40, 200)]
)
@side_by_side
def test_removes_dense_repeats_with_and_without_anchor_skew(
    spark, length, max_task_bytes
):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, length + 9))) for _ in range(60)
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(40)
    ] + ["c"]
    assert collect_span_removals(
        spark, texts, length, max_task_bytes
    ) == brute_force.repeats(texts, length)


def test_handles_boilerplate_above_and_below_min_length(spark, as_if_large):
    passage = generate_prose(1, 60)
    line = generate_prose(2, 100)[:190]
    boilerplate = (passage, line, "")
    texts = [
        generate_prose(n, 50) + boilerplate[n % 3] + generate_prose(-n - 1000, 50)
        for n in range(10, 160)
    ]
    texts.append(generate_prose(3, 20_000) + passage + generate_prose(4, 20_000))
    assert collect_span_removals(spark, texts, 200, 2000) == brute_force.repeats(
        texts, 200
    )
