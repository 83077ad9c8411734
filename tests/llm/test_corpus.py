"""Tests for the helpers shared by the corpus operators."""

import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortsmith.llm.arrays import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    merge_ranges,
    slice_by_budget,
)
from cohortsmith.llm.corpus import annotate, sample_texts, look_up, store, stores_result
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_documents
from tests.support import assert_same_rows, get_physical_plan, table


@settings(max_examples=200)
@given(st.lists(st.text("aB1 \n\x0b.é\0", max_size=12), min_size=1, max_size=5))
def test_tokenization_matches_regex_reference(texts):
    encoded = [text.encode() for text in texts]
    for tokenized, split in [
        (TokenizedTexts(encoded), brute_force.spaced_words),
        (
            TokenizedTexts(encoded, NOT_ALPHANUMERIC, lower=True),
            brute_force.plain_words,
        ),
    ]:
        codes, vocabulary = tokenized.encode()
        actual = [word.decode() for word in vocabulary.take(codes).to_pylist()]
        assert actual == [word for text in texts for word in split(text)]
        assert tokenized.counts.tolist() == [len(split(text)) for text in texts]


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 12), st.integers(1, 4))))
def test_merges_overlapping_and_adjacent_ranges(ranges):
    rows, starts, lengths = np.array(ranges, np.int64).reshape(-1, 3).T
    for row, merged in enumerate(
        merge_ranges(rows, starts, starts + lengths, 3).to_pylist()
    ):
        covered = {
            start + k
            for range_row, start, length in ranges
            if range_row == row
            for k in range(length)
        }
        assert [
            tuple(run.values()) for run in merged
        ] == brute_force.find_contiguous_runs(covered)


def test_slice_by_budget_isolates_oversized_item():
    slices = slice_by_budget(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_sample_respects_limits_and_ignores_duplicates_and_partitioning(spark):
    rows = [(n, f"text {n:05d}", "big", None) for n in range(3000)] + [
        (0, "few", "small", None)
    ]
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, (1, "", "small", None), (2, "unlabelled", None, None)],
    )
    sample = sample_texts(docs, 40, 10**6, col("lang"), max_groups=2)
    assert_same_rows(sample.groupBy("group").count(), [("big", 40), ("small", 1)])
    with_duplicates = docs.union(
        table(spark, DOCUMENTS_SCHEMA, rows[:1] * 5000)
    ).repartition(5)
    assert_same_rows(
        sample_texts(with_duplicates, 40, 10**6, col("lang"), max_groups=2), sample
    )
    assert sample_texts(docs.where("lang = 'big'"), 40, max_bytes=95).count() == 10
    with pytest.raises(ValueError, match="more than 1 groups"):
        sample_texts(docs, 40, 10**6, col("lang"))


def test_filter_on_annotation_evaluates_udf_once(spark):
    annotated = annotate(
        make_documents(spark, ["a"]), lambda texts: [[1] * len(texts)], "n int"
    )
    assert get_physical_plan(annotated.where("n = 1")).count(") ArrowEvalPython") == 1


def test_text_used_only_for_join_key_is_not_shuffled(spark, as_if_large):
    docs = store(make_documents(spark, ["a"]))
    lookup_table = table(spark, "key int, n int", [(1, 7)])
    joined = look_up(docs, F.length("text"), lookup_table).select("doc_id", "n")
    assert_same_rows(joined, [(0, 7)])
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", get_physical_plan(joined))
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)


def test_stores_result_cleans_up_intermediate_tables(spark):
    intermediate_files = []

    @stores_result
    def double_rows(df, times):
        intermediate = double_rows(df, times - 1) if times > 1 else store(df)
        intermediate_files.extend(
            Path(file.removeprefix("file:")) for file in intermediate.inputFiles()
        )
        return intermediate.union(intermediate)

    assert double_rows(spark.range(1), 2).count() == 4
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
