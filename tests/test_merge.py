"""Tests for merges and their audit metrics."""

import pytest

from cohortsmith.operators.merge import (
    JOIN_TYPES,
    Merge,
    MergeStep,
    chain_merges,
    fan_out,
    ledger,
)
from tests.parallel import side_by_side
from tests.support import assert_same_rows, collect_rows, table


@pytest.fixture
def left(spark):
    return table(spark, "v string, k int", [("a", 1), ("b", 2), ("c", 3), ("d", None)])


@pytest.fixture
def right(spark):
    return table(spark, "k int, v string", [(1, "w"), (1, "x"), (4, "y"), (None, "z")])


@pytest.mark.parametrize(
    "how, columns, expected",
    [
        ("inner", "v k v_right", [("a", 1, "w"), ("a", 1, "x")]),
        (
            "left",
            "v k v_right",
            [
                ("a", 1, "w"),
                ("a", 1, "x"),
                ("b", 2, None),
                ("c", 3, None),
                ("d", None, None),
            ],
        ),
        (
            "right",
            "v k v_right",
            [("a", 1, "w"), ("a", 1, "x"), (None, 4, "y"), (None, None, "z")],
        ),
        (
            "full",
            "v k k_right v_right",
            [
                ("a", 1, 1, "w"),
                ("a", 1, 1, "x"),
                ("b", 2, None, None),
                ("c", 3, None, None),
                ("d", None, None, None),
                (None, None, 4, "y"),
                (None, None, None, "z"),
            ],
        ),
        ("semi", "v k", [("a", 1)]),
        ("anti", "v k", [("b", 2), ("c", 3), ("d", None)]),
    ],
)
def test_output_and_ledger_for_each_join_type(
    left, right, at_both_sizes, how, columns, expected
):
    merge = Merge(left, right, "k", how, "step")
    assert merge.rows.columns == columns.split()
    assert_same_rows(merge.rows, expected)
    output_shape = (len(expected), len(columns.split()))
    assert collect_rows(ledger([merge])) == [
        (1, "step", how, 4, 2, 4, 2, *output_shape, 1, 3, 75.0)
    ]


@pytest.mark.parametrize(
    "how, columns, expected",
    [
        ("inner", "a b v w", [(1, "x", "both", "found")]),
        ("semi", "a b v", [(1, "x", "both")]),
        ("anti", "a b v", [(1, "y", "half"), (1, None, "null")]),
        ("right", "v a b w", [("both", 1, "x", "found"), (None, 1, None, "lost")]),
        (
            "full",
            "a b v a_right b_right w",
            [
                (1, "x", "both", 1, "x", "found"),
                (1, "y", "half", None, None, None),
                (1, None, "null", None, None, None),
                (None, None, None, 1, None, "lost"),
            ],
        ),
    ],
)
@side_by_side
def test_composite_key_requires_all_columns_equal_and_non_null(
    spark, as_if_large, how, columns, expected
):
    left_rows = [(1, "x", "both"), (1, "y", "half"), (1, None, "null")]
    left_df = table(spark, "a int, b string, v string", left_rows)
    right_df = table(
        spark, "a int, b string, w string", [(1, "x", "found"), (1, None, "lost")]
    )
    merge = Merge(left_df, right_df, ["a", "b"], how)
    assert merge.rows.columns == columns.split()
    assert_same_rows(merge.rows, expected)
    assert collect_rows(merge.entry().select("output_rows", "matched_both")) == [
        (len(expected), 1)
    ]


def test_materialized_merge_derives_same_ledger_entry_from_markers(left, right):
    assert_same_rows(
        Merge(left, right, "k").store().entry(), Merge(left, right, "k").entry()
    )


def test_empty_left_side_reports_no_unmatched_rows(left, right):
    entries_df = Merge(left.limit(0), right, "k").entries(JOIN_TYPES)
    assert set(
        collect_rows(entries_df.select("left_rows", "left_only", "unmatched_pct"))
    ) == {(0, 0, 0.0)}


@pytest.mark.parametrize("how", ["cross", "outer", "LEFT"])
def test_rejects_unsupported_join_types(left, right, how):
    with pytest.raises(ValueError, match="Unsupported join type"):
        Merge(left, right, "k", how)


def test_raises_on_invalid_join_key_or_column_name_collision(left, right):
    with pytest.raises(ValueError, match="different types"):
        Merge(left, right.withColumn("k", right.k.cast("bigint")), "k")
    with pytest.raises(ValueError, match="right side"):
        Merge(left, right.drop("k"), "k")
    with pytest.raises(ValueError, match="v_right"):
        Merge(left.withColumn("v_right", left.v), right, "k").rows.collect()


def test_supports_self_join(right):
    joined_df = Merge(right, right, "k", "inner").rows
    assert_same_rows(
        joined_df, [(4, "y", "y"), *[(1, v, v_right) for v in "wx" for v_right in "wx"]]
    )


@pytest.mark.parametrize("store_each", [False, True])
def test_chained_merges_use_previous_step_output(left, right, store_each):
    steps = [MergeStep("first", "p", "k"), MergeStep("second", "q", "k", "inner")]
    merges = chain_merges(
        left, steps, lambda step: right.toDF("k", step.source), store_each
    )
    counts_df = ledger(merges).select(
        "step", "step_name", "left_rows", "left_cols", "output_rows"
    )
    assert_same_rows(counts_df, [(1, "first", 4, 2, 5), (2, "second", 5, 3, 4)])
    assert_same_rows(fan_out(merges), [(1, 1, 1, 2, 1), (2, 1, 2, 2, 2)])
