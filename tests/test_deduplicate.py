"""Tests for deduplication by key."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortsmith.operators.deduplicate import (
    get_latest_per_key,
    get_latest_version,
    removal_counts,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, table

VISITS_SCHEMA = "id string, patient string, day string"


@pytest.mark.parametrize(
    "prefer_dated, expected",
    [(False, ("p", "c", None)), (True, ("p", "b", date(2025, 2, 1)))],
)
def test_null_date_ranks_first_unless_prefer_dated(spark, prefer_dated, expected):
    df = table(
        spark,
        VISITS_SCHEMA,
        [("a", "p", "2025-01-01"), ("b", "p", "2025-02-01"), ("c", "p", "?")],
    )
    latest_df = get_latest_per_key(df, ["patient"], "day", prefer_dated=prefer_dated)
    assert collect_rows(latest_df) == [expected]


def test_supports_timestamps_and_custom_date_formats(spark):
    df = table(
        spark, VISITS_SCHEMA, [("a", "p", "31.01.2025"), ("b", "p", "01.02.2025")]
    )
    timestamp_df = df.selectExpr(
        "id", "patient", "to_timestamp_ntz(day, 'dd.MM.yyyy') AS day"
    )
    for latest_df in (
        get_latest_per_key(df, ["patient"], "day", date_format="dd.MM.yyyy"),
        get_latest_per_key(timestamp_df, ["patient"], "day"),
    ):
        assert collect_rows(latest_df) == [("p", "b", date(2025, 2, 1))]


@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "p", "P", "p "]),
            st.sampled_from(
                [None, date(1, 1, 1), date(1969, 12, 31), date(2025, 1, 1)]
            ),
            st.sampled_from([None, 1.5, -3.0]),
            st.sampled_from([None, "", "a", "\uffee", "\U0001f3e5"]),
        ),
        min_size=20,
        max_size=60,
    )
)
def test_latest_per_key_matches_reference_sort_and_is_idempotent(
    spark, at_both_sizes, records
):
    def sort_key(record):
        _, day, minutes, record_id = record
        recency = (0, 0) if day is None else (1, -day.toordinal())
        return (
            recency,
            record_id is None,
            record_id or "",
            minutes is None,
            minutes or 0,
        )

    expected = {
        record[0]: record for record in sorted(records, key=sort_key, reverse=True)
    }
    df = table(spark, "patient string, day date, minutes double, id string", records)
    latest_df = get_latest_per_key(df.repartition(3), ["patient"], "day", ["id"])
    assert_same_rows(latest_df, expected.values())
    assert_same_rows(
        get_latest_per_key(latest_df, ["patient"], "day", ["id"]), expected.values()
    )


def test_large_table_is_partially_aggregated_before_single_shuffle(spark, as_if_large):
    df = spark.range(100).selectExpr(
        "string(id % 3) AS patient", "date'2025-01-01' AS day", "id"
    )
    plan_nodes = get_physical_plan(get_latest_per_key(df, ["patient"], "day")).split(
        "\n\n"
    )[1:]
    [shuffle_index] = [
        index for index, node in enumerate(plan_nodes) if "Exchange" in node
    ]
    assert "partial_min" in plan_nodes[shuffle_index - 1]


def test_latest_version_takes_all_columns_from_same_row(spark):
    versions = [
        ("a", "old", 1, 9),
        ("a", "tied", 2, 1),
        ("a", None, 2, 2),
        ("b", "only", 1, 3),
    ]
    df = table(spark, "id string, note string, at int, number int", versions)
    assert_same_rows(get_latest_version(df, ["id"], ["at", "number"]), versions[2:])


def test_counts_removed_duplicates(spark):
    df = table(spark, "patient string", ["a", "a", "b", None, None])
    assert collect_rows(removal_counts(df, ["patient"])) == [(5, 3, 2)]
    assert collect_rows(removal_counts(df.limit(0), ["patient"])) == [(0, 0, 0)]
