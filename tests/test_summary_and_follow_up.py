"""Tests for the percentage share, event rate, top-N and follow-up operators."""

from datetime import date, timedelta

import pytest

from cohortsmith.operators.follow_up import (
    compute_cumulative_incidence,
    with_follow_up_days,
)
from cohortsmith.operators.summary import event_rate, most_common, summarize, with_share
from tests.support import assert_same_rows, collect_rows, table


def test_with_share_computes_group_and_overall_percentages(spark):
    counts_df = table(spark, "g string, n bigint", [("a", 1), ("a", 3), (None, 12)])
    assert_same_rows(
        with_share(counts_df, "n", ["g"], "pct")[["pct"]], [(25.0,), (75.0,), (100.0,)]
    )
    assert_same_rows(
        with_share(counts_df, "n", [], "pct")[["pct"]], [(6.25,), (18.75,), (75.0,)]
    )


def test_all_null_flag_yields_zero_events_and_null_rate(spark):
    df = table(
        spark, "g string, flag int", [("a", 1), ("a", 0), ("a", None), ("b", None)]
    )
    assert_same_rows(
        summarize(df, ["g"], event_rate("flag", "x")), [("a", 1, 50.0), ("b", 0, None)]
    )


def test_most_common_counts_distinct_subjects_and_breaks_ties_by_value(spark):
    records = [
        ("b", 1),
        ("b", 1),
        ("b", 2),
        ("a", 1),
        ("a", 2),
        ("", 2),
        ("c", 1),
        (None, 3),
    ]
    df = table(
        spark, "g string, code string, who int", [("g", *record) for record in records]
    )
    expected = [("g", 1, "a", 2, 100.0), ("g", 2, "b", 2, 100.0), ("g", 3, "", 1, 50.0)]
    assert_same_rows(most_common(df, "code", "who", ["g"], count=3), expected)


@pytest.mark.parametrize("days", [0, 7, 90])
def test_follow_ups_match_across_period_boundaries(spark, days):
    event_dates = [date(1969, 9, 1) + timedelta(offset) for offset in range(300)]
    follow_up_dates = event_dates[::3] + event_dates[::5]
    events_df = table(spark, "k string, day date", [("k", day) for day in event_dates])
    follow_ups_df = table(
        spark, "k string, back date", [("k", day) for day in follow_up_dates]
    )
    result_rows = collect_rows(
        with_follow_up_days(events_df, follow_ups_df, "k", "day", "back", days)
    )
    assert len(result_rows) == len(event_dates)
    for _, event_date, day_offsets in result_rows:
        assert sorted(day_offsets) == sorted(
            {(day - event_date).days for day in follow_up_dates} & {*range(days + 1)}
        )


def test_cumulative_incidence_includes_days_without_events(spark):
    subjects_df = table(
        spark,
        "g string, first int",
        [("a", 0), ("a", 2), ("a", 3), ("a", None), ("b", None)],
    )
    assert_same_rows(
        compute_cumulative_incidence(subjects_df, "first", ["g"], days=2),
        [("a", 0, 4, 1, 1, 25.0), ("a", 1, 4, 0, 1, 25.0), ("a", 2, 4, 1, 2, 50.0)]
        + [("b", day, 1, 0, 0, 0.0) for day in range(3)],
    )
