"""Follow-up window joins, as-of joins and cumulative incidence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_sub,
    datediff,
    explode,
    floor,
    isnotnull,
    last,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from cohortsmith.functions.numeric import percent
from cohortsmith.operators.joins import attach


def event_period(date: Column, days: int) -> Column:
    """Return the index of the date's period, using fixed periods of ``days + 1`` days."""
    return floor(unix_date(date) / (days + 1))


def candidate_event_periods(date: Column, days: int) -> Column:
    """Return the one or two periods whose events can match a follow-up on this date.

    Adding the period to the join key turns a range join into an equi-join and reduces skew by
    spreading a hot key across periods.
    """
    return sequence(event_period(date_sub(date, days), days), event_period(date, days))


def with_follow_up_days(
    events: DataFrame,
    follow_ups: DataFrame,
    key: str,
    event_date: str,
    follow_up_date: str,
    days: int,
) -> DataFrame:
    """Add ``follow_up_days``: distinct day offsets (0 to ``days``) of follow-ups with the same key.

    Follow-ups are aggregated into one set of dates per key and period, so the join does not fan
    out. Each set is bounded by the number of days in two periods.
    """
    date = col(follow_up_date)
    exploded_df = follow_ups.select(
        key, date, explode(candidate_event_periods(date, days)).alias("_period")
    )
    candidates_df = exploded_df.groupBy(key, "_period").agg(
        collect_set(date).alias("_nearby")
    )
    binned_df = events.withColumn("_period", event_period(col(event_date), days))
    day_offsets = transform(
        "_nearby", lambda follow_up: datediff(follow_up, event_date)
    )
    offsets_in_window = F.filter(day_offsets, lambda offset: offset.between(0, days))
    return attach(binned_df, candidates_df, [key, "_period"]).select(
        *events.columns, coalesce(offsets_in_window, array()).alias("follow_up_days")
    )


def with_latest_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    as_of_date: str,
    event_date: str,
    event_id: str,
) -> DataFrame:
    """Add the date and id of the latest event with the row's key on or before ``as_of_date``.

    Ties are broken by lowest id. Null keys and dates never match. Both sides are first aggregated
    to one row per key and date, so each window partition is bounded by the number of dates.
    """
    event_dates_df = events.select(
        key, col(event_date).alias(as_of_date), event_id
    ).dropna()
    dates_df = event_dates_df.unionByName(
        df.select(key, as_of_date).dropna(), allowMissingColumns=True
    )
    timeline_df = dates_df.groupBy(key, as_of_date).agg(F.min(event_id).alias(event_id))
    window = Window.partitionBy(key).orderBy(as_of_date)
    latest_df = timeline_df.withColumns(
        {
            event_date: F.max(when(isnotnull(event_id), col(as_of_date))).over(window),
            event_id: last(event_id, ignorenulls=True).over(window),
        }
    )
    return attach(df, latest_df, [key, as_of_date])


def compute_cumulative_incidence(
    subjects: DataFrame, first_event_day: str, by: Sequence[str], days: int
) -> DataFrame:
    """Compute cumulative incidence per group for each ``day_no`` from 0 to ``days``.

    ``subjects`` has one row per subject, with the day number of the first event or null.
    """
    day_no = when(col(first_event_day).between(0, days), col(first_event_day)).cast(
        "bigint"
    )
    daily_df = subjects.groupBy(*by, day_no.alias("day_no")).count()
    day_counts = collect_list(when(isnotnull("day_no"), struct("day_no", "count")))
    groups_df = daily_df.groupBy(*by).agg(
        F.sum("count").alias("subjects"),
        map_from_entries(day_counts).alias("events_on"),
    )
    day_range = explode(sequence(lit(0), lit(days).cast("bigint")))
    curve_df = groups_df.withColumn("day_no", day_range).select(
        *by,
        "day_no",
        "subjects",
        coalesce(try_element_at("events_on", "day_no"), lit(0)).alias("first_events"),
    )
    cumulative = F.sum("first_events").over(Window.partitionBy(*by).orderBy("day_no"))
    return curve_df.withColumns(
        {
            "cumulative_events": cumulative,
            "cumulative_pct": percent(cumulative, col("subjects")),
        }
    )
