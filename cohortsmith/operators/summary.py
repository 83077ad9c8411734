"""Aggregation helpers for descriptive statistics tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from cohortsmith.functions.numeric import percent, round_half_even
from cohortsmith.operators.columns import unpivot_measures
from cohortsmith.operators.joins import attach
from cohortsmith.storage import materialize


def mean_and_deviation(column: str, prefix: str) -> dict[str, Column]:
    """Build ``<prefix>_mean`` and ``<prefix>_std`` (sample standard deviation), ignoring nulls."""
    return {f"{prefix}_mean": avg(column), f"{prefix}_std": stddev_samp(column)}


def event_rate(flag_col: str, prefix: str) -> dict[str, Column]:
    """Build ``<prefix>_count`` and ``<prefix>_pct`` aggregates for a 0/1 event indicator."""
    event_count = coalesce(F.sum(flag_col), lit(0))
    return {
        f"{prefix}_count": event_count,
        f"{prefix}_pct": percent(event_count, F.count(flag_col)),
    }


def summarize(
    rows: DataFrame, by: Sequence[str], figures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group with the named aggregates."""
    return rows.groupBy(*by).agg(*[expr.alias(name) for name, expr in figures.items()])


def round_doubles(rows: DataFrame, decimals: int = 1) -> DataFrame:
    """Round every double column using half-even rounding."""
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    return rows.withColumns(
        {name: round_half_even(col(name), decimals) for name in double_cols}
    )


def with_share(
    counts_df: DataFrame, column: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's percentage of its group total.

    Totals are joined back because a window function would process a whole group in one task.
    """
    materialized_df = materialize(counts_df)
    totals_df = materialized_df.groupBy(*by).agg(F.sum(column).alias("_total"))
    if by:
        joined_df = attach(materialized_df, totals_df, by, match_nulls=True)
    else:
        joined_df = materialized_df.withColumn("_total", totals_df.scalar())
    return joined_df.withColumn(output_col, percent(col(column), col("_total"))).drop(
        "_total"
    )


def compare_means(
    rows: DataFrame, measures: Sequence[str], is_first: Column, names: tuple[str, str]
) -> DataFrame:
    """Return two groups' counts, means and standardized mean difference (SMD) per ``measure``.

    The SMD is the second mean minus the first, divided by the square root of the average variance.
    """
    long_df = unpivot_measures(
        rows.withColumn("_is_first", is_first), measures, keep=["_is_first"]
    )
    first, second = (
        when(col("_is_first") == flag, col("value")) for flag in (True, False)
    )
    aggregates = {}
    for name, group_values in zip(names, (first, second)):
        aggregates |= {
            f"{name}_n": F.count(group_values),
            f"{name}_mean": avg(group_values),
        }
    pooled_std = sqrt((var_samp(first) + var_samp(second)) / 2)
    aggregates["standardized_difference"] = try_divide(
        avg(second) - avg(first), pooled_std
    )
    return summarize(long_df, ["measure"], aggregates)


def most_common(
    rows: DataFrame, category_col: str, subject_col: str, by: Sequence[str], count: int
) -> DataFrame:
    """Return the top ``count`` non-null categories per group by distinct subject count.

    The result includes ``rank_no``, ``subjects`` and ``share_pct``, the percentage of the group's
    distinct subjects. A subject may count toward several categories. Ties are broken by category
    in ascending order.
    """
    non_null_df = rows.where(isnotnull(category_col))
    counts_df = non_null_df.groupingSets(
        [[*by, category_col], [*by]], *by, category_col
    ).agg(count_distinct(subject_col).alias("subjects"))
    # The group total has a null category and is at least as large as any category count, so it
    # ranks first and passes the top-N filter, which Spark applies before the shuffle.
    window = Window.partitionBy(*by).orderBy(
        desc("subjects"), asc_nulls_first(category_col)
    )
    rank = col("_place")
    top_df = counts_df.withColumn("_place", row_number().over(window)).where(
        rank <= count + 1
    )
    shares_df = top_df.select(
        *by,
        (rank - 1).cast("bigint").alias("rank_no"),
        category_col,
        "subjects",
        percent(col("subjects"), F.first("subjects").over(window)).alias("share_pct"),
    )
    return shares_df.where(col("rank_no") > 0)
