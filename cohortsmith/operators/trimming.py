"""Iterative IQR outlier removal, repeated until each group's bounds converge.

A group's retained rows always form a contiguous range of its sorted values, so value counts are
computed once and each iteration only updates the start and end of that range.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, isnull, least, lit

from cohortsmith.operators.columns import union_all
from cohortsmith.operators.joins import attach
from cohortsmith.operators.outliers import (
    BOUND_COLUMNS,
    DEFAULT_IQR_FACTOR,
    fence_columns,
)
from cohortsmith.operators.quantiles import (
    ROWS,
    VALUE,
    Distribution,
    nearest_position,
    count_rows_where,
    value_at,
)
from cohortsmith.operators.skew import is_broadcastable
from cohortsmith.storage import materialize

MAX_VALUES_PER_TASK = 2_000_000
_TRIM_RESULT_SCHEMA = "rounds bigint, kept_rows bigint, removed_rows bigint, lower_bound double, upper_bound double"


def trim_until_stable(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    k: float = DEFAULT_IQR_FACTOR,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Trim outliers until convergence and return one summary row per group with non-null values.

    Each row has the number of iterations that removed outliers, the kept and removed row counts,
    and the final bounds.

    A group with at most ``max_values_per_task`` distinct values runs all iterations in a single
    task. Larger groups stay distributed and require one Spark job per iteration.
    """
    counts_df = Distribution.of(df.where(isnotnull(column)), column, by).counts
    if is_broadcastable(counts_df):
        return _trim_within_tasks(counts_df, by, k)
    group_sizes_df = counts_df.groupBy(*by).agg(count("*").alias("_values"))
    large_groups_df = materialize(
        group_sizes_df.where(col("_values") > max_values_per_task)
    )
    if large_groups_df.isEmpty():
        return _trim_within_tasks(counts_df, by, k)
    flagged_df = attach(counts_df, large_groups_df, by, match_nulls=True)
    small_df = _trim_within_tasks(
        flagged_df.where(isnull("_values")).drop("_values"), by, k
    )
    large_df = _trim_across_tasks(
        flagged_df.where(isnotnull("_values")).drop("_values"), by, k
    )
    return small_df.unionByName(large_df)


def _trim_within_tasks(counts_df: DataFrame, by: Sequence[str], k: float) -> DataFrame:
    def trim_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(VALUE)
        values = group[VALUE].to_numpy()
        row_offsets = np.concatenate([[0], np.cumsum(group[ROWS].to_numpy())])
        start, end, iterations = 0, int(row_offsets[-1]), 0
        while True:
            positions = [
                start + math.floor((end - start - 1) * p + 0.5) for p in (0.25, 0.75)
            ]
            q1, q3 = values[
                np.searchsorted(row_offsets, positions, side="right") - 1
            ].tolist()
            lower = q1 - k * (q3 - q1)
            upper = q3 + k * (q3 - q1)
            next_start = max(
                start, int(row_offsets[np.searchsorted(values, lower, side="left")])
            )
            next_end = min(
                end, int(row_offsets[np.searchsorted(values, upper, side="right")])
            )
            if (next_start, next_end) == (start, end):
                break
            start, end, iterations = next_start, next_end, iterations + 1
        result = {
            "rounds": [iterations],
            "kept_rows": [end - start],
            "removed_rows": [int(row_offsets[-1]) - (end - start)],
            "lower_bound": [lower],
            "upper_bound": [upper],
        }
        return pa.table({**{name: group[name].slice(0, 1) for name in by}, **result})

    key_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in counts_df.select(*by).dtypes
    )
    return counts_df.groupBy(*by).applyInArrow(
        trim_group, f"{key_schema}, {_TRIM_RESULT_SCHEMA}"
    )


def _trim_across_tasks(counts_df: DataFrame, by: Sequence[str], k: float) -> DataFrame:
    ranked_df = materialize(Distribution(counts_df, by).ranked)
    active_df = ranked_df.groupBy(*by).agg(
        lit(0).cast("bigint").alias("start"), F.sum(ROWS).alias("end")
    )
    converged_dfs: list[DataFrame] = []
    while not converged_dfs or not active_df.isEmpty():
        result_df = materialize(_run_trim_pass(ranked_df, active_df, by, k))
        kept_count = col("end") - col("start")
        converged_dfs.append(
            result_df.where("is_stable").select(
                *by,
                lit(len(converged_dfs)).cast("bigint").alias("rounds"),
                kept_count.alias("kept_rows"),
                (col("all_rows") - kept_count).alias("removed_rows"),
                *BOUND_COLUMNS,
            )
        )
        active_df = result_df.where(~col("is_stable")).select(*by, "start", "end")
    return union_all(converged_dfs)


def _run_trim_pass(
    ranked_df: DataFrame, ranges_df: DataFrame, by: Sequence[str], k: float
) -> DataFrame:
    """Narrow each group's sorted position range ``[start, end)`` to the values within its bounds."""
    start, end = col("start"), col("end")

    def join_ranked(lookup_df: DataFrame) -> DataFrame:
        return attach(ranked_df, lookup_df, by, match_nulls=True).where(
            start.isNotNull()
        )

    q1, q3 = (value_at(start + nearest_position(end - start, p)) for p in (0.25, 0.75))
    bound_exprs = [
        bound.alias(name) for name, bound in fence_columns(q1, q3, k).items()
    ]
    bounds_df = join_ranked(ranges_df).groupBy(*by, start, end).agg(*bound_exprs)
    next_start = greatest(start, count_rows_where(col(VALUE) < col("lower_bound")))
    next_end = least(end, count_rows_where(col(VALUE) <= col("upper_bound")))
    narrowed_df = (
        join_ranked(materialize(bounds_df))
        .groupBy(*by, start, end, *BOUND_COLUMNS)
        .agg(
            next_start.alias("next_start"),
            next_end.alias("next_end"),
            ((next_start == start) & (next_end == end)).alias("is_stable"),
            F.sum(ROWS).alias("all_rows"),
        )
    )
    return narrowed_df.drop("start", "end").withColumnsRenamed(
        {"next_start": "start", "next_end": "end"}
    )
