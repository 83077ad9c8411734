"""Approximate aggregates that scan the data once and shuffle only fixed-size sketches.

Each scan task produces a sketch of up to a few hundred kilobytes, and a large table has hundreds
of thousands of tasks. Sketches are therefore merged in two stages, first within buckets of
partitions and then across buckets, so that no single task has to read them all.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from cohortsmith.operators.columns import union_with_label
from cohortsmith.operators.outliers import DEFAULT_IQR_FACTOR, fence_columns, is_outside

SKETCH_BUCKETS = 1024
# Gives a rank error below 0.02% at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384
# Log2 of the sketch sizes, for standard errors of about 0.8% and 0.4% respectively.
DISTINCT_SKETCH_BITS = 14
OVERLAP_SKETCH_BITS = 16


def estimate_quantiles(
    df: DataFrame, column: str, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact non-null count ``n`` and the approximate quantiles for each group."""
    sketch = kll_sketch_agg_double(col(column).cast("double"), QUANTILE_SKETCH_SIZE)
    sketches = _sketch_by_bucket(df, column, by, sketch).agg(
        _total_n(), kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    estimates = {
        name: when(
            col("n") > 0, kll_sketch_get_quantile_double("sketch", lit(float(p)))
        )
        for name, p in quantiles.items()
    }
    return sketches.withColumns(estimates).drop("sketch")


def estimate_fences(
    df: DataFrame, column: str, k: float = DEFAULT_IQR_FACTOR
) -> DataFrame:
    """Return one row with approximate quartiles, their fences and the exact ``outlier_rows``."""
    [estimate] = estimate_quantiles(df, column, [], {"q1": 0.25, "q3": 0.75}).collect()
    q1, q3 = (lit(estimate[name]).cast("double") for name in ("q1", "q3"))
    bounds = fence_columns(q1, q3, k)
    return df.agg(
        count(column).alias("n"),
        *[value.alias(name) for name, value in {"q1": q1, "q3": q3, **bounds}.items()],
        count_if(is_outside(col(column), *bounds.values())).alias("outlier_rows"),
    )


def estimate_distinct(df: DataFrame, column: str, by: str) -> DataFrame:
    """Return a column's exact non-null count ``n`` and approximate ``distinct_values``.

    The result has one row per group and always includes a grand total row, flagged by ``is_total``,
    which is computed by merging the group sketches.
    """
    sketch = hll_sketch_agg(column, DISTINCT_SKETCH_BITS)
    merge_exprs = [_total_n(), hll_union_agg("sketch").alias("sketch")]
    groups = _sketch_by_bucket(_hash_values(df, column), column, [by], sketch).agg(
        *merge_exprs
    )
    buckets = groups.groupBy(pmod(F.hash(by), SKETCH_BUCKETS)).agg(*merge_exprs)
    total = buckets.agg(*merge_exprs, lit(True).alias("is_total"))
    combined = groups.unionByName(total, allowMissingColumns=True).fillna(
        {"is_total": False}
    )
    estimate = least(hll_sketch_estimate("sketch"), "n")
    return combined.select("is_total", by, "n", estimate.alias("distinct_values"))


def estimate_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row with each side's non-null key count and estimated distinct and shared keys."""
    keys = union_with_label(
        "side", {"left": left.select(key), "right": right.select(key)}
    )
    sketch = theta_sketch_agg(key, OVERLAP_SKETCH_BITS)
    sketches = _sketch_by_bucket(_hash_values(keys, key), key, ["side"], sketch).agg(
        _total_n(), theta_union_agg("sketch", OVERLAP_SKETCH_BITS).alias("sketch")
    )
    agg_exprs = []
    for side in ("left", "right"):
        n, side_sketch = (
            when(col("side") == side, col(name)) for name in ("n", "sketch")
        )
        agg_exprs += [
            coalesce(F.sum(n), lit(0)).alias(f"{side}_rows"),
            theta_union_agg(side_sketch, OVERLAP_SKETCH_BITS).alias(side),
        ]
    left_keys = theta_sketch_estimate("left")
    right_keys = theta_sketch_estimate("right")
    shared_keys = theta_sketch_estimate(theta_intersection("left", "right"))
    return sketches.agg(*agg_exprs).select(
        "left_rows",
        "right_rows",
        left_keys.alias("left_keys"),
        right_keys.alias("right_keys"),
        least(shared_keys, left_keys, right_keys).alias("shared_keys"),
    )


def _sketch_by_bucket(
    df: DataFrame, column: str, by: Sequence[str], sketch: Column
) -> GroupedData:
    """Compute ``n`` and a ``sketch`` per group and bucket, then regroup for the final merge."""
    bucketed = df.select(
        *by, column, (spark_partition_id() % SKETCH_BUCKETS).alias("_bundle")
    )
    partials = bucketed.groupBy(*by, "_bundle").agg(
        count(column).alias("n"), sketch.alias("sketch")
    )
    return partials.groupBy(*by)


def _total_n() -> Column:
    return coalesce(F.sum("n"), lit(0)).alias("n")


def _hash_values(df: DataFrame, column: str) -> DataFrame:
    """Drop nulls and hash the values, since sketches would otherwise skip empty strings."""
    return df.where(isnotnull(column)).withColumn(column, xxhash64(column))
