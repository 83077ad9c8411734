"""Tests for exact quantiles, IQR fences, iterative outlier trimming and box plots."""

import math
import random
import statistics

import numpy as np
import pytest

from cohortsmith.operators.charts import BoxPlot
from cohortsmith.operators.outliers import Fences, flag_outliers
from cohortsmith.operators.quantiles import (
    Distribution,
    sample_stddev,
    interpolated_quantile,
    mean,
    median,
    nearest_quantile,
)
from cohortsmith.operators.trimming import trim_until_stable
from cohortsmith.session import session_settings
from tests.support import assert_same_rows, collect_rows, table

GROUPED_SCHEMA = "g string, x double"


def nearest_of(values, p):
    return sorted(values)[math.floor((len(values) - 1) * p + 0.5)]


def reference_iqr_trim(values):
    remaining, iterations = list(values), 0
    while True:
        q1 = nearest_of(remaining, 0.25)
        q3 = nearest_of(remaining, 0.75)
        lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inliers = [value for value in remaining if lower <= value <= upper]
        if len(inliers) == len(remaining):
            return (
                iterations,
                len(remaining),
                len(values) - len(remaining),
                lower,
                upper,
            )
        remaining, iterations = inliers, iterations + 1


def make_grouped_df(spark, groups):
    return table(
        spark,
        GROUPED_SCHEMA,
        [(name, x) for name, values in groups.items() for x in values],
    )


def test_nearest_median_and_interpolated_quantiles(spark, at_both_sizes):
    distribution = Distribution.of(table(spark, "x int", [4, 1, None, 3, 2]), "x")
    quartiles_df = distribution.summarize(
        a=nearest_quantile(0.25),
        b=nearest_quantile(0.75),
        c=median(),
        d=interpolated_quantile(0.25),
        e=interpolated_quantile(0.75),
    )
    assert collect_rows(quartiles_df) == [(4, 2, 3, 2.5, 1.75, 3.25)]


def test_quantiles_match_reference_when_groups_span_partitions(spark, at_both_sizes):
    rng = random.Random(3)
    groups = {
        "all different": [rng.gauss(0, 1e6) for _ in range(3001)],
        "mostly equal": [7.0] * 900 + [rng.random() * 14 for _ in range(600)],
        None: [float(rng.randrange(-20, 20)) for _ in range(500)],
        "single": [-1.0],
    }
    probabilities = (0, 0.125, 0.25, 0.75, 1)
    quantiles = {f"n{i}": nearest_quantile(p) for i, p in enumerate(probabilities)}
    quantiles |= {
        f"i{i}": interpolated_quantile(p) for i, p in enumerate(probabilities)
    }
    expected = [
        (
            name,
            len(xs),
            statistics.median(xs),
            *[nearest_of(xs, p) for p in probabilities],
            *np.quantile(xs, probabilities).tolist(),
        )
        for name, xs in groups.items()
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        distribution = Distribution.of(make_grouped_df(spark, groups), "x", ["g"])
        assert_same_rows(distribution.summarize(m=median(), **quantiles), expected)
        all_values = [x for xs in groups.values() for x in xs]
        overall_df = distribution.regroup([]).summarize(m=median())
        assert_same_rows(overall_df, [(len(all_values), statistics.median(all_values))])


def test_summarize_computes_mean_and_stddev_and_retains_all_null_groups(
    spark, at_both_sizes
):
    groups = {"a": [1.0, 1.0, 4.0, None], "b": [None], "c": [7.0], "d": [1e9 + 0.1] * 3}
    distribution = Distribution.of(make_grouped_df(spark, groups), "x", ["g"])
    assert_same_rows(
        distribution.summarize(median=median(), mean=mean(), std=sample_stddev()),
        [
            ("a", 3, 1.0, 2.0, 3**0.5),
            ("b", 0, None, None, None),
            ("c", 1, 7.0, 7.0, None),
            ("d", 3, 1e9 + 0.1, 1e9 + 0.1, 0.0),
        ],
    )


def test_quantile_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        nearest_quantile(25)


def test_flags_only_values_strictly_outside_fences(spark):
    df = table(spark, "x double", [-2.6, 2.0, 3.0, 4.0, 5.0, 9.5, None])
    assert Fences.of(df, "x") == (-2.5, 9.5)
    flagged_df = flag_outliers(df, "x")
    assert flagged_df.columns == ["x", "x_outlier_iqr"]
    assert [flag for _, flag in collect_rows(flagged_df)] == [
        True,
        False,
        False,
        False,
        False,
        False,
        None,
    ]
    assert flag_outliers(df, "x", k=3).where("x_outlier_iqr").count() == 0


def test_flags_outliers_per_group(spark):
    groups = {
        "a": [1.0, 1.0, 1.0, 1.0, 50.0],
        None: [50.0, 50.0, 50.0, 50.0, 1.0],
        "b": [9e9],
    }
    flagged_df = flag_outliers(make_grouped_df(spark, groups), "x", by=["g"])
    assert_same_rows(
        flagged_df.where("x_outlier_iqr"), [("a", 50.0, True), (None, 1.0, True)]
    )


def test_fences_are_null_for_empty_or_all_null_column(spark):
    df = table(spark, "x double", [None])
    assert Fences.of(df, "x") == Fences.of(df.limit(0), "x") == (None, None)
    assert collect_rows(flag_outliers(df, "x")) == [(None, None)]


@pytest.mark.parametrize("max_values_per_task", [1000, 5])
def test_trimming_matches_reference(spark, as_if_large, max_values_per_task):
    groups = {
        "long tail": [2.0**power for power in range(10)],
        None: [-90.0, 1.0, 2.0, 2.0, 2.0, 3.0, 3.0, 4.0, 5.0, 9.0, 70.0],
        "limits widen again": [0.0, 10.0, 10.0, 11.0, 12.0, 14.0, 15.0, 23.0],
        "constant": [5.0, 5.0, 5.0, 5.0, 6.0],
        "single": [1.0],
    }
    df = make_grouped_df(spark, {**groups, "no values": [None]})
    summary_df = trim_until_stable(
        df, "x", ["g"], max_values_per_task=max_values_per_task
    )
    assert_same_rows(
        summary_df, [(name, *reference_iqr_trim(xs)) for name, xs in groups.items()]
    )


def test_trimming_has_no_iteration_limit(spark):
    values = [1.5**power for power in range(1500)]
    expected = reference_iqr_trim(values)
    assert expected[0] > 15
    assert_same_rows(
        trim_until_stable(make_grouped_df(spark, {"a": values}), "x", ["g"]),
        [("a", *expected)],
    )


def test_box_plot_interpolates_quartiles_and_clamps_whiskers(spark, at_both_sizes):
    groups = {"a": [1.0, 2.0, 3.0, 4.0, 5.0, 9.0], "b": [0.0, 100.0, 100.0, 100.0]}
    plot = BoxPlot(make_grouped_df(spark, groups), "x", ["g"])
    boxes = [
        ("a", 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1),
        ("b", 4, 75.0, 100.0, 100.0, 75.0, 100.0, 1),
    ]
    assert_same_rows(plot.boxes(), boxes)
    assert_same_rows(plot.fliers(), [("a", 9.0, "high"), ("b", 0.0, "low")])
