"""Tests that approximate aggregates stay within their stated error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from cohortsmith.operators.sketches import (
    SKETCH_BUCKETS,
    estimate_distinct,
    estimate_overlap,
    estimate_quantiles,
)
from cohortsmith.plans.estimates import (
    approx_cohort_quantiles,
    approx_distinct_patients,
    approx_duration_fences,
    approx_key_overlap,
)
from tests.support import run_reference_sql, collect_rows


@pytest.fixture(params=["sample_registry", "awkward_registry"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_reference_values(query_name, column, data_dir):
    return run_reference_sql(query_name, data_dir)[column].drop_null().to_pylist()


def assert_close_in_rank(estimate, values, p):
    values = np.array(values)
    assert estimate in values
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1


def test_approx_duration_fences(spark, data_dir):
    values = get_reference_values("named_procedures", "surgical_duration_min", data_dir)
    [(n, q1, q3, lower, upper, outlier_count)] = collect_rows(
        approx_duration_fences(spark, data_dir)
    )
    assert_close_in_rank(q1, values, 0.25)
    assert_close_in_rank(q3, values, 0.75)
    assert (n, lower, upper) == (
        len(values),
        q1 - 1.5 * (q3 - q1),
        q3 + 1.5 * (q3 - q1),
    )
    assert outlier_count == sum(not lower <= value <= upper for value in values)


def test_approx_cohort_quantiles(spark, data_dir):
    clean_pdf = run_reference_sql("cohort_build", data_dir).to_pandas()
    estimates = collect_rows(approx_cohort_quantiles(spark, data_dir))
    assert len({row[:2] for row in estimates}) == len(estimates) == 6
    for joint, measure, n, *quartiles in estimates:
        values = clean_pdf[measure][clean_pdf["joint_type"] == joint].dropna()
        assert n == len(values)
        for estimate, p in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_close_in_rank(estimate, values, p)


def test_approx_distinct_patients(spark, data_dir):
    patient_ids_by_group = defaultdict(list)
    for row in run_reference_sql("named_procedures", data_dir).to_pylist():
        if row["patient_id"] is not None:
            patient_ids_by_group["hospital", row["hospital_id"]].append(
                row["patient_id"]
            )
            patient_ids_by_group["registry", None].append(row["patient_id"])
    estimates = collect_rows(approx_distinct_patients(spark, data_dir))
    assert len(estimates) == len(patient_ids_by_group)
    for level, hospital, row_count, approx_count in estimates:
        exact_count = len(set(patient_ids_by_group[level, hospital]))
        assert row_count == len(patient_ids_by_group[level, hospital])
        assert abs(approx_count - exact_count) <= 0.03 * exact_count


def test_approx_key_overlap(spark, data_dir):
    links = {
        "procedure_to_patient": ("named_patients", "patient_id"),
        "procedure_to_readmission": ("named_readmissions", "procedure_id"),
    }
    for link, left_count, right_count, *estimates in collect_rows(
        approx_key_overlap(spark, data_dir)
    ):
        source, key = links.pop(link)
        left_keys = get_reference_values("named_procedures", key, data_dir)
        right_keys = get_reference_values(source, key, data_dir)
        assert (left_count, right_count) == (len(left_keys), len(right_keys))
        exact = [
            len(set(left_keys)),
            len(set(right_keys)),
            len(set(left_keys) & set(right_keys)),
        ]
        assert estimates == pytest.approx(exact, rel=0.02)
    assert not links


def test_sketch_accuracy_in_estimation_mode(spark):
    left_df = spark.range(0, 900_000)
    right_df = spark.range(600_000, 1_100_000)
    [overlap] = collect_rows(estimate_overlap(left_df, right_df, "id"))
    assert overlap == pytest.approx(
        (900_000, 500_000, 900_000, 500_000, 300_000), rel=0.02
    )
    shared_ids_df = left_df.selectExpr("id div 2 AS id", "id % 2 AS g")
    for row in estimate_distinct(shared_ids_df, "id", "g").collect():
        assert row.distinct_values == pytest.approx(450_000, rel=0.03)


def test_quantile_accuracy_with_more_partitions_than_sketch_buckets(spark):
    count = 3_000_000
    quantiles = {"low": 0.25, "middle": 0.5, "high": 0.75}
    df = spark.range(0, count, numPartitions=SKETCH_BUCKETS + 100)
    [(n, *estimates)] = collect_rows(estimate_quantiles(df, "id", [], quantiles))
    assert n == count
    assert estimates == pytest.approx(
        [p * count for p in quantiles.values()], abs=0.0005 * count
    )


def test_empty_tables(spark, empty_registry):
    assert collect_rows(approx_duration_fences(spark, empty_registry)) == [
        (0, *[None] * 4, 0)
    ]
    assert collect_rows(approx_cohort_quantiles(spark, empty_registry)) == []
    assert collect_rows(approx_distinct_patients(spark, empty_registry)) == [
        ("registry", None, 0, 0)
    ]
    assert (
        collect_rows(approx_key_overlap(spark, empty_registry).drop("link"))
        == [(0,) * 5] * 2
    )
