"""Tests for multiple imputation against masked ground-truth values."""

from dataclasses import replace

import numpy as np
import pytest

from cohortsmith.config import make_config
from cohortsmith.operators.least_squares import ConvergenceError
from cohortsmith.operators.multiple_imputation import ChainedImputation, draw_regression
from cohortsmith.plans.imputation import multiple_imputation_summary
from tests.parallel import side_by_side
from tests.registries import baseline, procedure, readmission, write_registry
from tests.support import assert_same_rows, run_reference_sql, table

SCHEMA = "id bigint, g string, x double, y double, z double"
IMPUTATION = ChainedImputation(["x", "y", "z"], "g", ["a", "b"], "id", chains=4)


@pytest.fixture(scope="module")
def truth():
    rng = np.random.default_rng(5)
    x = rng.normal(60, 10, 4000)
    slope = np.where(np.arange(4000) % 2 == 0, 0.5, -0.5)
    return {
        "x": x,
        "y": 30 + slope * (x - 60) + rng.normal(0, 2, 4000),
        "z": x + rng.normal(0, 5, 4000),
    }


@pytest.fixture(scope="module")
def with_gaps(spark, truth):
    """Mask ``x`` at random and ``y`` mostly where ``z`` is high, biasing ``y``'s observed mean."""
    rng = np.random.default_rng(6)
    rows = [
        (
            row_id,
            "ab"[row_id % 2],
            None if rng.random() < 0.15 else x,
            None if rng.random() < (0.7 if z > 60 else 0.05) else y,
            z,
        )
        for row_id, (x, y, z) in enumerate(zip(*truth.values()))
    ]
    return table(spark, SCHEMA, rows)


@pytest.fixture(scope="module")
def completed(with_gaps):
    return IMPUTATION.impute(with_gaps)


def test_pooling_corrects_observed_mean_bias(completed, truth):
    for row in IMPUTATION.pool(completed).where("measure = 'y'").collect():
        true_values = truth["y"]["ab".index(row.g) :: 2]
        assert abs(row.observed_mean - true_values.mean()) > 1.2
        assert row.pooled_mean == pytest.approx(true_values.mean(), abs=0.25)
        assert row.pooled_std == pytest.approx(true_values.std(), rel=0.05)


def test_imputation_preserves_observed_values_and_approximates_masked_values(
    completed, truth
):
    completed_pdf = completed.toPandas()
    for measure in ("x", "y"):
        errors = completed_pdf[measure] - truth[measure][completed_pdf["id"]]
        was_missing = completed_pdf[f"{measure}_imputed"]
        assert (errors[~was_missing] == 0).all()
        assert 0 < errors[was_missing].std() < 0.65 * truth[measure].std()


def test_pooling_follows_rubins_rules(completed):
    completed_pdf = completed.toPandas()
    expected = []
    for stratum, group in completed_pdf.groupby("g"):
        for measure in IMPUTATION.measures:
            chains = [
                group[group["chain"].isna() | (group["chain"] == i)]
                for i in range(1, 5)
            ]
            was_missing = chains[0][f"{measure}_imputed"]
            means = [chain[measure].mean() for chain in chains]
            variance = np.mean([chain[measure].var() for chain in chains])
            within = variance / len(chains[0])
            between = np.var(means, ddof=1)
            total = within + 1.25 * between
            metrics = (
                chains[0][measure][~was_missing].mean(),
                np.mean(means),
                variance**0.5,
                within,
                between,
                total**0.5,
                1.25 * between / total,
            )
            counts = (len(chains[0]), int(was_missing.sum()), 4)
            expected.append((stratum, measure, *counts, *map(float, metrics)))
    assert_same_rows(IMPUTATION.pool(completed), expected)


def test_imputation_is_invariant_to_partitioning_and_duplicate_rows(
    with_gaps, completed
):
    def collect_pooled_metrics(df):
        pooled = IMPUTATION.pool(df).orderBy("g", "measure").collect()
        return [
            metric
            for row in pooled
            for metric in (row.n, row.pooled_mean, row.std_error)
        ]

    duplicated_df = with_gaps.union(with_gaps.where("id % 3 = 0")).repartition(3)
    assert collect_pooled_metrics(IMPUTATION.impute(duplicated_df)) == pytest.approx(
        collect_pooled_metrics(completed)
    )


def test_imputation_raises_on_non_convergence(with_gaps):
    with pytest.raises(ConvergenceError):
        replace(IMPUTATION, max_sweeps=1).impute(with_gaps)


@pytest.mark.parametrize("rows", [3, 10, 11, 1000])
def test_draw_regression_recovers_slope_across_sample_sizes(rows):
    x = np.arange(rows, dtype=float)
    rng = np.random.default_rng(1)
    terms = np.stack([np.ones(rows), x, np.full(rows, 0.1), 3 * x + 5])
    draws = np.array([draw_regression(terms @ terms.T, 3, rng) for _ in range(2000)])
    assert np.median(draws[:, 1]) == pytest.approx(3, abs=0.2)
    assert not draws[:, 2:4].any()


def test_limits_do_not_clip_training_values(spark):
    rows = [
        (n, "a", 100.0 * n, None if n == 250 else float(n), 1.0) for n in range(300)
    ]
    imputation = replace(IMPUTATION, limits={"x": (0.0, 1440.0)})
    imputed_rows = (
        imputation.impute(table(spark, SCHEMA, rows)).where("y_imputed").collect()
    )
    assert [row.y for row in imputed_rows] == pytest.approx([250] * 4, abs=20)
    with pytest.raises(ValueError, match="too large"):
        imputation.impute(table(spark, SCHEMA, [(0, "a", 1e200, 1.0, 1.0)]))


def test_imputation_handles_small_strata_unobserved_measures_and_limits(spark):
    rows = [
        (1, "a", 5.0, None, 1.0),
        (2, "a", None, None, 1.0),
        (3, "b", 0.0, 1.0, None),
        (4, "b", 1e100, 1.0, 2.0),
        (5, "b", None, None, None),
        (6, "unlisted", 1.0, 1.0, 1.0),
    ]
    imputation = ChainedImputation(
        ["x", "y", "z"], "g", ["a", "b", "c"], "id", limits={"x": (4.0, 6.0)}, chains=2
    )
    imputed_df = imputation.impute(table(spark, SCHEMA, rows))
    assert all(4 <= row.x <= 6 for row in imputed_df.where("x_imputed").collect())
    pooled = {
        (row.g, row.measure): row for row in imputation.pool(imputed_df).collect()
    }
    assert {stratum for stratum, _ in pooled} == {"a", "b"}
    assert (pooled["a", "y"].n, pooled["a", "y"].pooled_mean) == (0, None)
    assert (pooled["b", "y"].n, pooled["b", "y"].pooled_mean) == (3, pytest.approx(1.0))


def test_summary_includes_patients_failing_only_bmi_or_age_validation(
    spark, awkward_registry
):
    records = run_reference_sql("judged_rows", awkward_registry).to_pylist()
    eligible = [
        row
        for row in records
        if all(f.startswith(("bmi", "age")) for f in row["failures"])
    ]
    summary = multiple_imputation_summary(spark, awkward_registry).collect()
    assert len(summary) == 6
    for row in summary:
        stratum_records = [
            record for record in eligible if record["joint_type"] == row.joint_type
        ]
        assert row.n == len({record["patient_id"] for record in stratum_records})
        assert row.std_error**2 >= row.within_variance * (1 - 1e-12)
        assert (row.missing_information > 1e-12) == (row.imputed_rows > 0)


@pytest.mark.parametrize("contracts, imputed", [({}, 1), ({"plausible": {}}, 0)])
@side_by_side
def test_config_controls_which_durations_are_imputed(
    spark, tmp_path, contracts, imputed
):
    procedures = [
        procedure(n, minutes=x) for n, x in enumerate([90.0, 100.0, 110.0, 1700.0])
    ]
    data_dir = write_registry(
        tmp_path, procedures=procedures, patients=[*map(baseline, range(4))]
    )
    summary_df = multiple_imputation_summary(
        spark, data_dir, make_config(contracts=contracts)
    )
    duration = summary_df.where("measure = 'surgical_duration_min'").first()
    assert (duration.imputed_rows, duration.observed_mean) == (
        imputed,
        100 if imputed else 500,
    )


def test_undated_procedures_are_not_treated_as_non_readmissions(spark, tmp_path):
    """Readmitted patients are mostly 80 and the rest mostly 40, so imputed ages average 60."""
    data_dir = write_registry(
        tmp_path,
        procedures=[
            procedure(n) if n < 200 else procedure(n, day=None) for n in range(230)
        ],
        patients=[
            baseline(n, born=f"{1945 if n % 2 else 1985}-01-01") for n in range(230)
        ],
        readmissions=[
            readmission(n) for n in range(230) if (n % 2 == 1) != (n % 10 < 2)
        ],
    )
    age = (
        multiple_imputation_summary(spark, data_dir)
        .where("measure = 'age_at_procedure'")
        .first()
    )
    assert age.pooled_mean == pytest.approx(60, abs=0.6)


def test_summary_is_empty_for_empty_registry(spark, empty_registry):
    assert multiple_imputation_summary(spark, empty_registry).count() == 0
