"""Tests for regression models against dense NumPy reference fits of the same data."""

import math
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortsmith.operators.least_squares import ConvergenceError, fit_line, fit_plane
from cohortsmith.operators.logistic import LogisticModel, fit_logistic
from cohortsmith.operators.significance import binomial_mid_p
from cohortsmith.plans.models import (
    hospital_readmission_funnel,
    hospital_risk_adjusted_readmissions,
    readmission_risk_model,
    readmission_risk_scores,
)
from cohortsmith.storage import Folder
from tests.parallel import side_by_side
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    evaluate,
    collect_rows,
    table,
)

POINTS_SCHEMA = "x double, flag double, y int"
UNFITTABLE_CASES = {
    "constant feature": [
        (x, 1.0, y) for x, y in [(1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1)]
    ],
    "collinear features": [
        (x * 0.1, x, y) for x, y in [(1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1)]
    ],
    "complete separation": [(float(x), float(x % 2), int(x > 4)) for x in range(10)],
    "one group never has the event": [
        (float(x), float(x % 2), int(x % 4 == 0)) for x in range(40)
    ],
}


def fit_dense_logistic(design, outcomes):
    """Return logistic coefficients and standard errors via iteratively reweighted least squares."""
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        risk = predict_risks(design, weights)
        std = np.sqrt(risk * (1 - risk))
        weights += np.linalg.lstsq(
            design * std[:, None], (outcomes - risk) / std, rcond=None
        )[0]
    return weights, np.linalg.norm(np.linalg.pinv(design * std[:, None]), axis=1)


def predict_risks(design, weights):
    return 1 / (1 + np.exp(-design @ weights))


def load_patient_model_inputs(data_dir):
    patients = run_reference_sql("patient_level_cohort", data_dir).to_pandas()
    features = [
        patients["age_at_procedure"],
        patients["bmi"],
        patients["joint_type"] == "KNEE",
    ]
    design = np.column_stack([np.ones(len(patients)), *features])
    return patients, design, patients["readmit_90day"].to_numpy()


def exact_mid_p(events, trials, probability):
    numer, denom = Fraction(probability).limit_denominator(10**9).as_integer_ratio()
    counts = range(events + 1)
    terms = [
        math.comb(trials, k) * numer**k * (denom - numer) ** (trials - k)
        for k in counts
    ]
    lower_tail = Fraction(2 * sum(terms) - terms[-1], 2 * denom**trials)
    return float(2 * min(lower_tail, 1 - lower_tail))


def area_under_curve(scores, outcomes):
    score_diffs = scores[outcomes == 1][:, None] - scores[outcomes == 0]
    return np.mean((score_diffs > 0) + (score_diffs == 0) / 2)


@pytest.mark.parametrize("registry", ["sample_registry", "awkward_registry"])
def test_risk_model_matches_reference_and_is_saved(spark, request, registry, tmp_path):
    data_dir = request.getfixturevalue(registry)
    _, design, outcomes = load_patient_model_inputs(data_dir)
    weights, std_errors = (
        values.tolist() for values in fit_dense_logistic(design, outcomes)
    )
    terms = ["intercept", "age_at_procedure", "bmi", "knee"]
    expected = zip(
        terms, [len(design)] * 4, weights, np.exp(weights).tolist(), std_errors
    )
    assert_same_rows(
        readmission_risk_model(spark, data_dir, out_dir=tmp_path), expected
    )
    saved_model = LogisticModel.load(Folder(spark, tmp_path) / "model")
    assert (saved_model.features, saved_model.coefficients) == (
        terms[1:],
        pytest.approx(weights),
    )


def test_hospital_risk_adjusted_readmissions_match_reference(spark, awkward_registry):
    patients, design, outcomes = load_patient_model_inputs(awkward_registry)
    patients["risk"] = predict_risks(design, fit_dense_logistic(design, outcomes)[0])
    expected = []
    for hospital, group in patients.groupby("hospital_id"):
        observed = int(group["readmit_90day"].sum())
        predicted = float(group["risk"].sum())
        ratio = observed / predicted
        expected.append(
            (
                hospital,
                len(group),
                observed,
                predicted,
                ratio,
                ratio * 100 * outcomes.mean(),
            )
        )
    assert_same_rows(
        hospital_risk_adjusted_readmissions(spark, awkward_registry), expected
    )


def test_binomial_mid_p_for_small_and_large_samples(spark):
    cases = {(0, 1, 0.1): 0.9, (1, 1, 0.1): 0.1, (2, 2, 0.1): 0.01, (2, 4, 0.5): 1.0}
    cases |= {(0, 3, 0.0): 1.0, (1, 3, 0.0): 0.0, (1, 3, None): None}
    cases[5_000_000 + 3099, 10_000_000, 0.5] = pytest.approx(0.05, rel=1e-3)
    mid_p = binomial_mid_p(col("k"), col("n"), col("p"))
    actual = evaluate(spark, F.round(mid_p, 12), "k bigint, n bigint, p double", cases)
    assert actual == list(cases.values())


def test_funnel_signals_account_for_hospital_volume(spark, sample_registry):
    patients, design, outcomes = load_patient_model_inputs(sample_registry)
    patients["risk"] = predict_risks(design, fit_dense_logistic(design, outcomes)[0])
    expected = []
    for hospital, group in patients.groupby("hospital_id"):
        risk = group["risk"]
        z_score = float(
            (group["readmit_90day"] - risk).sum() / (risk * (1 - risk)).sum() ** 0.5
        )
        p_value = exact_mid_p(
            int(group["readmit_90day"].sum()), len(group), risk.mean()
        )
        signal = ["none", "warning", "alarm"][(p_value <= 0.05) + (p_value <= 0.002)]
        expected.append((hospital, z_score, p_value, signal))
    assert {signal for *_, signal in expected} >= {"none", "warning"}
    funnel_df = hospital_readmission_funnel(spark, sample_registry)
    assert_same_rows(
        funnel_df.select("hospital_id", "z_score", "p_value", "signal"), expected
    )


def test_risk_scores_use_temporal_train_test_split(spark, sample_registry):
    patients, design, outcomes = load_patient_model_inputs(sample_registry)
    is_holdout = (patients["procedure_date"] >= date(2025, 1, 1)).to_numpy()
    expected = predict_risks(
        design[is_holdout],
        fit_dense_logistic(design[~is_holdout], outcomes[~is_holdout])[0],
    )
    scores_df = readmission_risk_scores(spark, sample_registry)
    holdout_ids = patients["patient_id"][is_holdout]
    assert_same_rows(
        scores_df, zip(holdout_ids, outcomes[is_holdout].tolist(), expected.tolist())
    )
    scores_and_labels = np.array(
        collect_rows(scores_df.select("risk", "readmit_90day"))
    )
    assert area_under_curve(*scores_and_labels.T) > 0.55


def test_model_jobs_handle_empty_registry(spark, empty_registry):
    terms_df = readmission_risk_model(spark, empty_registry).drop("term")
    assert collect_rows(terms_df) == [(0, None, None, None)] * 4
    assert hospital_risk_adjusted_readmissions(spark, empty_registry).count() == 0
    assert readmission_risk_scores(spark, empty_registry).count() == 0


@pytest.mark.parametrize("case", UNFITTABLE_CASES)
@side_by_side
def test_logistic_fit_requires_regularization_for_degenerate_data(spark, case):
    df = table(spark, POINTS_SCHEMA, UNFITTABLE_CASES[case])
    assert not fit_logistic(df, ["x", "flag"], "y").is_fitted
    regularized_model = fit_logistic(df, ["x", "flag"], "y", rescue_penalty=1.0)
    scores = [
        risk for (risk,) in collect_rows(df.select(regularized_model.probability()))
    ]
    assert all(0 < risk < 1 for risk in scores)
    assert sum(scores) == pytest.approx(regularized_model.events)


def test_logistic_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("cohortsmith.operators.logistic.MAX_STEPS", 2)
    df = table(
        spark,
        POINTS_SCHEMA,
        [(float(x), float(x % 2), int(x % 3 == 0)) for x in range(20)],
    )
    with pytest.raises(ConvergenceError):
        fit_logistic(df, ["x", "flag"], "y", rescue_penalty=1.0)


def test_single_class_outcome_yields_null_probabilities(spark, tmp_path):
    df = table(spark, POINTS_SCHEMA, [(1.0, 0.0, 0), (2.0, 1.0, 0), (None, 1.0, 1)])
    fit_logistic(df, ["x", "flag"], "y", rescue_penalty=1.0).save(
        Folder(spark, tmp_path / "model")
    )
    model = LogisticModel.load(Folder(spark, tmp_path / "model"))
    assert (model.n, model.is_fitted) == (2, False)
    assert collect_rows(df.select(model.probability())) == [(None,)] * 3


def test_logistic_fit_converges_near_separation(spark):
    points = [
        (float(x), float(x % 3 == 0), int(x > 20) ^ (x in (18, 19, 21, 22)))
        for x in range(40)
    ]
    values = np.array(points)
    weights, errors = fit_dense_logistic(
        np.column_stack([np.ones(40), values[:, :2]]), values[:, 2]
    )
    model = fit_logistic(table(spark, POINTS_SCHEMA, points), ["x", "flag"], "y")
    assert (model.coefficients, model.std_errors) == (
        pytest.approx(weights),
        pytest.approx(errors),
    )


def test_fit_line_requires_two_distinct_x_values(spark):
    points = [
        ("line", 1.0, 3.0),
        ("line", 2.0, 5.0),
        ("line", None, 9.0),
        ("one point", 1.0, 1.0),
    ]
    points += [("upright", 0.1, float(y)) for y in range(7)]
    points += [("flat", float(x), 0.1) for x in range(7)]
    assert_same_rows(
        fit_line(table(spark, "g string, x double, y double", points), "x", "y", ["g"]),
        [
            ("line", 2, 1.0, 2.0, 1.0),
            ("one point", 1, None, None, None),
            ("upright", 7, None, None, None),
            ("flat", 7, 0.1, 0.0, None),
        ],
    )


def test_fit_plane_requires_independent_predictors(spark):
    points = [
        ("plane", a, b, 1 + 2 * a - 3 * b) for a in (0.1, 0.7, 5.0) for b in (0.0, 1.0)
    ]
    points += [
        ("collinear", 60.1 + 7.3 * b, b, y)
        for b in (0.0, 1.0)
        for y in (20.0, 25.0, 31.0)
    ]
    df = table(spark, "g string, a double, b double, y double", points)
    expected = [("plane", 6, 1.0, 2.0, -3.0), ("collinear", 6, None, None, None)]
    assert_same_rows(fit_plane(df, "a", "b", "y", ["g"]), expected)
