"""Cohort regression models for readmission risk and for procedure duration against age."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    sqrt,
    to_date,
    try_divide,
    when,
)

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.functions.numeric import percent
from cohortsmith.operators.least_squares import fit_line
from cohortsmith.operators.logistic import LogisticModel, fit_logistic
from cohortsmith.operators.significance import binomial_mid_p
from cohortsmith.plans.stages import (
    AGE,
    BMI,
    DURATION,
    DURATION_FLAG,
    READMITTED,
    Cohort,
)
from cohortsmith.storage import materialize, output_folder

RISK_FEATURES = (AGE, BMI, "knee")
# Maximum two-sided p-value for each signal level.
FUNNEL_SIGNALS = {"alarm": 0.002, "warning": 0.05, "none": 1.0}


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate adjusted odds ratios of readmission for age, BMI and joint type.

    Writes the ``model`` table, which ``LogisticModel.load`` can read. The estimates are null if
    the cohort has no unique finite fit.
    """
    patients = with_risk_features(Cohort.read(spark, data_dir, config).patients)
    model = fit_logistic(patients, RISK_FEATURES, READMITTED)
    terms = model.save(
        output_folder(spark, out_dir, "readmission_risk_model") / "model"
    )
    odds_ratio = exp("coefficient").alias("odds_ratio")
    return terms.select("term", "n", "coefficient", odds_ratio, "std_error")


def hospital_risk_adjusted_readmissions(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compare observed and expected readmissions per hospital, adjusted for age, BMI and joint."""
    hospitals, model = _compute_observed_and_expected(
        Cohort.read(spark, data_dir, config)
    )
    ratio = try_divide("observed", "expected")
    adjusted_pct = ratio * percent(lit(model.events), lit(model.n))
    rates = hospitals.withColumns(
        {"observed_to_expected": ratio, "adjusted_pct": adjusted_pct}
    )
    return rates.drop("variance")


def hospital_readmission_funnel(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Flag hospitals whose readmission count differs significantly from the expected count.

    Ratios for small hospitals have high sampling variance. ``p_value`` is the binomial mid-p value
    at the hospital's mean risk, which is exact at any sample size and conservative when patient
    risks vary. ``signal`` is ``warning`` outside the 95% funnel plot limits, ``alarm`` outside the
    99.8% limits and ``none`` otherwise. Both are null only if no risk model can be fitted.
    ``z_score`` is the signed difference from the expected count in standard deviations.
    """
    hospitals, _ = _compute_observed_and_expected(Cohort.read(spark, data_dir, config))
    observed = col("observed")
    expected = col("expected")
    patient_count = col("patients")
    test_results = hospitals.withColumns(
        {
            "z_score": try_divide(observed - expected, sqrt("variance")),
            "p_value": binomial_mid_p(
                observed, patient_count, expected / patient_count
            ),
        }
    )
    signals = [
        when(col("p_value") <= alpha, name) for name, alpha in FUNNEL_SIGNALS.items()
    ]
    return test_results.withColumn("signal", coalesce(*signals)).drop("variance")


def readmission_risk_scores(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
    cutoff: datetime.date = datetime.date(2025, 1, 1),
) -> DataFrame:
    """Train a readmission model on procedures before the cutoff and score those on or after it.

    Writes the ``model`` and ``scores`` tables. Risk scores are null unless the training set
    contains both outcome classes.
    """
    patients = with_risk_features(Cohort.read(spark, data_dir, config).patients)
    is_earlier = (col("procedure_date") < to_date(lit(str(cutoff)))).alias("is_earlier")
    patients = materialize(
        patients.select("patient_id", is_earlier, *RISK_FEATURES, READMITTED)
    )
    out = output_folder(spark, out_dir, "readmission_risk_scores")
    train_df = patients.where("is_earlier")
    test_df = patients.where(~col("is_earlier"))
    fit_logistic(train_df, RISK_FEATURES, READMITTED, rescue_penalty=1.0).save(
        out / "model"
    )
    risk = LogisticModel.load(out / "model").probability()
    return (out / "scores").write_table(
        test_df.select("patient_id", READMITTED, risk.alias("risk"))
    )


def duration_regression(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a linear regression of duration on age per joint type, excluding duration outliers."""
    clean_df = (
        Cohort.read(spark, data_dir, config)
        .stored("joint_type", AGE, DURATION)
        .flagged()
        .clean
    )
    return fit_line(
        clean_df.where(~col(DURATION_FLAG)), AGE, DURATION, by=["joint_type"]
    )


def with_risk_features(patients: DataFrame) -> DataFrame:
    """Add the model's ``knee`` column: 1 for a knee and 0 for a hip."""
    return patients.withColumn("knee", (col("joint_type") == "KNEE").cast("double"))


def _compute_observed_and_expected(cohort: Cohort) -> tuple[DataFrame, LogisticModel]:
    """Return per-hospital observed and expected counts with variance, and the fitted risk model."""
    patients = with_risk_features(cohort.patients)
    patients = materialize(patients.select("hospital_id", *RISK_FEATURES, READMITTED))
    model = fit_logistic(patients, RISK_FEATURES, READMITTED)
    risk = model.probability()
    hospitals = patients.groupBy("hospital_id").agg(
        count("*").alias("patients"),
        F.sum(READMITTED).alias("observed"),
        F.sum(risk).alias("expected"),
        F.sum(risk * (1 - risk)).alias("variance"),
    )
    return hospitals, model
