"""Imputation jobs for missing measures, from median imputation to multiple imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.functions.numeric import clamp, sentinel_to_null
from cohortsmith.operators.columns import union_with_label
from cohortsmith.operators.contract import ValidationSplit
from cohortsmith.operators.impute import impute_from_clean, build_median_lookup
from cohortsmith.operators.joins import attach
from cohortsmith.operators.least_squares import fit_plane, predict_from_plane
from cohortsmith.operators.multiple_imputation import ChainedImputation
from cohortsmith.operators.quantiles import Distribution
from cohortsmith.operators.summary import event_rate, mean_and_deviation, summarize
from cohortsmith.plans.stages import (
    AGE,
    BMI,
    DURATION,
    IDS,
    IS_VALID,
    MEASURES,
    READMITTED,
    Cohort,
    nullify_invalid,
    joint_types,
    known_outcome,
    valid_range,
)
from cohortsmith.storage import output_folder


def quarantine_bmi_imputation(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Impute missing BMI in quarantined rows with the clean cohort's median per joint type.

    Writes the ``imputed`` table. The rows are not revalidated or added back to the cohort.
    """
    cohort = Cohort.read(spark, data_dir, config).stored().flagged()
    out = output_folder(spark, out_dir, "quarantine_bmi_imputation")
    return (out / "imputed").write_table(
        impute_quarantine(cohort.quarantine, cohort.clean, config)
    )


def impute_quarantine(
    quarantine: DataFrame, clean: DataFrame | Distribution, config: Config
) -> DataFrame:
    """Impute quarantined rows using the settings configured for cohort builds."""
    return impute_from_clean(
        quarantine, clean, sentinel=config.sentinel, **vars(config.imputation)
    )


def stratum_medians(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the per-hospital and overall median BMI and duration to the ``medians`` table."""
    clean_df = Cohort.read(spark, data_dir, config).clean
    lookup = build_median_lookup(
        clean_df, [BMI, DURATION], "hospital_id", config.sentinel
    )
    return (output_folder(spark, out_dir, "stratum_medians") / "medians").write_table(
        lookup
    )


def impute_by_hospital(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Impute BMI and duration in quarantined rows from hospital medians, with each value's source.

    Falls back to the overall clean cohort median for hospitals with no clean values.
    """
    cohort = Cohort.read(spark, data_dir, config).stored(*IDS, BMI, DURATION)
    imputed_df = impute_from_clean(
        cohort.quarantine,
        cohort.clean,
        [BMI, DURATION],
        "hospital_id",
        config.sentinel,
        fallback="clean",
        with_origin=True,
    )
    duration_source = col(f"{DURATION}_source").alias("duration_source")
    return imputed_df.select(*IDS, BMI, "bmi_source", DURATION, duration_source)


def repaired_cohort(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the cohort after imputing invalid BMI and duration, including recovered rows.

    Writes valid rows to the ``repaired`` table and rows that still fail to ``quarantine``.
    """
    repaired_df, invalid_df = repair(
        _materialize_for_imputation(Cohort.read(spark, data_dir, config))
    )
    out = output_folder(spark, out_dir, "repaired_cohort")
    return out.write_tables(
        repaired=repaired_df, quarantine=invalid_df.drop("recovered")
    )["repaired"]


def repair(cohort: Cohort) -> ValidationSplit:
    """Replace invalid BMI and duration with the clean median per joint type, then revalidate."""
    config = cohort.config
    imputed_df = impute_from_clean(
        nullify_invalid(cohort.rows, [BMI, DURATION], config),
        cohort.clean,
        [BMI, DURATION],
        "joint_type",
        config.sentinel,
        fallback=None,
        with_origin=True,
    )
    columns = [
        *(
            "patient_id",
            "procedure_id",
            "hospital_id",
            "joint_type",
            *MEASURES,
            READMITTED,
        ),
        (col(f"{BMI}_source") == "stratum").alias("bmi_imputed"),
        (col(f"{DURATION}_source") == "stratum").alias("duration_imputed"),
        (~col(IS_VALID)).alias("recovered"),
    ]
    return ValidationSplit(
        *[df.select(*columns) for df in config.cohort_contract.split(imputed_df)]
    )


def repair_impact(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compare summary statistics of the clean and repaired cohorts by joint type."""
    cohort = _materialize_for_imputation(Cohort.read(spark, data_dir, config))
    columns = ["joint_type", BMI, DURATION, READMITTED]
    variants = union_with_label(
        "variant",
        {"clean": cohort.clean[columns], "repaired": repair(cohort).clean[columns]},
    )
    aggregations = {
        "n_count": count("*"),
        **mean_and_deviation(BMI, "bmi"),
        **mean_and_deviation(DURATION, "surg"),
        **event_rate(READMITTED, "readmit"),
    }
    return summarize(variants, ["variant", "joint_type"], aggregations).drop(
        "readmit_count"
    )


def bmi_regression_imputation(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Impute missing BMI in quarantined rows by regression on age and outcome per joint type.

    Unlike stratum medians, regression preserves the correlation of BMI with age and readmission.
    """
    columns = ["procedure_id", "patient_id", "joint_type", AGE, READMITTED]
    cohort = Cohort.read(spark, data_dir, config).stored(*columns, BMI)
    fits = fit_plane(cohort.clean, AGE, READMITTED, BMI, by=["joint_type"])
    is_bmi_missing = sentinel_to_null(col(BMI), config.sentinel).isNull()
    has_valid_predictors = config.cohort_contract.only(["joint_type", AGE]).is_valid()
    # Safe to broadcast: there is at most one fit per joint type allowed by the contract.
    joined_df = attach(
        cohort.quarantine.where(is_bmi_missing & has_valid_predictors),
        broadcast(fits),
        ["joint_type"],
    )
    imputed_bmi = clamp(
        predict_from_plane(AGE, READMITTED), *valid_range(config, BMI)
    ).alias("imputed_bmi")
    return joined_df.select(*columns, imputed_bmi)


def multiple_imputation_summary(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    chains: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Estimate mean age, BMI and duration by joint type, accounting for missing-data uncertainty.

    Includes every patient who passes validation on all other columns, counted once regardless of
    join fan-out. Values that violate the cohort contract or the ``plausible`` contract are imputed
    from the other measures and the outcome in independent chains, and the results are pooled.
    All other values are unchanged. The outcome of an undated procedure is also treated as missing.
    """
    df = Cohort.read(spark, data_dir, config).rows
    plausible_contract = config.contracts["plausible"]
    df = df.where(config.cohort_contract.without(MEASURES).is_valid())
    df = plausible_contract.only(MEASURES).blank_failures(
        nullify_invalid(df, MEASURES, config)
    )
    imputation = ChainedImputation(
        measures=MEASURES,
        stratum="joint_type",
        strata=joint_types(config),
        subject="patient_id",
        covariates=[READMITTED],
        limits=config.cohort_contract.ranges() | plausible_contract.ranges(),
        chains=chains,
        seed=seed,
    )
    return imputation.pool(
        imputation.impute(df.withColumn(READMITTED, known_outcome(config)))
    )


def _materialize_for_imputation(cohort: Cohort) -> Cohort:
    contract_columns = cohort.config.cohort_contract.columns
    return cohort.stored(*IDS, "joint_type", *MEASURES, READMITTED, *contract_columns)
