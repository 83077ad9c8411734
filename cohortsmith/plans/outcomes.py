"""Jobs that analyze readmissions by timing, diagnosis and patient characteristics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    datediff,
    size,
    trunc,
    when,
)

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.functions.clinical import has_follow_up_within
from cohortsmith.functions.numeric import bin_lower_bound
from cohortsmith.functions.parsing import parse_date
from cohortsmith.operators.follow_up import (
    compute_cumulative_incidence,
    with_follow_up_days,
    with_latest_event,
)
from cohortsmith.operators.joins import attach, narrow_to
from cohortsmith.operators.skew import repartition_if_small
from cohortsmith.operators.summary import event_rate, most_common, summarize, with_share
from cohortsmith.operators.values import label_from_table
from cohortsmith.plans.stages import (
    AGE,
    BMI,
    READMITTED,
    Cohort,
    joint_types,
    read_procedures,
)
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import materialize


def procedure_outcomes(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute readmission outcomes for all distinct procedures, not just each patient's latest.

    Multiple readmission records on the same day count as one readmission.
    """
    registry = Registry(spark, data_dir, config)
    procedures = read_procedures(registry)
    follow_up_df = with_follow_up_days(
        repartition_if_small(procedures, procedures.columns).distinct(),
        parse_readmission_dates(registry.read("readmissions")),
        key="procedure_id",
        event_date="procedure_date",
        follow_up_date="readmission_date",
        days=config.readmission_window_days,
    )
    readmission_count = size("follow_up_days")
    return follow_up_df.select(
        *procedures.columns,
        readmission_count.cast("bigint").alias("readmission_count"),
        (readmission_count > 0).cast("bigint").alias(READMITTED),
        array_min("follow_up_days").cast("bigint").alias("days_to_readmission"),
    )


def readmission_attribution(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute each readmission record to the patient's most recent preceding procedure.

    This finds 90-day readmissions filed under a different procedure. The patient is looked up by
    the filed procedure ID; if it maps to no patient, multiple patients or an unidentified one, the
    readmission is unattributed. Same-day ties prefer the filed procedure, then the smallest ID.
    """
    registry = Registry(spark, data_dir, config)
    procedures = read_procedures(registry).select(
        "procedure_id", "patient_id", "procedure_date"
    )
    procedures = procedures.where(col("patient_id") != config.unidentified_patient)
    readmissions = parse_readmission_dates(registry.read("readmissions"))
    grouped_by_id = narrow_to(procedures, readmissions, "procedure_id").groupBy(
        "procedure_id"
    )
    has_single_patient = F.min("patient_id") == F.max("patient_id")
    # collect_set stays small: it holds at most one entry per calendar day for each ID.
    procedure_lookup = grouped_by_id.agg(
        when(has_single_patient, F.min("patient_id")).alias("patient_id"),
        collect_set("procedure_date").alias("dates"),
    )
    filed_date = array_max(
        F.filter("dates", lambda day: day <= col("readmission_date"))
    )
    readmissions = attach(
        readmissions,
        procedure_lookup,
        ["procedure_id"],
        spread_nulls_by=["readmission_date"],
    ).select(
        col("procedure_id").alias("filed_procedure_id"),
        "readmission_date",
        "patient_id",
        filed_date.alias("filed_date"),
    )
    readmissions = materialize(readmissions)

    candidates = narrow_to(procedures, readmissions, "patient_id")
    attributed_df = with_latest_event(
        readmissions,
        candidates,
        "patient_id",
        "readmission_date",
        "procedure_date",
        "procedure_id",
    )
    preferred_id = when(
        col("filed_date") == col("procedure_date"), col("filed_procedure_id")
    )
    dates = col("procedure_date"), col("readmission_date")
    return attributed_df.select(
        "filed_procedure_id",
        "readmission_date",
        "patient_id",
        coalesce(preferred_id, "procedure_id").alias("attributed_procedure_id"),
        datediff("readmission_date", "procedure_date")
        .cast("bigint")
        .alias("days_after"),
        has_follow_up_within(*dates, config.readmission_window_days).alias(READMITTED),
    )


def hospital_monthly_readmissions(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly volume, volume share and readmission rate per hospital and joint type."""
    outcomes = (
        procedure_outcomes(spark, data_dir, config)
        .where(col("joint_type").isin(joint_types(config)))
        .dropna(subset=["hospital_id", "procedure_date"])
        .withColumn("month_start", trunc("procedure_date", "month"))
    )
    aggregations = {
        "procedure_count": F.count("*"),
        **event_rate(READMITTED, "readmit"),
    }
    monthly_df = summarize(
        outcomes, ["hospital_id", "joint_type", "month_start"], aggregations
    )
    return with_share(
        monthly_df, "procedure_count", ["joint_type", "month_start"], "volume_share_pct"
    )


def readmission_day_curve(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the cumulative incidence of readmission by day after surgery, per joint type."""
    clean_df = parse_readmission_dates(Cohort.read(spark, data_dir, config).clean)
    readmit_day = when(
        col(READMITTED) == 1, datediff("readmission_date", "procedure_date")
    )
    patients = clean_df.groupBy("patient_id", "joint_type").agg(
        F.min(readmit_day).alias("first_day")
    )
    curve = compute_cumulative_incidence(
        patients, "first_day", ["joint_type"], config.readmission_window_days
    )
    return curve.withColumnsRenamed(
        {
            "subjects": "patients",
            "first_events": "first_readmissions",
            "cumulative_events": "cumulative_readmissions",
        }
    )


def top_readmission_diagnoses(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, count: int = 10
) -> DataFrame:
    """Return the top readmission diagnoses by patient count per joint type, with their groups."""
    registry = Registry(spark, data_dir, config)
    readmitted_df = Cohort.of(registry).clean.where(col(READMITTED) == 1)
    top_df = most_common(
        readmitted_df, "readmit_icd10", "patient_id", ["joint_type"], count
    )
    top_df = label_from_table(
        top_df, registry.read("value_maps"), "readmit_icd10", "diagnosis_group"
    )
    patient_count = col("subjects").alias("patients")
    return top_df.select(
        "joint_type",
        "rank_no",
        "readmit_icd10",
        "diagnosis_group",
        patient_count,
        "share_pct",
    )


def readmission_by_age_bmi_band(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute patient readmission rates by joint type, 10-year age band and 5-unit BMI band."""
    binned_df = Cohort.read(spark, data_dir, config).patients.withColumns(
        {
            "age_from": bin_lower_bound(col(AGE), 10).cast("bigint"),
            "bmi_from": bin_lower_bound(col(BMI), 5).cast("bigint"),
        }
    )
    aggregations = {"patients": F.count("*"), **event_rate(READMITTED, "readmit")}
    return summarize(binned_df, ["joint_type", "age_from", "bmi_from"], aggregations)


def parse_readmission_dates(df: DataFrame) -> DataFrame:
    """Parse the ``readmission_date`` column from string to date."""
    return df.withColumn("readmission_date", parse_date(col("readmission_date")))
