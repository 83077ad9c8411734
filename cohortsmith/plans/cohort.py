"""Jobs that run individual cohort stages so their results can be inspected or persisted."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.operators.columns import preview
from cohortsmith.operators.deduplicate import removal_counts
from cohortsmith.operators.key_filter import build_key_filter
from cohortsmith.operators.merge import ledger
from cohortsmith.operators.outliers import Fences, flag_outliers
from cohortsmith.operators.values import label_from_table
from cohortsmith.plans.stages import (
    AGE,
    BMI,
    DURATION,
    DURATION_FLAG,
    IS_VALID,
    Cohort,
    cohort_merges,
    feature_rows,
    keep_latest,
    merge_sources,
    read_procedures,
    with_manual_overrides,
)
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import materialize, output_folder

log = logging.getLogger(__name__)


def standardize_procedures(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return all procedures with standardized column names, joint labels and parsed dates.

    Unparseable dates and durations become null. Text values are left unchanged.
    """
    return read_procedures(Registry(spark, data_dir, config))


def recode_from_value_maps(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Look up each procedure's joint type and hospital region in the mapping table.

    For unmapped codes, ``joint_type`` and ``region_or_code`` fall back to the raw code, while
    ``region`` is null.
    """
    registry = Registry(spark, data_dir, config)
    df = registry.read("procedures")
    mapping_df = registry.read("value_maps")
    df = label_from_table(
        df, mapping_df, "joint_type_raw", "joint_type", keep_unmapped=True
    )
    df = label_from_table(df, mapping_df, "hospital_id", "region")
    region_or_code = coalesce("region", "hospital_id").alias("region_or_code")
    return df.select("procedure_id", "joint_type", region_or_code, "region")


def latest_procedure_per_patient(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the full record of each patient's most recent procedure.

    The number of rows removed is logged and written to the ``removal_counts`` table.
    """
    procedures_df = read_procedures(Registry(spark, data_dir, config))
    out_folder = output_folder(spark, out_dir, "latest_procedure_per_patient")
    counts_df = (out_folder / "removal_counts").write_table(
        removal_counts(procedures_df, ["patient_id"])
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Of %d procedure rows, %d were kept and %d removed", *counts_df.first()
        )
    return keep_latest(procedures_df)


def harmonize_sources(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Join each patient's latest procedure to all matching baseline and readmission records.

    Both joins are recorded in the ``ledger`` table.
    """
    registry = Registry(spark, data_dir, config)
    latest_df = materialize(keep_latest(read_procedures(registry)))
    merges = merge_sources(latest_df, registry, store_each=True)
    (output_folder(spark, out_dir, "harmonize_sources") / "ledger").write_table(
        ledger(merges)
    )
    return merges[-1].rows


def cohort_merge_ledger(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return the ``ledger`` table of input and output row counts for each cohort join."""
    merges = cohort_merges(Registry(spark, data_dir, config))
    out_folder = output_folder(spark, out_dir, "cohort_merge_ledger")
    return (out_folder / "ledger").write_table(ledger(merges))


def cohort_features(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the merged rows with age, BMI, the readmission flag and the duration outlier flag."""
    features_df = materialize(feature_rows(Registry(spark, data_dir, config)))
    return flag_outliers(features_df, DURATION, k=config.iqr_factor)


def feature_preview(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    num_rows: int = 5,
) -> DataFrame:
    """Return a deterministic preview of the first ``num_rows`` feature rows.

    Only the patient ID and duration are materialized for the full dataset. They determine the
    outlier bounds and the patients to preview. Other columns are computed only for those patients.
    """
    features_df = feature_rows(Registry(spark, data_dir, config))
    key_col = features_df.columns[0]
    durations_df = materialize(features_df.select(key_col, DURATION))
    fences = Fences.of(durations_df, DURATION, config.iqr_factor)
    key_filter = build_key_filter(
        preview(durations_df.select(key_col), num_rows), key_col
    )
    preview_df = preview(features_df.where(key_filter), num_rows)
    return preview_df.withColumn(DURATION_FLAG, fences.exclude(col(DURATION)))


def cohort_quarantine(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the ``clean`` and ``quarantine`` tables and return rows violating the data contract."""
    cohort = Cohort.read(spark, data_dir, config).stored().flagged()
    out_folder = output_folder(spark, out_dir, "cohort_quarantine")
    return out_folder.write_tables(clean=cohort.clean, quarantine=cohort.quarantine)[
        "quarantine"
    ]


def apply_manual_overrides(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Apply manual cell overrides to the feature rows and flag whether each row is now valid.

    The latest override for a cell takes precedence. Derived columns are not recomputed, and
    overrides from the configuration are not applied.
    """
    registry = Registry(spark, data_dir, config)
    editable_cols = [BMI, AGE, DURATION]
    corrected_df = with_manual_overrides(
        feature_rows(registry), registry.read("manual_overrides")
    )
    is_valid = config.cohort_contract.is_valid().alias("is_valid")
    return corrected_df.select(
        "procedure_id", "patient_id", *editable_cols, "overridden_cells", is_valid
    )


def patient_level_cohort(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the clean cohort with one row per patient, regardless of join fan-out."""
    return Cohort.read(spark, data_dir, config).patients


def typed_cohort(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Cast the clean cohort to the ``analysis`` contract, with date types and a boolean outcome.

    The underlying cohort keeps birth and readmission dates as raw strings.
    """
    clean_df = Cohort.read(spark, data_dir, config).stored().flagged().clean
    return config.contracts["analysis"].conform(clean_df)


def cohort_audit_counts(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return one audit row with counts of input, removed, merged, outlier, valid and invalid rows."""
    registry = Registry(spark, data_dir, config)
    procedures_df = registry.read("procedures")
    patient_ids_df = procedures_df.select("patient_id").distinct()
    return audit_counts(
        procedures_df, patient_ids_df, Cohort.of(registry).stored(IS_VALID).flagged()
    )


def audit_counts(
    procedures_df: DataFrame, latest_df: DataFrame, cohort: Cohort
) -> DataFrame:
    """Compute per-stage row counts from the stage outputs and an outlier-flagged cohort."""
    counts_df = cohort.rows.agg(
        count("*").alias("merged_rows"),
        count_if(DURATION_FLAG).alias("outlier_rows"),
        count_if(IS_VALID).alias("valid_rows"),
    )
    procedure_count, latest_count = (
        df.agg(count("*")).scalar() for df in (procedures_df, latest_df)
    )
    return counts_df.select(
        procedure_count.alias("procedure_rows"),
        (procedure_count - latest_count).alias("removed_rows"),
        latest_count.alias("latest_rows"),
        "*",
        (col("merged_rows") - col("valid_rows")).alias("invalid_rows"),
    )
