"""Jobs that summarize and deduplicate each patient's procedures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    datediff,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.operators.columns import union_all
from cohortsmith.operators.deduplicate import get_latest_per_key, removed_rows
from cohortsmith.operators.skew import split_for_grouping
from cohortsmith.plans.stages import (
    TIE_BREAKERS,
    joint_types,
    keep_latest,
    read_procedures,
    standardize,
)
from cohortsmith.sources.registry import Registry


def patient_roster(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the procedure count, date range and baseline flag of each patient with a procedure."""
    registry = Registry(spark, data_dir, config)
    procedures = read_procedures(registry).select(
        "patient_id", "procedure_id", "procedure_date"
    )
    baselines = registry.read("patients").select(
        "patient_id", lit(True).alias("is_baseline")
    )
    records = procedures.unionByName(baselines, allowMissingColumns=True)
    splits = split_for_grouping(records.where(isnotnull("patient_id")), "patient_id")
    aggregations = [
        count_distinct("procedure_id").alias("procedure_count"),
        F.min("procedure_date").alias("first_date"),
        F.max("procedure_date").alias("last_date"),
        bool_or(isnotnull("is_baseline")).alias("has_baseline"),
        bool_or(isnull("is_baseline")).alias("is_operated"),
    ]
    roster = union_all(df.groupBy("patient_id").agg(*aggregations) for df in splits)
    return roster.where("is_operated").drop("is_operated")


def latest_dated_procedure_per_joint(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest procedure per patient and joint type, preferring non-null dates."""
    procedures = read_procedures(Registry(spark, data_dir, config))
    has_valid_key = isnotnull("patient_id") & col("joint_type").isin(
        joint_types(config)
    )
    latest_df = get_latest_per_key(
        procedures.where(has_valid_key),
        ["patient_id", "joint_type"],
        "procedure_date",
        TIE_BREAKERS,
        prefer_dated=True,
    )
    return latest_df.select(*latest_df.drop("joint_type").columns, "joint_type")


def superseded_procedures(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """List procedure rows removed by deduplication, with the retained record and the reason.

    The ``reason`` is ``copy`` (identical to the retained row), ``tie`` (same date),
    ``kept_undated`` (the retained row has no date) or ``older``.
    """
    raw_df = Registry(spark, data_dir, config).read("procedures", row_id="row_id")
    procedures = standardize(raw_df, config)
    removed_df = removed_rows(
        procedures, keep_latest(procedures), ["patient_id"], "row_id"
    )
    removed_date = col("procedure_date")
    kept_date = col("kept.procedure_date")
    same_values = least(
        *[col(name).eqNullSafe(col(f"kept.{name}")) for name in TIE_BREAKERS]
    )
    reason = (
        when(
            removed_date.eqNullSafe(kept_date),
            when(same_values, "copy").otherwise("tie"),
        )
        .when(kept_date.isNull(), "kept_undated")
        .otherwise("older")
    )
    return removed_df.select(
        "patient_id",
        "procedure_id",
        "procedure_date",
        col("kept.procedure_id").alias("kept_procedure_id"),
        datediff(kept_date, removed_date).cast("bigint").alias("days_before_kept"),
        reason.alias("reason"),
    )
