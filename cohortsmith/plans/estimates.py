"""Fast approximations with bounded error, for profiling a registry before running exact jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.operators.columns import unpivot_measures, union_with_label
from cohortsmith.operators.sketches import (
    estimate_distinct,
    estimate_fences,
    estimate_overlap,
    estimate_quantiles,
)
from cohortsmith.plans.stages import DURATION, MEASURES, Cohort
from cohortsmith.sources.registry import Registry


def approx_duration_fences(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate duration quartiles and outlier bounds across all procedures."""
    procedures_df = Registry(spark, data_dir, config).read("procedures")
    return estimate_fences(procedures_df, DURATION, config.iqr_factor)


def approx_cohort_quantiles(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate age, BMI and duration quartiles for the clean cohort by joint type."""
    long_df = unpivot_measures(
        Cohort.read(spark, data_dir, config).clean, MEASURES, ["joint_type"]
    )
    quantiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    return estimate_quantiles(long_df, "value", ["joint_type", "measure"], quantiles)


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the distinct patient count per hospital and for the whole registry."""
    procedures_df = Registry(spark, data_dir, config).read("procedures")
    return estimate_distinct(procedures_df, "patient_id", by="hospital_id").select(
        when(col("is_total"), "registry").otherwise("hospital").alias("level"),
        "hospital_id",
        col("n").alias("row_count"),
        col("distinct_values").alias("patients"),
    )


def approx_key_overlap(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate join key cardinality and overlap between sources to detect a wrong input early."""
    registry = Registry(spark, data_dir, config)
    join_specs = {
        "procedure_to_patient": ("patients", "patient_id"),
        "procedure_to_readmission": ("readmissions", "procedure_id"),
    }
    procedures_df = registry.read("procedures")
    overlap_dfs = {
        join_name: estimate_overlap(procedures_df, registry.read(source), join_key)
        for join_name, (source, join_key) in join_specs.items()
    }
    return union_with_label("link", overlap_dfs)
