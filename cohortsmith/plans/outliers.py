"""Jobs that compute quantiles of the measures and detect outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.operators.outliers import (
    BOUND_COLUMNS,
    Fences,
    build_fence_report,
    is_outside,
    with_fences,
)
from cohortsmith.operators.quantiles import Distribution, median, nearest_quantile
from cohortsmith.operators.trimming import trim_until_stable
from cohortsmith.plans.stages import DURATION, MEASURES, feature_rows, read_procedures
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import materialize

OUTLIER_COLUMNS = ("procedure_id", "hospital_id", DURATION)
STRATUM_COLUMNS = ("hospital_id", "joint_type")


def duration_outlier_list(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the feature rows flagged as duration outliers, with the IQR fences used."""
    features = materialize(
        feature_rows(Registry(spark, data_dir, config)).select(*OUTLIER_COLUMNS)
    )
    return select_duration_outliers(
        features, Fences.of(features, DURATION, config.iqr_factor)
    )


def select_duration_outliers(merged_df: DataFrame, fences: Fences) -> DataFrame:
    """Select merged rows whose duration is outside the fences, regardless of validity."""
    outliers = merged_df.where(fences.exclude(col(DURATION))).select(*OUTLIER_COLUMNS)
    return outliers.withColumns(fences.columns())


def measure_iqr_fences(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Report inner and outer IQR fences and outlier counts for age, BMI and duration."""
    factors = {"inner": config.iqr_factor, "outer": config.outer_iqr_factor}
    return build_fence_report(
        feature_rows(Registry(spark, data_dir, config)), MEASURES, factors
    )


def stratum_duration_outliers(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Flag procedure duration outliers using IQR fences per hospital and joint type."""
    procedures = read_procedures(Registry(spark, data_dir, config))
    durations = procedures.select("procedure_id", *STRATUM_COLUMNS, DURATION)
    bounds_df = with_fences(durations, DURATION, STRATUM_COLUMNS, config.iqr_factor)
    return bounds_df.withColumn(
        "is_outlier", is_outside(col(DURATION), *map(col, BOUND_COLUMNS))
    )


def hospital_duration_quantiles(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute exact percentiles of all known procedure durations per hospital and joint type."""
    procedures = read_procedures(Registry(spark, data_dir, config))
    known_durations = procedures.where(col(DURATION) != config.sentinel)
    return Distribution.of(known_durations, DURATION, STRATUM_COLUMNS).summarize(
        p05=nearest_quantile(0.05),
        p25=nearest_quantile(0.25),
        median=median(),
        p75=nearest_quantile(0.75),
        p95=nearest_quantile(0.95),
    )


def iterated_iqr_trim(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute per-hospital duration fences by iteratively trimming outliers until none remain."""
    procedures = Registry(spark, data_dir, config).read("procedures")
    return trim_until_stable(procedures, DURATION, ["hospital_id"], config.iqr_factor)
