"""Data quality jobs: source profiling, validation reports and drift detection."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
)

from cohortsmith.config import DEFAULT_CONFIG, Config, Source
from cohortsmith.functions.numeric import percent, sentinel_to_null
from cohortsmith.operators.columns import union_with_label
from cohortsmith.operators.joins import is_key_complete
from cohortsmith.operators.profiling import (
    audit_ids,
    profile_columns,
    find_duplicate_keys,
)
from cohortsmith.operators.quantiles import VALUE
from cohortsmith.operators.significance import is_ks_significant, with_ecdf_distance
from cohortsmith.operators.summary import compare_means
from cohortsmith.operators.values import nullify_sentinel
from cohortsmith.plans.stages import (
    DURATION,
    DURATION_FLAG,
    IDS,
    IS_VALID,
    MEASURES,
    READMITTED,
    Cohort,
    nullify_invalid,
    known_outcome,
    read_deliveries,
    read_procedures,
)
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import materialize, output_folder

AUDITED_SOURCES = ("procedures", "patients", "readmissions")


def source_column_profile(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Profile raw columns: null, sentinel, unparseable and distinct counts, and numeric range."""

    def profile_source(df: DataFrame, source: Source) -> DataFrame:
        return profile_columns(df, config.date_formats_of(source), config.sentinel)

    return _audit_each_source(Registry(spark, data_dir, config), profile_source)


def id_pattern_audit(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Audit each ID column for IDs that fit the fixed width, exceed it or are malformed."""

    def audit_source(df: DataFrame, source: Source) -> DataFrame:
        id_columns = [
            column for column in source.columns if column.name in config.id_formats
        ]
        return audit_ids(
            df,
            {column.raw_name: config.id_formats[column.name] for column in id_columns},
        )

    return _audit_each_source(Registry(spark, data_dir, config), audit_source)


def duplicate_key_audit(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Find duplicate keys per source, distinguishing exact duplicates from conflicting records."""
    registry = Registry(spark, data_dir, config)
    return _audit_each_source(
        registry, lambda df, source: find_duplicate_keys(df, source.key)
    )


def validate_nullable_baseline(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate baseline records against the baseline contract after converting sentinels to null.

    Writes the ``valid`` and ``quarantine`` tables and returns all records with ``is_valid`` added.
    """
    patients = Registry(spark, data_dir, config).read("patients")
    patients = nullify_sentinel(
        patients, ["height_inches", "weight_lbs"], config.sentinel
    )
    contract = config.contracts["baseline"]
    valid_df, quarantine_df = contract.split(patients)
    out = output_folder(spark, out_dir, "validate_nullable_baseline")
    out.write_tables(valid=valid_df, quarantine=quarantine_df)
    return patients.withColumn("is_valid", contract.is_valid())


def rule_failure_counts(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count the rows that fail each cohort contract rule, and those that fail only that rule."""
    return config.cohort_contract.failure_counts(
        Cohort.read(spark, data_dir, config).rows
    )


def quarantine_reasons(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each quarantined row's IDs and failed rules to the ``review_list`` table."""
    quarantine_df = Cohort.read(spark, data_dir, config).quarantine
    failures = quarantine_df.select(
        *IDS, config.cohort_contract.failed_rules().alias("failed")
    )
    reasons = failures.select(
        *IDS,
        array_join("failed", ",").alias("failed_rules"),
        size("failed").cast("bigint").alias("failed_count"),
    )
    out = output_folder(spark, out_dir, "quarantine_reasons")
    return (out / "review_list").write_table(reasons)


def cohort_attrition(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Build the study attrition table: rows excluded and remaining after each criterion."""
    return config.cohort_contract.attrition(Cohort.read(spark, data_dir, config).rows)


def quarantine_bias(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compare mean age, BMI, duration and outcome between clean and quarantined rows.

    Only valid values are included. A procedure without a date or a valid ID cannot be matched to
    a readmission, so its outcome is null rather than 0. A standardized difference above about 0.1
    in magnitude suggests that excluding quarantined rows biases the cohort's statistics.
    """
    df = nullify_invalid(Cohort.read(spark, data_dir, config).rows, MEASURES, config)
    return compare_means(
        df.withColumn(READMITTED, known_outcome(config)),
        [*MEASURES, READMITTED],
        is_first=col(IS_VALID),
        names=("clean", "quarantine"),
    )


def hospital_quality_scorecard(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count quarantined rows, missing baselines, and missing or outlier durations per hospital."""
    registry = Registry(spark, data_dir, config)
    baselines = registry.read("patients").withColumn("has_baseline", lit(True))
    cohort = Cohort.of(registry, stand_ins={"patients": baselines})
    df = cohort.stored("hospital_id", "has_baseline", DURATION).flagged().rows
    quarantined_count = count_if(~col(IS_VALID))
    is_duration_missing = sentinel_to_null(col(DURATION), config.sentinel).isNull()
    return df.groupBy("hospital_id").agg(
        count("*").alias("row_count"),
        quarantined_count.alias("quarantined_rows"),
        percent(quarantined_count, count("*")).alias("quarantined_pct"),
        count_if(isnull("has_baseline")).alias("no_baseline_rows"),
        count_if(is_duration_missing).alias("missing_duration_rows"),
        count_if(DURATION_FLAG).alias("outlier_rows"),
    )


def hospital_delivery_drift(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Detect completeness and duration drift between delivered and stored records per hospital.

    This catches shifts that row-level rules miss, such as a change of unit. A row is incomplete
    if any value is null or its duration is unknown. ``duration_distance`` is the Kolmogorov-Smirnov
    distance between the known durations, and ``duration_drift`` indicates whether it is
    significant at the 5% level. Both are null unless both datasets have known durations.
    """
    registry = Registry(spark, data_dir, config)
    stored_df = read_procedures(registry)
    datasets = {
        "stored": stored_df,
        "delivered": read_deliveries(registry).distinct()[stored_df.columns],
    }
    combined_df = nullify_sentinel(
        union_with_label("side", datasets), [DURATION], config.sentinel
    )
    conditions = {
        "rows": lit(True),
        "gaps": ~is_key_complete(stored_df.columns),
        "timed": isnotnull(VALUE),
    }
    values_df = combined_df.withColumn(VALUE, col(DURATION))
    counts = values_df.groupBy("hospital_id", VALUE).agg(
        *[
            count_if((col("side") == side) & condition).alias(f"{side}_{metric}")
            for side in datasets
            for metric, condition in conditions.items()
        ]
    )
    count_columns = [f"{side}_timed" for side in datasets]
    by_hospital = with_ecdf_distance(
        materialize(counts), ["hospital_id"], *count_columns
    ).groupBy("hospital_id")
    return by_hospital.agg(
        *[F.sum(f"{side}_rows").alias(f"{side}_rows") for side in datasets],
        *[
            percent(F.sum(f"{side}_gaps"), F.sum(f"{side}_rows")).alias(
                f"{side}_incomplete_pct"
            )
            for side in datasets
        ],
        F.max("share_gap").alias("duration_distance"),
        is_ks_significant(F.max("share_gap"), *map(F.sum, count_columns)).alias(
            "duration_drift"
        ),
    )


def _audit_each_source(
    registry: Registry, audit_fn: Callable[[DataFrame, Source], DataFrame]
) -> DataFrame:
    sources = {name: registry.config.sources[name] for name in AUDITED_SOURCES}
    audits = {
        source.table: audit_fn(registry.raw(name), source)
        for name, source in sources.items()
    }
    return union_with_label("source_table", audits)
