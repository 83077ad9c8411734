"""Streaming jobs over the feed of delivered procedure records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    to_date,
    try_divide,
    when,
)

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.functions.numeric import sentinel_to_null
from cohortsmith.operators.columns import union_all
from cohortsmith.operators.deduplicate import get_latest_version
from cohortsmith.operators.joins import attach, narrow_to, with_partner
from cohortsmith.operators.merge import Merge, unmatched_percent
from cohortsmith.operators.outliers import Fences, compute_iqr_fences
from cohortsmith.operators.quantiles import (
    ROWS,
    merge_counts,
    count_rows_where,
    to_counts,
)
from cohortsmith.plans.stages import (
    AGE,
    BMI,
    DELIVERY_ORDER,
    DURATION,
    IDS,
    READMITTED,
    standardize,
    with_age_and_bmi,
)
from cohortsmith.session import run_concurrently
from cohortsmith.sources.batch_log import BatchLog
from cohortsmith.sources.keyed_table import KeyedTable
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import output_folder, temporary_copy
from cohortsmith.streaming.runner import (
    deduplicate_stream,
    with_materialized_batches,
    run_stream,
)
from cohortsmith.streaming.running_summary import RunningSummary


def stream_validate_quarantine(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate each incoming delivery and route it to the ``clean`` or ``quarantine`` log.

    Deliveries are deduplicated, joined to patient baselines and checked against the cohort contract.
    """
    registry = Registry(spark, data_dir, config)
    out = output_folder(spark, out_dir, "stream_validate_quarantine")
    patients = registry.read("patients")
    contract = config.cohort_contract.without([READMITTED])
    logs = {route: BatchLog(out / route) for route in ("clean", "quarantine")}

    def write_batch(version: int, deliveries: DataFrame) -> None:
        joined_df = Merge(deliveries, patients, "patient_id").rows
        route = (
            when(contract.is_valid(), "clean").otherwise("quarantine").alias("route")
        )
        validated_df = with_age_and_bmi(joined_df).select(
            "delivery_id", *IDS, "joint_type", AGE, BMI, route
        )
        with temporary_copy(validated_df, spark) as materialized_df:
            df_by_log = {
                log: materialized_df.where(col("route") == name)
                for name, log in logs.items()
            }
            run_concurrently(
                spark,
                [partial(log.append, version, df) for log, df in df_by_log.items()],
            )

    feed = standardize(registry.read_stream("feed"), config).drop("received_at")
    run_stream(
        deduplicate_stream(feed),
        out,
        config.streaming,
        with_materialized_batches(spark, write_batch),
    )
    return union_all(log.read() for log in logs.values())


def stream_duration_alerts(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Log one alert for each delivery whose duration is outside the historical IQR fences.

    The fences are persisted on the first run and stay fixed across restarts.
    """
    registry = Registry(spark, data_dir, config)
    out = output_folder(spark, out_dir, "stream_duration_alerts")
    limits = out / "limits"
    if not limits.has_table():
        limits.write_table(
            compute_iqr_fences(
                registry.read("procedures"), DURATION, k=config.iqr_factor
            )
        )
    fences = Fences.from_table(limits.read_table())
    alerts = BatchLog(out / "alerts")
    outliers = registry.read_stream("feed").where(fences.exclude(col(DURATION)))
    new_alerts = deduplicate_stream(
        outliers.select("delivery_id", "procedure_id", "hospital_id", DURATION)
    )
    run_stream(
        new_alerts.withColumns(fences.columns()), out, config.streaming, alerts.append
    )
    return alerts.read()


def stream_merge_ledger(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the keyed table ``ledger`` of delivery-to-baseline join metrics per received date.

    Deliveries are pre-aggregated by date and patient before the join, so a skewed patient key
    contributes one row per day. Each batch's counts are added to the existing totals for its dates.
    """
    registry = Registry(spark, data_dir, config)
    out = output_folder(spark, out_dir, "stream_merge_ledger")
    patients = registry.read("patients").select("patient_id")
    ledger = KeyedTable(out / "ledger", "received_date")

    def write_batch(version: int, deliveries: DataFrame) -> None:
        baseline_counts = (
            narrow_to(patients, deliveries, "patient_id").groupBy("patient_id").count()
        )
        delivery_counts = merge_counts(
            to_counts(deliveries.select("received_date", "patient_id"))
        )
        by_day = attach(delivery_counts, baseline_counts, ["patient_id"]).groupBy(
            "received_date"
        )
        daily_df = by_day.agg(
            F.sum(ROWS).alias("left_rows"),
            count_rows_where(isnotnull("count")).alias("matched_both"),
            count_rows_where(isnull("count")).alias("left_only"),
            F.sum(col(ROWS) * coalesce("count", lit(1))).alias("output_rows"),
        )
        if ledger.version is not None:
            existing_df = with_partner(
                ledger.read(), deliveries, "received_date"
            ).select(*daily_df.columns)
            totals = [F.sum(name).alias(name) for name in daily_df.columns[1:]]
            daily_df = (
                daily_df.unionByName(existing_df).groupBy("received_date").agg(*totals)
            )
        unmatched_pct = unmatched_percent(col("left_only"), col("left_rows"))
        ledger.update(version, daily_df.withColumn("unmatched_pct", unmatched_pct))

    received_date = to_date("received_at").alias("received_date")
    feed = registry.read_stream("feed").select(
        "delivery_id", received_date, "patient_id"
    )
    run_stream(
        deduplicate_stream(feed),
        out,
        config.streaming,
        with_materialized_batches(spark, write_batch),
    )
    return ledger.read()


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain ``daily_volume``: the procedure count and mean duration per day and joint type.

    Only the latest version of each procedure is counted. Each batch looks up the versions it
    supersedes and applies the delta to the stored counts per day, joint type and duration.
    """
    registry = Registry(spark, data_dir, config)
    out = output_folder(spark, out_dir, "stream_daily_volume")

    def select_durations(df: DataFrame) -> DataFrame:
        duration = sentinel_to_null(col(DURATION), config.sentinel).alias(DURATION)
        return df.select("procedure_date", "joint_type", duration).dropna(
            subset="procedure_date"
        )

    def compute_daily_metrics(counts: DataFrame) -> DataFrame:
        total_minutes = F.sum(col(DURATION) * col(ROWS))
        non_null_count = count_rows_where(isnotnull(DURATION))
        return counts.groupBy("procedure_date", "joint_type").agg(
            F.sum(ROWS).alias("procedure_count"),
            try_divide(total_minutes, non_null_count).alias("surg_mean"),
        )

    volume = RunningSummary(
        rows=KeyedTable(out / "operations", "procedure_id", sort_snapshots=True),
        counts=KeyedTable(
            out / "duration_counts", "procedure_date", sort_snapshots=True
        ),
        figures=KeyedTable(out / "daily_volume", "procedure_date"),
        observe=select_durations,
        summarize=compute_daily_metrics,
    )

    def write_batch(version: int, changes_df: DataFrame) -> None:
        volume.update(version, changes_df, keys=changes_df)

    columns = ["procedure_id", "procedure_date", "joint_type", DURATION]
    feed = standardize(registry.read_stream("feed"), config).where(
        isnotnull("procedure_id")
    )
    versions = feed.select(*columns, *DELIVERY_ORDER)
    latest_df = get_latest_version(versions, ["procedure_id"], DELIVERY_ORDER)
    run_stream(
        latest_df.select(*columns),
        out,
        config.streaming,
        with_materialized_batches(spark, write_batch),
    )
    return volume.figures.read()
