"""Streaming jobs over the procedure and readmission sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    isnotnull,
    isnull,
    when,
)

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.operators.columns import unpivot_measures, union_all
from cohortsmith.operators.follow_up import event_period, candidate_event_periods
from cohortsmith.operators.joins import key_hash_column_name, narrow_to, with_key_hash
from cohortsmith.operators.quantiles import VALUE, Distribution
from cohortsmith.plans.outcomes import parse_readmission_dates
from cohortsmith.plans.reports import describe
from cohortsmith.plans.stages import (
    AGE,
    DURATION,
    READMITTED,
    Cohort,
    keep_latest,
    standardize,
)
from cohortsmith.sources.batch_log import BatchLog
from cohortsmith.sources.keyed_table import KeyedTable
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import output_folder
from cohortsmith.streaming.runner import (
    deduplicate_stream,
    with_materialized_batches,
    run_stream,
)
from cohortsmith.streaming.running_summary import RunningSummary

OPERATION_COLUMNS = ("procedure_id", "patient_id", "procedure_date")
READMISSION_COLUMNS = ("procedure_id", "readmission_date", "readmit_icd10")
# Maps each join side to the opposite side and this side's allowed period offsets from it.
JOIN_COUNTERPARTS = {"operation": ("return", (-1, 0)), "return": ("operation", (0, 1))}


def stream_latest_procedure(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert each patient's latest procedure into ``latest``, regardless of arrival order."""
    out = output_folder(spark, out_dir, "stream_latest_procedure")
    latest_table = KeyedTable(out / "latest", "patient_id")
    changes_df = _latest_procedures(Registry(spark, data_dir, config))
    run_stream(changes_df, out, config.streaming, latest_table.update)
    return latest_table.read()


def stream_cohort_summary(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the cohort's keyed table ``summary`` as new procedures supersede earlier ones.

    Only the patients in a batch are joined and validated. Their valid rows replace their previous
    rows in a narrow table, and the delta is applied to the stored value counts.
    """
    registry = Registry(spark, data_dir, config)
    out = output_folder(spark, out_dir, "stream_cohort_summary")
    measures = [AGE, DURATION, READMITTED]

    def extract_measure_values(members: DataFrame) -> DataFrame:
        unpivoted_df = unpivot_measures(members, measures, keep=["joint_type"])
        return unpivoted_df.dropna(subset="value").withColumnRenamed("value", VALUE)

    def compute_summary_stats(counts: DataFrame) -> DataFrame:
        stats_df = describe(Distribution(counts, ["joint_type", "measure"]))
        return stats_df.drop("bmi_median", "bmi_q25", "bmi_q75")

    summary = RunningSummary(
        rows=KeyedTable(out / "members", "patient_id", sort_snapshots=True),
        counts=KeyedTable(out / "value_counts", "joint_type"),
        figures=KeyedTable(out / "summary", "joint_type"),
        observe=extract_measure_values,
        summarize=compute_summary_stats,
    )

    def write_batch(version: int, latest_df: DataFrame) -> None:
        valid_df = Cohort.of_patients(latest_df, registry).clean
        summary.update(
            version,
            valid_df.select("patient_id", "joint_type", *measures),
            keys=latest_df,
        )

    run_stream(
        _latest_procedures(registry),
        out,
        config.streaming,
        with_materialized_batches(spark, write_batch),
    )
    return summary.figures.read()


def stream_readmission_match(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Append each readmission to ``matches`` once both it and its procedure have arrived.

    A batch's new records are joined with each other and with previously logged records from the
    opposite side that have the same procedure ID and a nearby date. The ``seen`` log is partitioned
    by side and period to allow partition pruning. A native stream-stream join would permanently pin
    a skewed procedure ID to one task, whereas a batch join can split it.
    """
    registry = Registry(spark, data_dir, config)
    out = output_folder(spark, out_dir, "stream_readmission_match")
    seen_log = BatchLog(out / "seen", ["side", "period"])
    match_log = BatchLog(out / "matches")
    days = config.readmission_window_days

    def write_batch(version: int, batch_df: DataFrame) -> bool:
        was_consumed = seen_log.append(version, batch_df)
        match_log.append(version, find_new_matches(seen_log, version, days))
        return was_consumed

    procedures = standardize(registry.read_stream("procedures"), config).select(
        *OPERATION_COLUMNS
    )
    readmissions = parse_readmission_dates(registry.read_stream("readmissions")).select(
        *READMISSION_COLUMNS
    )
    events = procedures.unionByName(readmissions, allowMissingColumns=True)
    event_date = coalesce("procedure_date", "readmission_date")
    side = when(isnull("procedure_date"), "return").otherwise("operation")
    deduplicated_df = deduplicate_stream(
        events.where(isnotnull("procedure_id") & event_date.isNotNull())
    )
    tagged_df = deduplicated_df.withColumns(
        {"side": side, "period": event_period(event_date, days)}
    )
    run_stream(tagged_df, out, config.streaming, write_batch)
    return match_log.read()


def find_new_matches(seen_log: BatchLog, version: int, days: int) -> DataFrame:
    """Return the procedure-readmission matches completed by the logged batch ``version``."""
    batch_df = seen_log.read_batch(version)
    if version <= 1:
        return _match_readmissions(batch_df, batch_df, days)
    # Safe to collect: the number of periods is bounded by the date range.
    batch_partitions = batch_df.select("side", "period").distinct().collect()
    history_df = seen_log.read(before=version)

    def filter_history(side: str) -> DataFrame:
        other_side, offsets = JOIN_COUNTERPARTS[side]
        periods = {
            period + offset
            for row_side, period in batch_partitions
            if row_side == other_side
            for offset in offsets
        }
        candidates_df = _side(history_df, side).where(
            col("period").isin(sorted(periods))
        )
        return narrow_to(candidates_df, _side(batch_df, other_side), "procedure_id")

    join_inputs = [
        (batch_df, batch_df),
        (batch_df, filter_history("return")),
        (filter_history("operation"), batch_df),
    ]
    return union_all(_match_readmissions(*pair, days) for pair in join_inputs)


def _latest_procedures(registry: Registry) -> DataFrame:
    return keep_latest(standardize(registry.read_stream("procedures"), registry.config))


def _side(events: DataFrame, side: str) -> DataFrame:
    return events.where(col("side") == side)


def _match_readmissions(
    procedures: DataFrame, readmissions: DataFrame, days: int
) -> DataFrame:
    """Filter each input to its side, then join procedures to readmissions up to ``days`` later."""
    procedure_date = col("procedure_date")
    readmission_date = col("readmission_date")
    procedures = _side(procedures, "operation").select(*OPERATION_COLUMNS, "period")
    readmissions = _side(readmissions, "return").select(
        *READMISSION_COLUMNS,
        explode(candidate_event_periods(readmission_date, days)).alias("period")
    )
    join_keys = ["procedure_id", "period"]
    procedures = with_key_hash(procedures, join_keys)
    readmissions = with_key_hash(readmissions, join_keys)
    joined_df = procedures.join(
        readmissions, [key_hash_column_name(join_keys), *join_keys]
    ).drop(key_hash_column_name(join_keys), "period")
    days_after = datediff(readmission_date, procedure_date).cast("bigint")
    return joined_df.withColumn("days_after", days_after).where(
        days_after.between(0, days)
    )
