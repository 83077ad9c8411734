"""Audited joins of the source tables, and diagnostics for their results.

Jobs that return joined rows also write their ledger entry to the ``ledger`` table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    row_number,
    when,
)

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.operators.columns import union_with_label
from cohortsmith.operators.joins import attach, is_key_complete, narrow_to
from cohortsmith.operators.merge import JOIN_TYPES, Merge, chain_merges, fan_out, ledger
from cohortsmith.operators.profiling import diagnose_keys, suggest_key_corrections
from cohortsmith.plans.stages import cohort_merges, read_deliveries, read_procedures
from cohortsmith.session import run_concurrently
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import materialize, output_folder


def merge_inner(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Inner join procedures to their readmissions."""
    return _record_merge(
        _merge_readmissions(Registry(spark, data_dir, config), "inner"), out_dir
    )


def merge_full(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Full outer join procedures and readmissions, keeping the join keys of both sides."""
    return _record_merge(
        _merge_readmissions(Registry(spark, data_dir, config), "full"), out_dir
    )


def merge_semi(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Return procedures that have a readmission record, using a semi join to avoid fan-out."""
    return _record_merge(
        _merge_readmissions(Registry(spark, data_dir, config), "semi"), out_dir
    )


def merge_right(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Right join procedures to baseline records, keeping patients with no procedures."""
    return _record_merge(
        _merge_baselines(Registry(spark, data_dir, config), "right"), out_dir
    )


def merge_anti(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Return procedures whose patient has no baseline record."""
    return _record_merge(
        _merge_baselines(Registry(spark, data_dir, config), "anti"), out_dir
    )


def merge_left_name_clash(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Left join feed records to their stored versions, whose columns get a ``_right`` suffix."""
    registry = Registry(spark, data_dir, config)
    feed_df = registry.read("feed").drop("received_at")
    stored_df = registry.read("procedures")
    return _record_merge(
        Merge(feed_df, stored_df, "procedure_id", "left", "feed_JOIN_proc"), out_dir
    )


def merge_ledger_by_join_type(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return one ledger entry per join type for joining procedures to baselines."""
    return _merge_baselines(Registry(spark, data_dir, config), "left").entries(
        JOIN_TYPES
    )


def merge_plan_run(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
    plan: str = "readmission_history",
) -> DataFrame:
    """Run a merge plan, write the ``merged`` and ``ledger`` tables, and return the ledger."""
    registry = Registry(spark, data_dir, config)
    merge_plan = config.merge_plans[plan]
    base_df = registry.read(merge_plan.start)
    merges = chain_merges(
        base_df,
        merge_plan.steps,
        lambda step: registry.read(step.source),
        store_each=True,
    )
    out = output_folder(spark, out_dir, "merge_plan_run")
    return out.write_tables(merged=merges[-1].rows, ledger=ledger(merges))["ledger"]


def merge_fanout_audit(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Find join keys that fan out in the cohort's merges, counting a patient more than once."""
    return fan_out(cohort_merges(Registry(spark, data_dir, config)))


def unmatched_key_diagnosis(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Classify unmatched join keys as null, formatted differently or absent from the other side."""
    registry = Registry(spark, data_dir, config)
    procedures = registry.read("procedures")
    patient_key_report = diagnose_keys(
        procedures,
        registry.read("patients"),
        "patient_id",
        link="procedure_to_patient",
        reverse_link="patient_to_procedure",
    )
    procedure_key_report = diagnose_keys(
        registry.read("readmissions"),
        procedures,
        "procedure_id",
        link="readmission_to_procedure",
    )
    return patient_key_report.unionByName(procedure_key_report)


def key_repair_suggestions(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """List each malformed, unmatched join key with its table and a suggested correction.

    A suggested ID is always well-formed and exists on the other side of the join.
    """
    registry = Registry(spark, data_dir, config)

    def build_suggestions(key: str, *sources: str) -> DataFrame:
        tables = {config.sources[name].table: registry.read(name) for name in sources}
        return suggest_key_corrections(tables, key, config.id_formats[key])

    tasks = {
        "procedure_to_patient": partial(
            build_suggestions, "patient_id", "procedures", "patients"
        ),
        "readmission_to_procedure": partial(
            build_suggestions, "procedure_id", "readmissions", "procedures"
        ),
    }
    return union_with_label(
        "link", dict(zip(tasks, run_concurrently(spark, list(tasks.values()))))
    )


def operation_identity_match(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Check whether each delivery duplicates a stored procedure, under the same or another ID.

    ``stored_rows`` counts the stored rows that match on the configured ``operation_key``.
    ``status`` is ``incomplete_key`` if any key column is null or the patient is unidentified, and
    otherwise ``unmatched``, ``same_id`` or ``other_id``. ``other_procedure_id`` is the smallest
    matching ID other than the delivery's own. Stored rows are aggregated by key before the join
    to avoid fan-out.
    """
    registry = Registry(spark, data_dir, config)
    keys = list(config.operation_key)
    id_cleanup = {"patient_id": nullif("patient_id", lit(config.unidentified_patient))}
    keys_with_id = list(dict.fromkeys([*keys, "procedure_id"]))
    deliveries = read_deliveries(registry).withColumns(id_cleanup).drop("received_at")
    deliveries = materialize(deliveries.distinct())
    stored_df = read_procedures(registry).withColumns(id_cleanup)
    out = output_folder(spark, out_dir, "operation_identity_match")
    (out / "ledger").write_table(
        ledger([Merge(deliveries, stored_df, keys, name="feed_JOIN_proc")])
    )

    candidates = narrow_to(stored_df.where(is_key_complete(keys)), deliveries, keys[0])
    id_counts = materialize(
        candidates.groupBy(*keys_with_id).agg(count("*").alias("same_id_rows"))
    )
    id_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("procedure_id"))
    smallest_ids = id_counts.withColumn("place", row_number().over(id_window)).where(
        "place <= 2"
    )
    smallest_ids = smallest_ids.select(*keys, col("procedure_id").alias("least"))
    combined_df = id_counts.unionByName(smallest_ids, allowMissingColumns=True)
    key_summary = combined_df.groupBy(*keys).agg(
        F.sum("same_id_rows").alias("stored_rows"), collect_list("least").alias("least")
    )
    status = (
        when(~is_key_complete(keys), "incomplete_key")
        .when(isnull("stored_rows"), "unmatched")
        .when(isnotnull("same_id_rows"), "same_id")
        .otherwise("other_id")
    )
    joined_df = attach(deliveries, key_summary, keys, spread_nulls_by=["delivery_id"])
    return attach(
        joined_df, id_counts, keys_with_id, spread_nulls_by=["delivery_id"]
    ).select(
        "delivery_id",
        "procedure_id",
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
        status.alias("status"),
        array_min(array_except("least", array("procedure_id"))).alias(
            "other_procedure_id"
        ),
    )


def _merge_baselines(registry: Registry, how: str) -> Merge:
    procedures = registry.read("procedures")
    patients = registry.read("patients")
    return Merge(procedures, patients, "patient_id", how, "proc_JOIN_pat")


def _merge_readmissions(registry: Registry, how: str) -> Merge:
    procedures = registry.read("procedures")
    readmissions = registry.read("readmissions")
    return Merge(procedures, readmissions, "procedure_id", how, "proc_JOIN_readmission")


def _record_merge(merge: Merge, out_dir: str | None) -> DataFrame:
    out = output_folder(merge.rows.sparkSession, out_dir, f"merge_{merge.how}")
    (out / "ledger").write_table(ledger([merge]))
    return merge.rows
