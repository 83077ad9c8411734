"""Tests for the side outputs that jobs write in addition to their main result."""

import pytest

from cohortsmith.catalog import discover_jobs
from cohortsmith.storage import Folder
from tests.parallel import side_by_side
from tests.support import assert_matches_sql, assert_same_rows, run_reference_sql

JOBS = discover_jobs()


def stored(spark, path):
    return Folder(spark, path).read_table()


@pytest.mark.parametrize(
    "job, table, statement",
    [
        ("harmonize_sources", "ledger", "cohort_merge_ledger"),
        ("cohort_quarantine", "clean", "cohort_build"),
    ],
)
@side_by_side
def test_stage_writes_side_output(
    spark, awkward_registry, tmp_path, job, table, statement
):
    JOBS[job](spark, awkward_registry, out_dir=tmp_path)
    assert_matches_sql(stored(spark, tmp_path / table), statement, awkward_registry)


@pytest.mark.parametrize(
    "kind", ["inner", "right", "full", "semi", "anti", "left_name_clash"]
)
@side_by_side
def test_merge_records_output_row_and_column_counts(
    spark, awkward_registry, tmp_path, kind
):
    merged_df = JOBS[f"merge_{kind}"](spark, awkward_registry, out_dir=tmp_path)
    [entry] = stored(spark, tmp_path / "ledger").collect()
    assert kind.startswith(entry.join_type)
    assert (entry.output_rows, entry.output_cols) == (
        merged_df.count(),
        len(merged_df.columns),
    )


def test_deduplication_reports_removed_row_count(spark, awkward_registry, tmp_path):
    JOBS["latest_procedure_per_patient"](spark, awkward_registry, out_dir=tmp_path)
    [counts] = stored(spark, tmp_path / "removal_counts").collect()
    assert counts.removed_rows == len(
        run_reference_sql("superseded_procedures", awkward_registry)
    )


def test_baseline_records_are_routed_to_valid_or_quarantine(
    spark, awkward_registry, tmp_path
):
    validated_df = JOBS["validate_nullable_baseline"](
        spark, awkward_registry, out_dir=tmp_path
    )
    for table, condition in (("valid", "is_valid"), ("quarantine", "NOT is_valid")):
        assert_same_rows(
            stored(spark, tmp_path / table),
            validated_df.where(condition).drop("is_valid"),
        )


def test_repaired_and_quarantined_rows_match_input(spark, awkward_registry, tmp_path):
    repaired_df = JOBS["repaired_cohort"](spark, awkward_registry, out_dir=tmp_path)
    id_cols = ["patient_id", "procedure_id"]
    combined_df = repaired_df.select(id_cols).union(
        stored(spark, tmp_path / "quarantine").select(id_cols)
    )
    assert_same_rows(
        combined_df,
        run_reference_sql("cohort_features", awkward_registry).select(id_cols),
    )
