"""End-to-end tests for the cohort build: outputs, report and output reuse on resume."""

import re

import pytest

from cohortsmith.config import DEFAULT_CONFIG, make_config
from cohortsmith.plans.build import CohortBuild, cohort_build
from cohortsmith.plans.reports import cohort_report_table
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import Folder
from tests.registries import add_file, make_edge_case_tables, write_registry
from tests.support import assert_matches_sql, measured

STATEMENT_BY_OUTPUT = {
    "latest": "latest_procedure_per_patient",
    "merged": "harmonize_sources",
    "ledger": "cohort_merge_ledger",
    "clean": "cohort_build",
    "quarantine": "cohort_quarantine",
    "imputed": "quarantine_bmi_imputation",
    "audit_counts": "cohort_audit_counts",
    "outliers": "duration_outlier_list",
    "summary": "cohort_summary",
    "report_table": "cohort_report_table",
    "box_stats": "bmi_box_stats",
    "box_fliers": "bmi_box_fliers",
    "scatter": "age_duration_scatter",
    "density": "age_duration_density",
}


def resume(spark, data_dir, out_dir, config=DEFAULT_CONFIG, stop_after=None):
    build = CohortBuild(
        Registry(spark, data_dir, config), Folder(spark, out_dir), resume=True
    )
    return build.run(stop_after)


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_rerun_overwrites_outputs_and_resume_rebuilds_incomplete_outputs(
    spark, sample_registry, awkward_registry, tmp_path
):
    (tmp_path / "notes.txt").write_text("not an output")
    cohort_build(spark, sample_registry, out_dir=tmp_path)
    cohort_build(spark, awkward_registry, out_dir=tmp_path)

    original_mtimes = get_file_mtimes(tmp_path / "merged")
    (tmp_path / "clean" / "_manifest.json").unlink()
    next((tmp_path / "imputed").glob("*.parquet")).unlink()
    reused = resume(spark, awkward_registry, tmp_path)

    assert [name for name in reused if not reused[name]] == ["clean", "imputed"]
    assert get_file_mtimes(tmp_path / "merged") == original_mtimes
    assert reused.keys() == STATEMENT_BY_OUTPUT.keys()
    for output, statement in STATEMENT_BY_OUTPUT.items():
        assert_matches_sql(
            Folder(spark, tmp_path / output).read_table(), statement, awkward_registry
        )
    assert "Total Cohort (N = " in (tmp_path / "clinical_summary.md").read_text(
        encoding="utf-8"
    )
    assert (tmp_path / "notes.txt").exists()


def test_joins_and_validation_run_once(spark, awkward_registry, as_if_large):
    with measured(spark) as metrics:
        cohort_build(spark, awkward_registry)

    def count_matching_plans(pattern):
        return sum(bool(re.search(pattern, plan)) for plan in metrics.plans)

    assert (
        count_matching_plans("Left keys .*patient_id")
        == count_matching_plans("Left keys .*procedure_id")
        == 1
    )
    assert (
        count_matching_plans(r"RLIKE\(procedure_id")
        == count_matching_plans(r"RLIKE\(birth_date")
        == 1
    )
    assert count_matching_plans(r"(?s)/clean\].*Expand") == 1
    assert (
        count_matching_plans(r"(?s)hashpartitioning.*/ledger,")
        == 0
        < count_matching_plans("/ledger,")
    )


def test_input_or_config_change_invalidates_outputs(spark, tmp_path):
    data_dir = write_registry(tmp_path / "data", **make_edge_case_tables(size=40))
    out_dir = tmp_path / "out"

    def reuses_latest(config=DEFAULT_CONFIG):
        return resume(spark, data_dir, out_dir, config, stop_after="latest")["latest"]

    assert [reuses_latest(), reuses_latest(make_config())] == [False, True]
    add_file(
        data_dir,
        "procedures",
        [("PRC_900000", "PAT_9000", "HOSP_01", "2025-01-01", 10, 90.0)],
    )
    assert [reuses_latest(), reuses_latest()] == [False, True]
    assert_matches_sql(
        Folder(spark, out_dir / "latest").read_table(),
        STATEMENT_BY_OUTPUT["latest"],
        data_dir,
    )
    assert not reuses_latest(make_config(iqr_factor=2))


def test_stop_after_rejects_unknown_output(spark, awkward_registry, tmp_path):
    with pytest.raises(ValueError, match="no output named"):
        resume(spark, awkward_registry, tmp_path, stop_after="cleen")


def test_report_renders_expected_markdown(spark, tmp_path):
    joints = [10] + [20] * 15
    data_dir = write_registry(
        tmp_path / "data",
        procedures=[
            (f"PRC_1{n:05d}", f"PAT_{n:04d}", "HOSP_01", "2025-01-01", joint, 100.0 + n)
            for n, joint in enumerate(joints)
        ],
        patients=[(f"PAT_{n:04d}", "1960-07-01", 67.0, 195.0 + n) for n in range(16)],
        readmissions=[("PRC_100001", "2025-01-15", "T84.0")],
    )
    cohort_report_table(spark, data_dir, out_dir=tmp_path / "out")
    report = (tmp_path / "out" / "clinical_summary.md").read_text(encoding="utf-8")
    assert report.splitlines()[4:] == [
        "| Variable | Hip (N = 1) | Knee (N = 15) | Total Cohort (N = 16) |",
        "| :--- | :---: | :---: | :---: |",
        "| **Cohort Distribution, N (%)** | 1 (6.2%) | 15 (93.8%) | 16 (100.0%) |",
        "| **Age at Procedure (Years), Mean ± SD** | -- | 64.5 (±0.0) | -- |",
        "| **Body Mass Index (BMI), Median [IQR]** | 30.5 [30.5–30.5] | 31.8 [31.3–32.4] | -- |",
        "| **Surgical Duration (Minutes), Mean ± SD** | -- | 108.0 (±4.5) | -- |",
        "| **90-Day Readmission Rate, N (%)** | 0 (0.0%) | 1 (6.7%) | -- |",
    ]
