"""Tests for config loading, validation and config-driven job behavior."""

from datetime import date

import pytest

from cohortsmith.config import DEFAULT_CONFIG, load_config, make_config
from cohortsmith.plans.build import site_configured_build
from cohortsmith.plans.cohort import standardize_procedures
from cohortsmith.plans.imputation import quarantine_bmi_imputation
from cohortsmith.plans.merges import merge_plan_run
from cohortsmith.plans.stages import Cohort
from cohortsmith.storage import Folder
from tests.parallel import side_by_side
from tests.registries import baseline, delivery, procedure, readmission, write_registry
from tests.support import assert_same_rows, collect_rows


def test_config_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "own.yml").write_text("sentinel: -1\ncontracts:\n  baseline: {}\n")
    config = load_config(tmp_path / "own.yml")
    assert (config.sentinel, config.contracts["baseline"].columns) == (-1.0, {})
    assert config.cohort_contract == DEFAULT_CONFIG.cohort_contract
    assert config.fingerprint != DEFAULT_CONFIG.fingerprint == make_config().fingerprint


@pytest.mark.parametrize(
    "changes, message",
    [
        ({"sentinal": 1}, "Unknown configuration section"),
        ({"date_formats": {"surg_dt": ["YY-MM-DD"]}}, "needs YYYY, MM and DD"),
        (
            {"date_formats": {"hosp_code": ["YYYY-MM-DD"]}},
            "No source has a date column",
        ),
        ({"imputation": {"fallback": "hospital"}}, "Unknown fallback"),
        ({"extracts": {"fields": {"surg_dt": "Datetime"}}}, "Unsupported type"),
        (
            {
                "merge_plans": {
                    "own": {
                        "start": "patients",
                        "steps": [
                            {
                                "name": "all",
                                "source": "procedures",
                                "key": "patient_id",
                                "how": "cross",
                            },
                        ],
                    }
                }
            },
            "Unsupported join type",
        ),
    ],
)
def test_rejects_invalid_config(changes, message):
    with pytest.raises(ValueError, match=message):
        make_config(**changes)


def test_date_parsing_uses_first_format_yielding_valid_date(spark, tmp_path):
    dates = {
        "02.01.2025": date(2025, 1, 2),
        "01.13.2025": date(2025, 1, 13),
        "01.01.0001": date(1, 1, 1),
        **dict.fromkeys(
            ["2025-01-02", "2.1.2025", "02x01x2025", "02.01.2025\n", "01.01.0000"]
        ),
    }
    data_dir = write_registry(
        tmp_path, procedures=[procedure(1, id=t, day=t) for t in dates]
    )
    config = make_config(date_formats={"surg_dt": ["DD.MM.YYYY", "MM.DD.YYYY"]})
    standardized_df = standardize_procedures(spark, data_dir, config)
    assert (
        dict(collect_rows(standardized_df.select("procedure_id", "procedure_date")))
        == dates
    )


def test_site_date_formats_apply_to_latest_procedure_age_and_readmission(
    spark, tmp_path
):
    data_dir = write_registry(
        tmp_path,
        procedures=[
            procedure(1, day="20250101"),
            procedure(1, id="PRC_000001", day="12/31/2024"),
            procedure(2, joint=20),
        ],
        patients=[
            baseline(1, 25.0, born="01/01/1965"),
            baseline(2, None, born="19650101"),
        ],
        readmissions=[readmission(1, "2025/04/01"), readmission(2, "04/01/2025")],
    )
    columns = [
        "route",
        "procedure_id",
        "age_at_procedure",
        "bmi",
        "bmi_source",
        "readmit_90day",
    ]
    assert_same_rows(
        site_configured_build(spark, data_dir)[columns],
        [
            ("clean", "PRC_100001", 60.0, 25.0, "kept", 1),
            ("quarantine", "PRC_100002", None, 25.0, "global", 0),
        ],
    )


@pytest.mark.parametrize(
    "imputation, bmi",
    [({}, 95.0), ({"fallback": "clean"}, 25.0), ({"fallback": None}, None)],
)
@side_by_side
def test_imputation_uses_configured_fallback(spark, tmp_path, imputation, bmi):
    data_dir = write_registry(
        tmp_path,
        procedures=[procedure(1), procedure(2), procedure(3, joint=20)],
        patients=[baseline(1, 25.0), baseline(2, 95.0), baseline(3, None)],
    )
    imputed_df = quarantine_bmi_imputation(
        spark, data_dir, make_config(imputation=imputation)
    )
    assert_same_rows(
        imputed_df.select("patient_id", "bmi"), [("PAT_0002", 95.0), ("PAT_0003", bmi)]
    )


def test_merge_plan_supports_composite_join_key(spark, tmp_path):
    data_dir = write_registry(
        tmp_path,
        procedures=[procedure(1), procedure(2)],
        feed=[delivery(1, procedure(1)), delivery(2, procedure(2, hospital="HOSP_02"))],
    )
    step = {
        "name": "both",
        "source": "procedures",
        "key": ["patient_id", "hospital_id"],
    }
    config = make_config(merge_plans={"own": {"start": "feed", "steps": [step]}})
    ledger_df = merge_plan_run(spark, data_dir, config, plan="own")
    assert collect_rows(
        ledger_df.select("matched_both", "left_only", "output_cols")
    ) == [(1, 1, 12)]


def test_applies_configured_labels_rules_readmission_window_and_overrides(
    spark, tmp_path
):
    data_dir = write_registry(
        tmp_path,
        procedures=[
            (f"op{n}", f"p{n}", "h", "2025-01-01", 30, 60.0) for n in (1, 2, 3)
        ],
        readmissions=[("op1", "2025-01-31", None), ("op2", "2025-02-01", None)],
    )
    config = make_config(
        value_mappings={
            "joint_type_raw": {"target": "joint_type", "labels": {30: "ELBOW"}}
        },
        contracts={
            "cohort": {"joint_type": {"dtype": "String", "checks": {"isin": ["ELBOW"]}}}
        },
        overrides=[{"where": {"patient_id": "p3"}, "set": {"joint_type": None}}],
        readmission_window_days=30,
    )
    cohort = Cohort.read(spark, data_dir, config)
    assert_same_rows(
        cohort.clean.select("procedure_id", "readmit_90day"), [("op1", 1), ("op2", 0)]
    )
    assert collect_rows(cohort.quarantine.select("procedure_id")) == [("op3",)]


def test_outlier_flag_uses_duration_before_override(spark, tmp_path):
    durations = [100.0, 101.0, 102.0, 103.0, 900.0]
    procedures = [
        (f"op{n}", f"p{n}", "h", None, 10, x) for n, x in enumerate(durations)
    ]
    override = {
        "where": {"procedure_id": "op4"},
        "set": {"surgical_duration_min": 101.0},
    }
    data_dir = write_registry(tmp_path, procedures=procedures)
    cohort = (
        Cohort.read(spark, data_dir, make_config(overrides=[override]))
        .stored()
        .flagged()
    )
    outliers_df = cohort.quarantine.where("surgical_duration_min_outlier_iqr")
    assert collect_rows(
        outliers_df.select("procedure_id", "surgical_duration_min")
    ) == [("op4", 101.0)]


def test_merge_plan_runs_steps_in_priority_order(spark, awkward_registry, tmp_path):
    steps = [
        {
            "priority": 9,
            "name": "last",
            "source": "readmissions",
            "key": "procedure_id",
            "how": "anti",
        },
        {
            "priority": 2,
            "name": "first",
            "source": "procedures",
            "key": "patient_id",
            "how": "full",
        },
    ]
    config = make_config(merge_plans={"own": {"start": "patients", "steps": steps}})
    first, last = sorted(
        merge_plan_run(spark, awkward_registry, config, tmp_path, "own").collect()
    )
    merged_df = Folder(spark, tmp_path / "merged").read_table()
    assert (first.step_name, last.step_name, last.left_rows) == (
        "first",
        "last",
        first.output_rows,
    )
    assert (last.output_rows, last.output_cols) == (
        merged_df.count(),
        len(merged_df.columns),
    )
