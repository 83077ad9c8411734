"""Test job output against hand-calculated results. All records are synthetic."""

import math
from datetime import date

import pytest

from cohortsmith.catalog import discover_jobs
from tests.parallel import side_by_side
from tests.registries import baseline, delivery, procedure, readmission, write_registry
from tests.support import assert_same_rows

AGE = "age_at_procedure"
BMI = "bmi"
DURATION = "surgical_duration_min"
EXAMPLES = {}


def example(make):
    """Register a function that returns the sources and expected rows for the job of the same name."""
    EXAMPLES[make.__name__] = make


@example
def key_repair_suggestions():
    repairable_keys = [
        *[
            "prc_000123",
            " PRC_000123",
            "PRC_000123 ",
            "PRC_000123\n",
            "PRC_000123\u00a0",
        ],
        *[
            "PRC-000123",
            "PRC_０００１２３",
            "PRC_123",
            "PRC_000123A",
            "PRC_000123 see note 7",
        ],
    ]
    ignored_keys = [
        "PRC_000123",
        "prc_000999",
        "PRC-000456",
        "PRC_",
        "PAT_0123",
        "",
        None,
    ]
    sources = {
        "procedures": [procedure(1, id="PRC_000123")] * 2
        + [procedure(2, id="PRC-000456", patient="pat_0002")],
        "patients": [("PAT_0001\n", None, None, None), ("PAT-0002", None, None, None)],
        "readmissions": [(key, None, None) for key in repairable_keys + ignored_keys],
    }
    return sources, [
        *[
            ("readmission_to_procedure", "raw_readmissions", key, 1, "PRC_000123", 2)
            for key in repairable_keys
        ],
        ("procedure_to_patient", "raw_patients", "PAT_0001\n", 1, "PAT_0001", 2),
        ("procedure_to_patient", "raw_patients", "PAT-0002", 1, "PAT_0002", 1),
        ("procedure_to_patient", "raw_procedures", "pat_0002", 1, "PAT_0002", 1),
    ]


@example
def quarantine_bias():
    """Both groups have a 50% readmission rate; rows without a date or valid ID must not skew it."""
    unknown_duration = {"minutes": 999.0}
    sources = {
        "procedures": [
            *[procedure(1, minutes=90.0), procedure(2, minutes=110.0)],
            *[
                procedure(3, hospital=None, minutes=110.0),
                procedure(4, joint=30, minutes=130.0),
            ],
            *[
                procedure(5, day=None, **unknown_duration),
                procedure(6, id=None, **unknown_duration),
            ],
            procedure(7, id="prc_100007", **unknown_duration),
        ],
        "patients": [
            baseline(n, bmi) for n, bmi in enumerate([20.0, 30.0, 20.0, 30.0, 95.0], 1)
        ],
        "readmissions": [
            readmission(1),
            readmission(3),
            readmission(5),
            readmission(7),
        ],
    }
    return sources, [
        (AGE, 2, 60.0, 2, 60.0, None),
        (BMI, 2, 25.0, 2, 25.0, 0.0),
        (DURATION, 2, 100.0, 2, 120.0, math.sqrt(2)),
        ("readmit_90day", 2, 0.5, 2, 0.5, 0.0),
    ]


@example
def cohort_attrition():
    """A row that fails multiple validation rules is excluded at the first failing rule."""
    sources = {
        "procedures": [
            *[
                procedure(1),
                procedure(2, id=None, joint=30),
                procedure(3, hospital=None),
            ],
            *[procedure(4, joint=30), procedure(5), procedure(6)],
        ],
        "patients": [*map(baseline, (1, 1, 2, 3)), baseline(6, born="2015-01-01")],
    }
    return sources, [
        (1, "procedure_id", 7, 1, 6),
        (2, "patient_id", 6, 0, 6),
        (3, "hospital_id", 6, 1, 5),
        (4, "joint_type", 5, 1, 4),
        (5, BMI, 4, 1, 3),
        (6, AGE, 3, 1, 2),
        (7, "readmit_90day", 2, 0, 2),
    ]


@example
def source_column_profile():
    patients = [
        ("a", "2024-02-29", 0.0, 999.0),
        ("A", "2023-02-29", -0.0, math.nan),
        ("a", "", 71.5, math.nan),
        (None, None, None, math.inf),
    ]
    empty_table_cols = {
        "raw_procedures": "raw_proc_id raw_pt_id hosp_code surg_dt joint_cd surg_time_min",
        "raw_readmissions": "case_ref_id re_dt diag_cd",
    }
    return {"patients": patients}, [
        ("raw_patients", "pt_ref_id", 4, 1, 2, 0, 0, None, None),
        ("raw_patients", "dob", 4, 1, 3, 0, 2, None, None),
        ("raw_patients", "ht_in", 4, 1, 2, 0, 0, 0.0, 71.5),
        ("raw_patients", "wt_lbs", 4, 0, 3, 1, 3, None, None),
        *[
            (t, col, 0, 0, 0, 0, 0, None, None)
            for t in empty_table_cols
            for col in empty_table_cols[t].split()
        ],
    ]


@example
def id_pattern_audit():
    ids = [
        None,
        "PRC_000001",
        "PRC_０００００１",
        "PRC_1000000",
        "PRC_00001",
        "PRC_000001\n",
        "",
    ]
    return {
        "procedures": [procedure(10_000, id=key) for key in ids],
        "patients": [baseline(1)],
    }, [
        ("raw_procedures", "raw_proc_id", 1, 2, 1, 3),
        ("raw_procedures", "raw_pt_id", 0, 0, 7, 0),
        ("raw_patients", "pt_ref_id", 0, 1, 0, 0),
        ("raw_readmissions", "case_ref_id", 0, 0, 0, 0),
    ]


@example
def duplicate_key_audit():
    patients = [
        *[("copies", None, 0.0, math.nan), ("copies", None, -0.0, math.nan)],
        *[
            ("rivals", "x", 60.0, None),
            ("rivals", "x", 60.0, None),
            ("rivals", "X", 60.0, 150.0),
        ],
        *[
            ("single", None, None, None),
            (None, "a", None, None),
            (None, "b", None, None),
        ],
    ]
    return {"patients": patients}, [
        ("raw_patients", "copies", 2, 1, ""),
        ("raw_patients", "rivals", 3, 2, "dob,wt_lbs"),
    ]


@example
def unmatched_key_diagnosis():
    patient_ids = [
        None,
        "PAT_0001",
        "PAT_0001",
        " pat-0002\n",
        "PAT_0003\u00a0",
        "PAT_0009",
    ]
    sources = {
        "procedures": [procedure(1, patient=key) for key in patient_ids],
        "patients": [*map(baseline, (1, 2, 3))],
        "readmissions": [readmission(1), readmission(2)],
    }
    counts = {
        "procedure_to_patient": (1, 2, 1, 2),
        "patient_to_procedure": (0, 1, 1, 1),
        "readmission_to_procedure": (0, 1, 0, 1),
    }
    outcomes = ("null_key", "matched", "near_match", "absent")
    return sources, [
        (join_name, *pair)
        for join_name in counts
        for pair in zip(outcomes, counts[join_name])
    ]


@example
def measure_iqr_fences():
    """Q1 and Q3 are the third and seventh of nine values. A value on a fence is not an outlier."""
    durations = [69.0, 70.0, 100.0, 101.0, 102.0, 103.0, 120.0, 151.0, 999.0, None]
    return {"procedures": [procedure(n, minutes=x) for n, x in enumerate(durations)]}, [
        (DURATION, "inner", 9, 100.0, 120.0, 70.0, 150.0, 1, 2),
        (DURATION, "outer", 9, 100.0, 120.0, 40.0, 180.0, 0, 1),
        *[
            (m, fence, 0, *[None] * 4, 0, 0)
            for m in (AGE, BMI)
            for fence in ("inner", "outer")
        ],
    ]


@example
def age_duration_density():
    durations = [100.0, 109.9, 110.0, -0.1, None]
    sources = {
        "procedures": [procedure(n, minutes=x) for n, x in enumerate(durations)]
        + [procedure(5, joint=20, minutes=999.0)],
        "patients": [*map(baseline, range(5)), baseline(5, born="1965-03-01")],
    }
    return sources, [
        ("HIP", 60.0, 100.0, 2, 50.0),
        ("HIP", 60.0, 110.0, 1, 25.0),
        ("HIP", 60.0, -10.0, 1, 25.0),
        ("KNEE", 55.0, 990.0, 1, 100.0),
    ]


@example
def superseded_procedures():
    procedures = [
        *[procedure(1, id="a"), procedure(1, id="a"), procedure(1, id="b")],
        procedure(1, id="c", day="2024-12-01"),
        *[
            procedure(2, id="d", patient=None),
            procedure(2, id="e", patient=None, day="unknown"),
        ],
        procedure(3),
    ]
    return {"procedures": procedures}, [
        ("PAT_0001", "a", date(2025, 1, 1), "a", 0, "copy"),
        ("PAT_0001", "b", date(2025, 1, 1), "a", 0, "tie"),
        ("PAT_0001", "c", date(2024, 12, 1), "a", 31, "older"),
        (None, "d", date(2025, 1, 1), "e", None, "kept_undated"),
    ]


@example
def cohort_summary_rollup():
    sources = {
        "procedures": [
            procedure(1),
            procedure(2, hospital="HOSP_09", joint=20, minutes=None),
        ],
        "patients": [baseline(1, 20.0), baseline(2, 30.0, born="1961-01-01")],
        "readmissions": [readmission(1)],
        "value_maps": [("hospital_id", "HOSP_01", "North")],
    }
    hip_stats = (1, 60.0, None, 20.0, 20.0, 20.0, 100.0, None, 100.0)
    knee_stats = (1, 64.0, None, 30.0, 30.0, 30.0, None, None, 0.0)
    overall_stats = (2, 62.0, math.sqrt(8), 25.0, 20.0, 30.0, 100.0, None, 50.0)
    return sources, [
        *[("hospital", "HOSP_01", joint, *hip_stats) for joint in ("HIP", "ALL")],
        *[("hospital", "HOSP_09", joint, *knee_stats) for joint in ("KNEE", "ALL")],
        *[("region", "North", joint, *hip_stats) for joint in ("HIP", "ALL")],
        *[("region", "UNMAPPED", joint, *knee_stats) for joint in ("KNEE", "ALL")],
        ("registry", "ALL", "HIP", *hip_stats),
        ("registry", "ALL", "KNEE", *knee_stats),
        ("registry", "ALL", "ALL", *overall_stats),
    ]


@example
def operation_identity_match():
    stored_rows = [procedure(1, id=key) for key in ("a", "a", "b", "c", None)]
    incoming_rows = [procedure(1, id=key) for key in ("a", "c", "z", None)]
    incoming_rows += [
        procedure(2),
        procedure(1, joint=20),
        procedure(1, day=None),
        procedure(0),
    ]
    sources = {
        "procedures": [
            *stored_rows,
            procedure(2),
            procedure(1, day=None),
            procedure(0),
        ],
        "feed": [delivery(n, row) for n, row in enumerate(incoming_rows)] * 2,
    }
    return sources, [
        (0, "a", 5, "same_id", "b"),
        (1, "c", 5, "same_id", "a"),
        (2, "z", 5, "other_id", "a"),
        (3, None, 5, "other_id", "a"),
        (4, "PRC_100002", 1, "same_id", None),
        (5, "PRC_100001", 0, "unmatched", None),
        (6, "PRC_100001", 0, "incomplete_key", None),
        (7, "PRC_100000", 0, "incomplete_key", None),
    ]


@example
def readmission_attribution():
    procedures = [
        *[
            procedure(1, id="old", day="2024-01-01"),
            procedure(1, id="a"),
            procedure(1, id="b"),
        ],
        *[procedure(0, id="old"), procedure(2, id="shared"), procedure(3, id="shared")],
    ]
    expected = [
        ("old", date(2025, 4, 1), "PAT_0001", "a", 90, 1),
        ("old", date(2024, 12, 31), "PAT_0001", "old", 365, 0),
        ("b", date(2025, 1, 1), "PAT_0001", "b", 0, 1),
        ("b", date(2023, 1, 1), "PAT_0001", None, None, 0),
        ("b", None, "PAT_0001", None, None, 0),
        ("shared", date(2025, 1, 2), None, None, None, 0),
        (None, date(2025, 1, 2), None, None, None, 0),
    ]
    readmissions = [(case_ref_id, str(day), None) for case_ref_id, day, *_ in expected]
    return {"procedures": procedures * 2, "readmissions": readmissions}, expected


@example
def hospital_delivery_drift():
    """HOSP_01 has started reporting durations in hours instead of minutes."""
    rows_in_hours = [procedure(n, minutes=2.0) for n in range(4)]
    null_hospital_rows = [
        procedure(1, hospital=None, minutes=x) for x in (100.0, 200.0)
    ]
    sources = {
        "procedures": [
            *map(procedure, range(4)),
            procedure(5, minutes=999.0),
            null_hospital_rows[0],
        ]
        + [procedure(6, hospital="closed")],
        "feed": [
            delivery(n, row) for n, row in enumerate(rows_in_hours + null_hospital_rows)
        ]
        * 2,
    }
    return sources, [
        ("HOSP_01", 5, 4, 20.0, 0.0, 1.0, True),
        (None, 1, 2, 100.0, 100.0, 0.5, False),
        ("closed", 1, 0, 0.0, None, None, None),
    ]


@example
def consolidated_cohort_build():
    """Source precedence is feed, extract, then history. Overrides can make a row valid or invalid."""
    extract_rows = [procedure(n, hospital="file") for n in (2, 3)] + [
        procedure(1, joint="knee")
    ]
    lines = ["|".join(map(str, row)) for row in extract_rows]
    entered_at = delivery(0, ())[1]
    sources = {
        "procedures": [*map(procedure, (1, 2, 3, 4))],
        "extract_lines": [
            (n, "a.txt", n, line) for n, line in enumerate(lines, start=1)
        ],
        "feed": [delivery(n, procedure(3, hospital=f"feed {n}")) for n in (1, 2)],
        "patients": [baseline(1), baseline(2, None), baseline(3), baseline(4)],
        "manual_overrides": [
            (1, "PRC_100002", BMI, 22.0, entered_at),
            (2, "PRC_100002", DURATION, 500.0, entered_at),
            (3, "PRC_100004", AGE, None, entered_at),
        ],
    }

    def make_expected_row(n, hospital, minutes, baseline_bmi, bmi, *provenance):
        procedure_fields = (
            *procedure(n)[1::-1],
            hospital,
            date(2025, 1, 1),
            minutes,
            "HIP",
        )
        measures = (*baseline(n, baseline_bmi)[1:], None, None, 60.0, bmi, 0, False)
        return *procedure_fields, *measures, *provenance

    return sources, [
        make_expected_row(1, "HOSP_01", 100.0, 30.0, 30.0, "stored", 0),
        make_expected_row(2, "file", 500.0, None, 22.0, "extract", 2),
        make_expected_row(3, "feed 2", 100.0, 30.0, 30.0, "feed", 0),
    ]


@pytest.mark.parametrize("job", EXAMPLES)
@side_by_side
def test_job_output_matches_expected_rows(spark, tmp_path, job):
    sources, expected = EXAMPLES[job]()
    assert_same_rows(
        discover_jobs()[job](spark, write_registry(tmp_path, **sources)), expected
    )
