"""Tests for data contract validation."""

import math
from datetime import date

import pytest

from cohortsmith.operators.contract import Contract
from tests.support import assert_same_rows, evaluate, collect_rows, table

BMI = {"dtype": "Float64", "checks": {"range": {"min": 12.0, "max": 80.0}}}
JOINT_COLUMN_SPEC = {"dtype": "String", "checks": {"isin": ["HIP", "KNEE"]}}


def test_range_is_inclusive_and_columns_are_non_nullable_by_default(spark):
    df = table(spark, "bmi double", [12.0, 80.0, 11.9, 80.1, None, math.nan, math.inf])
    clean_df, quarantine_df = Contract.from_config({"bmi": BMI}).split(df)
    assert collect_rows(clean_df) == [(12.0,), (80.0,)]
    assert_same_rows(clean_df.union(quarantine_df), df)


def test_numeric_isin_and_string_regex_checks(spark):
    contract = Contract.from_config(
        {
            "flag": {"dtype": "Int64", "checks": {"isin": [0, 1]}},
            "id": {"dtype": "String", "checks": {"regex": r"^PAT_\d{4}$"}},
        }
    )
    rows = [
        (0, "PAT_1234"),
        (2, "PAT_1234"),
        (1, "PAT_12345"),
        (1, "PAT_1234\n"),
        (None, None),
    ]
    results = evaluate(spark, contract.is_valid(), "flag bigint, id string", rows)
    assert results == [True, False, False, False, False]


@pytest.mark.parametrize(
    "policy, clean_rows", [("pass", [(None, "HIP")]), ("drop", [])]
)
def test_null_policy_applies_to_nullable_columns(spark, policy, clean_rows):
    contract = Contract.from_config(
        {"bmi": {**BMI, "nullable": True}, "joint": JOINT_COLUMN_SPEC}
    )
    df = table(
        spark,
        "bmi double, joint string",
        [(None, "HIP"), (None, "ELBOW"), (5.0, "HIP")],
    )
    clean_df, quarantine_df = contract.split(df, null_policy=policy)
    assert collect_rows(clean_df) == clean_rows
    assert collect_rows(quarantine_df) == [(None, "ELBOW"), (5.0, "HIP")]


def test_reports_failed_rules_and_failure_counts(spark):
    contract = Contract.from_config({"bmi": BMI, "joint": JOINT_COLUMN_SPEC})
    schema = "bmi double, joint string"
    records = [(20.0, "HIP"), (None, "HIP"), (5.0, "hip")]
    assert evaluate(spark, contract.failed_rules(), schema, records) == [
        [],
        ["bmi:not_null"],
        ["bmi:range", "joint:isin"],
    ]
    assert collect_rows(contract.failure_counts(table(spark, schema, records))) == [
        ("bmi", "not_null", 3, 1, 1),
        ("bmi", "range", 3, 1, 0),
        ("joint", "not_null", 3, 0, 0),
        ("joint", "isin", 3, 1, 0),
    ]


def test_contract_without_rules_accepts_all_rows(spark):
    contract = Contract.from_config({"note": {"dtype": "String", "nullable": True}})
    df = table(spark, "note string", ["a", None])
    assert contract.split(df).clean.count() == 2
    assert evaluate(spark, contract.failed_rules(), "note string", [None]) == [[]]
    assert contract.failure_counts(df).count() == 0


def test_conform_casts_only_declared_columns(spark):
    dtypes = {"a": "Int64", "b": "Float64", "c": "Date", "d": "Boolean", "e": "String"}
    contract = Contract.from_config(
        {name: {"dtype": dtype} for name, dtype in dtypes.items()}
    )
    df = table(
        spark,
        "a string, b int, c string, d string, e int, f int",
        [
            ("7", 1, "2025-01-02", "true", 5, 6),
            ("x", None, "soon", "maybe", None, None),
        ],
    )
    conformed_df = contract.conform(df)
    assert (
        conformed_df.drop("f").schema.simpleString() == contract.schema.simpleString()
    )
    assert collect_rows(conformed_df) == [
        (7, 1.0, date(2025, 1, 2), True, "5", 6),
        (None,) * 6,
    ]


def test_rejects_invalid_contracts_and_missing_columns(spark):
    with pytest.raises(ValueError, match="Unsupported type 'Decimal'"):
        Contract.from_config({"bmi": {"dtype": "Decimal"}})
    with pytest.raises(ValueError, match="both min and max"):
        Contract.from_config(
            {"bmi": {"dtype": "Float64", "checks": {"range": {"min": 1}}}}
        )
    with pytest.raises(ValueError, match="lacks the columns"):
        Contract.from_config({"bmi": BMI}).split(table(spark, "other double", []))


def test_unknown_check_is_ignored_with_warning(spark, caplog):
    contract = Contract.from_config(
        {"bmi": {"dtype": "Float64", "checks": {"rnage": {}}}}
    )
    assert [rule.check for rule in contract.rules()] == ["not_null"]
    assert "rnage" in caplog.text
