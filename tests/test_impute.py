"""Tests for median imputation."""

import pytest

from cohortsmith.operators.impute import impute_from_clean, build_median_lookup
from tests.support import assert_same_rows, table

SCHEMA = "joint string, bmi double"


@pytest.fixture
def clean(spark):
    hip_bmis = [28.0, 30.0, 32.0]
    knee_bmis = [38.0, 40.0, 42.0]
    return table(
        spark,
        SCHEMA,
        [("HIP", bmi) for bmi in hip_bmis] + [("KNEE", bmi) for bmi in knee_bmis],
    )


def test_imputes_sentinels_and_nulls_with_stratum_median(spark, clean, at_both_sizes):
    quarantine_df = table(spark, SCHEMA, [("HIP", 999.0), ("KNEE", None)])
    imputed_df = impute_from_clean(quarantine_df, clean, ["bmi"], "joint")
    assert imputed_df.columns == quarantine_df.columns
    assert_same_rows(imputed_df, [("HIP", 30.0), ("KNEE", 40.0)])


@pytest.mark.parametrize(
    "fallback, value, origin",
    [("quarantine", 95.0, "global"), ("clean", 35.0, "global"), (None, None, "none")],
)
def test_uses_fallback_for_unknown_strata_and_preserves_observed_values(
    spark, clean, fallback, value, origin
):
    quarantine_df = table(
        spark, SCHEMA, [("ELBOW", 999.0), (None, None), ("HIP", 90.0), ("HIP", 100.0)]
    )
    imputed_df = impute_from_clean(
        quarantine_df, clean, ["bmi"], "joint", fallback=fallback, with_origin=True
    )
    unchanged_rows = [("HIP", 90.0, "kept"), ("HIP", 100.0, "kept")]
    assert_same_rows(
        imputed_df, [("ELBOW", value, origin), (None, value, origin), *unchanged_rows]
    )


def test_returns_null_when_no_median_is_available(spark, clean):
    quarantine_df = table(spark, SCHEMA, [("ELBOW", 999.0)])
    assert_same_rows(
        impute_from_clean(quarantine_df, clean, ["bmi"], "joint"), [("ELBOW", None)]
    )


def test_medians_exclude_sentinel_per_target_column(spark):
    schema = "joint string, a double, b double"
    values = [(20.0, -1.0), (21.0, 4.0), (70.0, 5.0), (-1.0, None)]
    clean_df = table(
        spark, schema, [("HIP", *pair) for pair in values] + [("KNEE", 1.0, -1.0)]
    )
    quarantine_df = table(spark, schema, [("HIP", None, -1.0), ("HIP", 999.0, 7.0)])
    imputed_df = impute_from_clean(
        quarantine_df, clean_df, ["a", "b"], "joint", sentinel=-1.0
    )
    assert_same_rows(imputed_df, [("HIP", 21.0, 4.5), ("HIP", 999.0, 7.0)])
    assert_same_rows(
        build_median_lookup(clean_df, ["a", "b"], "joint", sentinel=-1.0),
        [
            ("HIP", "a", 3, 21.0, 20.5),
            ("HIP", "b", 2, 4.5, 4.5),
            ("KNEE", "a", 1, 1.0, 20.5),
            ("KNEE", "b", 0, None, 4.5),
        ],
    )
