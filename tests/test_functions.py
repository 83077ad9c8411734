"""Tests for column expressions."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import avg, col, corr, var_pop

from cohortsmith.functions.clinical import age_at, body_mass_index, has_follow_up_within
from cohortsmith.functions.draws import normal_draw, uniform_draw
from cohortsmith.functions.numeric import (
    bin_lower_bound,
    clamp,
    finite_or_null,
    round_half_even,
)
from cohortsmith.functions.parsing import parse_date
from cohortsmith.functions.text import (
    fill_template,
    map_code_to_label,
    matches,
    format_one_decimal,
    normalize_key,
)
from tests.registries import EDGE_CASE_DATES
from tests.support import evaluate, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_parse_date_accepts_only_complete_valid_iso_dates(spark):
    dates = evaluate(spark, parse_date(col("x")), "x string", EDGE_CASE_DATES)
    assert [parsed.isoformat() for parsed in dates if parsed] == [
        "2024-02-29",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "1969-12-31",
    ]


def test_parse_date_with_custom_format(spark):
    date_strings = ["03/14/2024", "02/30/2024", "2024-03-14", None]
    dates = evaluate(
        spark, parse_date(col("x"), "MM/dd/yyyy"), "x string", date_strings
    )
    assert dates == [date(2024, 3, 14), None, None, None]


def test_rounds_half_to_even(spark):
    rounded = evaluate(
        spark, round_half_even(col("x")), "x double", [0.25, 30.25, 26.75, -0.25]
    )
    assert rounded == [0.2, 30.2, 26.8, -0.2]


def test_rounding_uses_scaled_double(spark):
    midpoints = [tenths / 10 + 0.05 for tenths in range(120, 800)]
    rounded = evaluate(spark, round_half_even(col("x")), "x double", midpoints)
    assert rounded == [round(value * 10) / 10 for value in midpoints]


def test_non_finite_values_become_null(spark):
    values = [math.nan, math.inf, -math.inf, None, 999.0, -1e308]
    results = evaluate(spark, finite_or_null(col("x")), "x double", values)
    assert results == [None, None, None, None, 999.0, -1e308]


def test_bin_lower_bound_is_inclusive_and_rounds_down(spark):
    values = [0.0, 9.9, 10.0, 15.0, 25.0, -0.1, -10.0, 1e300, None]
    lower_bounds = evaluate(spark, bin_lower_bound(col("x"), 10), "x double", values)
    assert lower_bounds == [0, 0, 10, 10, 20, -10, -10, pytest.approx(1e300), None]


def test_clamp_preserves_null(spark):
    values = [1.0, 30.0, 99.0, None]
    assert evaluate(spark, clamp(col("x"), 12, 80), "x double", values) == [
        12,
        30,
        80,
        None,
    ]


def test_age(spark):
    rows = [
        (date(2025, 1, 1), date(1960, 7, 1)),
        (date(2020, 1, 1), date(2021, 1, 1)),
        (None, None),
    ]
    ages = evaluate(spark, age_at(col("a"), col("b")), "a date, b date", rows)
    assert ages == [64.5, -1, None]


def test_bmi_is_null_rather_than_infinite(spark):
    rows = [(195.0, 67.0), (195.0, 0.0), (1e308, 1.0), (195.0, 1e-200), (None, 67.0)]
    bmi = evaluate(
        spark, body_mass_index(col("w"), col("h")), "w double, h double", rows
    )
    assert bmi == [30.5, None, None, None, None]


def test_follow_up_window_bounds_are_inclusive(spark):
    start = date(2025, 1, 1)
    rows = [(start, start + timedelta(days)) for days in (-1, 0, 90, 91)] + [
        (start, None)
    ]
    flags = evaluate(
        spark, has_follow_up_within(col("a"), col("b"), 90), "a date, b date", rows
    )
    assert flags == [0, 1, 1, 0, 0]


@pytest.mark.parametrize(
    "pattern, accepted, refused",
    [
        (
            r"^PAT_\d{4}$",
            ["PAT_1234", "PAT_١٢٣٤"],
            ["PAT_12345", "PAT_1234\n", "pat_1234", ""],
        ),
        (r"\d\d", ["ward 12 east"], ["ward 1"]),
        (r"^a$|^b$", ["a", "b"], ["a\n", "b\r\n"]),
        (r"^\$[$]\\$", ["$$\\"], ["$$\\\n"]),
        (r"(?m)^a$", ["a\nb"], ["ab"]),
    ],
)
def test_regex_matching(spark, pattern, accepted, refused):
    results = evaluate(
        spark, matches(col("x"), pattern), "x string", accepted + refused
    )
    assert results == [True] * len(accepted) + [False] * len(refused)


def test_unmapped_code_returns_null(spark):
    label = map_code_to_label(col("x"), {0: "no", 1: "yes"})
    assert evaluate(spark, label, "x bigint", [0, 1, 2, None]) == [
        "no",
        "yes",
        None,
        None,
    ]
    assert evaluate(spark, map_code_to_label(col("x"), {}), "x bigint", [0]) == [None]


def test_normalize_key_changes_only_ascii_characters(spark):
    keys = [" \tpat-0001\r\n", "PAT 0001", "pät_1", "\u00a0PAT_1"]
    normalized = evaluate(spark, normalize_key(col("x")), "x string", keys)
    assert normalized == ["PAT_0001", "PAT 0001", "PäT_1", "\u00a0PAT_1"]


def test_formatted_numbers_round_half_to_even(spark):
    format_expr = fill_template("{} ({}%)", col("n"), format_one_decimal(col("share")))
    rows = [(1, 6.25), (12_000_000, 1e7), (1, None)]
    formatted = evaluate(spark, format_expr, "n bigint, share double", rows)
    assert formatted == ["1 (6.2%)", "12000000 (10000000.0%)", None]


def test_random_draws_match_distribution_regardless_of_partitioning(spark):
    def draw_samples(num_partitions):
        df = spark.range(0, 20_000, numPartitions=num_partitions)
        return df.select(
            uniform_draw(col("id")).alias("u"), normal_draw(col("id")).alias("z")
        )

    assert collect_rows(draw_samples(1)) == collect_rows(draw_samples(7))
    moments_df = draw_samples(4).agg(
        avg("u"), var_pop("u"), avg("z"), var_pop("z"), corr("u", "z")
    )
    assert tuple(moments_df.first()) == pytest.approx((0.5, 1 / 12, 0, 1, 0), abs=0.03)
