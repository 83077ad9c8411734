"""Tests for delimited file ingestion and export round trips."""

from datetime import date
from itertools import product

import pytest

from cohortsmith.config import DEFAULT_CONFIG
from cohortsmith.plans.files import cohort_export, extract_file_audit, extract_file_load
from cohortsmith.session import session_settings
from cohortsmith.sources.exports import write_csv
from cohortsmith.sources.extracts import ExtractLayout, validate_lines, read_lines
from cohortsmith.sources.keyed_table import KeyedTable
from cohortsmith.storage import Folder
from tests.registries import EDGE_CASE_NUMBERS, EDGE_CASE_TEXTS
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, table

# Synthetic test lines; the last two are intentionally malformed.
VALID_LINE = "PRC_000001|PAT_0001|HOSP_01|2024-05-06|10|123.5"
WRONG_TYPE_LINE = "PRC_000002|PAT_0002|HOSP_01|2024-05-06|knee|95 min"
TRUNCATED_LINE = "PRC_000003|PAT_0003"
SPECIAL_CHARACTERS = ' ,"\\\r\n\t#\0\ufeff é'


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "big.txt": [f"line {n}" * (n % 3) for n in range(3000)],
        "a b+c%d.txt": ["x", "", "x"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_lines(spark, str(tmp_path))
    expected = [
        (name, *numbered)
        for name in files
        for numbered in enumerate(files[name], start=1)
    ]
    assert_same_rows(lines.drop("line_id"), expected)
    assert lines.select("line_id").distinct().count() == len(expected)


def test_nested_files_are_identified_by_relative_path(spark, tmp_path):
    input_dir = tmp_path / "in box"
    names = ["jan.txt", "site=A/jan.txt", "site=B/jan.txt", "a/b c/d.txt"]
    for name in names:
        write_lines(input_dir / name, name, VALID_LINE)
    expected = [
        (name, *numbered) for name in names for numbered in [(1, name), (2, VALID_LINE)]
    ]
    assert_same_rows(read_lines(spark, f"{input_dir}/").drop("line_id"), expected)
    assert_same_rows(
        read_lines(spark, input_dir / "jan.txt").drop("line_id"), expected[:2]
    )


def test_reloading_file_replaces_its_previous_lines(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    write_lines(
        input_dir / "a.txt",
        DEFAULT_CONFIG.extracts.header,
        VALID_LINE,
        WRONG_TYPE_LINE,
        "",
        VALID_LINE,
    )
    write_lines(input_dir / "b.txt", TRUNCATED_LINE)

    def load_files(files_dir):
        result_df = extract_file_load(
            spark, "unused", out_dir=out_dir, files_dir=str(files_dir)
        )
        return sorted(row.status for row in result_df.collect())

    def read_rejected():
        return (
            KeyedTable(Folder(spark, out_dir / "rejected"), "file_name")
            .read()
            .drop("line_id")
        )

    assert (
        load_files(input_dir)
        == load_files(input_dir)
        == ["bad_field_count", "bad_type", "loaded", "loaded"]
    )
    truncated_row = ("b.txt", 1, TRUNCATED_LINE, "bad_field_count")
    assert_same_rows(
        read_rejected(), [("a.txt", 3, WRONG_TYPE_LINE, "bad_type"), truncated_row]
    )
    assert_same_rows(
        extract_file_audit(spark, "unused", files_dir=str(input_dir)),
        [("a.txt", 5, 2, 2, 0, 1, 0, 1, 1, 3), ("b.txt", 1, 0, 0, 1, 0, 0, 0, 0, 1)],
    )

    write_lines(tmp_path / "corrections" / "a.txt", VALID_LINE)
    assert load_files(tmp_path / "corrections") == ["bad_field_count", "loaded"]
    assert_same_rows(read_rejected(), [truncated_row])


def test_custom_layout_with_boolean_field(spark):
    layout = ExtractLayout(".", {"ok": "Boolean", "n": "Int64"}, {"n": "number"})
    lines_df = table(
        spark, "line_text string", ["ok.n", "TRUE.+7", ".", "yes.1", "false.1.2"]
    )
    validated_df = validate_lines(lines_df, layout)
    statuses = [status for (status,) in collect_rows(validated_df.select("status"))]
    assert statuses == ["skipped", "loaded", "loaded", "bad_type", "bad_field_count"]
    loaded_df = validated_df.where("status = 'loaded'").select("ok", "number")
    assert collect_rows(loaded_df) == [(True, 7), (None, None)]


def test_rejects_unsupported_field_types():
    with pytest.raises(ValueError, match="Unsupported type 'Timestamp'"):
        ExtractLayout("|", {"at": "Timestamp"}, {})


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_strings = [
        "".join(chars)
        for length in range(5)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    records = [(text, text, text) for text in [*special_strings, *EDGE_CASE_TEXTS]]
    df = table(spark, "first string, middle string, last string", records)
    assert_same_rows(write_csv(df, Folder(spark, tmp_path / "rows")), records)


@pytest.mark.parametrize("count", [0, None])
def test_csv_round_trip_preserves_extreme_non_string_values(spark, tmp_path, count):
    numbers = [*EDGE_CASE_NUMBERS, 5e-324, 1.7976931348623157e308, 0.1 + 0.2]
    dates = [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    records = list(product(numbers, dates, [None, True]))[:count]
    df = table(spark, "number double, day date, flag boolean", records)
    actual = collect_rows(write_csv(df, Folder(spark, tmp_path / "rows")))
    assert sorted(map(repr, actual)) == sorted(map(repr, records))


def test_export_overwrites_previous_output(
    spark, awkward_registry, sample_registry, tmp_path
):
    cohort_export(spark, sample_registry, out_dir=tmp_path)
    exported_df = cohort_export(spark, awkward_registry, out_dir=tmp_path)
    assert_matches_sql(exported_df, "cohort_export", awkward_registry)
    partition_dirs = sorted(
        path.name for path in (tmp_path / "parquet").iterdir() if path.is_dir()
    )
    assert partition_dirs == ["joint_type=HIP", "joint_type=KNEE"]
    for file in (tmp_path / "csv").glob("*.csv"):
        assert file.read_bytes().startswith(b"patient_id,procedure_id,")
