"""Tests for the command-line interface."""

import pytest

from cohortsmith.catalog import discover_jobs
from cohortsmith.cli import main
from tests.support import assert_matches_sql


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == discover_jobs().keys()


def test_run_prints_and_writes_result(spark, awkward_registry, tmp_path, capsys):
    main(["run", "cohort_summary", "--data", awkward_registry, "--out", str(tmp_path)])
    assert "KNEE" in capsys.readouterr().out
    summary_df = spark.read.parquet(str(tmp_path / "cohort_summary"))
    assert_matches_sql(summary_df, "cohort_summary", awkward_registry)


def test_run_passes_options_and_config_to_job(spark, awkward_registry, tmp_path):
    (tmp_path / "own.yml").write_text("iqr_factor: 1000000")
    arguments = [
        "--config",
        str(tmp_path / "own.yml"),
        "--option",
        "rows=300",
        "--show",
        "0",
    ]
    main(
        [
            "run",
            "feature_preview",
            "--data",
            awkward_registry,
            "--out",
            str(tmp_path),
            *arguments,
        ]
    )
    preview_df = spark.read.parquet(str(tmp_path / "feature_preview"))
    assert (
        preview_df.count(),
        preview_df.where("surgical_duration_min_outlier_iqr").count(),
    ) == (300, 0)


@pytest.mark.parametrize(
    "arguments", [["--option", "colour=red"], ["--config", "absent.yml"]]
)
def test_invalid_arguments_fail_fast(arguments, capsys):
    with pytest.raises(SystemExit):
        main(["run", "cohort_summary", "--data", "anywhere", *arguments])
    assert arguments[1].split("=")[0] in capsys.readouterr().err
