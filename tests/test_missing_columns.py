"""Tests that a job fails when any source file is missing a required column."""

import pytest
from pyspark.errors import StreamingQueryException

from cohortsmith.plans.build import cohort_build
from cohortsmith.plans.cohort import standardize_procedures
from cohortsmith.sources.missing_columns import MARKERS, require_columns_in_files
from cohortsmith.sources.registry import Registry
from cohortsmith.streaming.procedures import stream_latest_procedure
from tests.registries import add_file, procedure, write_registry
from tests.support import measured

MISSING_COLUMN_ERROR = (
    r"zzz\.parquet of raw_procedures lacks the columns \['?surg_dt'?\]"
)


def add_file_with_missing_column(data_dir):
    add_file(data_dir, "procedures", [procedure(1)], "zzz", surg_dt="surgery_date")


@pytest.mark.parametrize(
    "job", [standardize_procedures, cohort_build, stream_latest_procedure]
)
def test_missing_column_in_last_file_raises_with_file_name(spark, tmp_path, job):
    write_registry(tmp_path, procedures=[procedure(1), procedure(2, day=None)])
    add_file_with_missing_column(tmp_path)
    with pytest.raises(ValueError, match=MISSING_COLUMN_ERROR):
        job(spark, tmp_path)


def test_missing_column_in_single_file_source_raises(spark, tmp_path):
    add_file_with_missing_column(tmp_path)
    with pytest.raises(ValueError, match=MISSING_COLUMN_ERROR):
        standardize_procedures(spark, tmp_path)


def test_missing_column_in_new_file_fails_running_stream(spark, tmp_path):
    add_file(tmp_path, "procedures", [procedure(1)])
    stream_df = Registry(spark, tmp_path).read_stream("procedures")
    filtered_df = stream_df.where("procedure_date < '3000'").select("patient_id")
    query = filtered_df.writeStream.start(
        format="noop", checkpointLocation=str(tmp_path / "progress")
    )
    try:
        query.processAllAvailable()
        add_file_with_missing_column(tmp_path)
        with pytest.raises(StreamingQueryException, match=MISSING_COLUMN_ERROR):
            query.processAllAvailable()
    finally:
        query.stop()


def test_detects_missing_column_for_each_marker_type(spark, tmp_path):
    spark.range(0, 2, numPartitions=2).write.parquet(str(tmp_path / "ids"))
    schema = ", ".join(["id bigint", *[f"a_{dtype} {dtype}" for dtype in MARKERS]])
    with pytest.raises(ValueError, match=", ".join(f"a_{dtype}" for dtype in MARKERS)):
        require_columns_in_files(spark, str(tmp_path / "ids"), schema, "ids")


def test_column_check_reads_no_rows_from_valid_files(spark, awkward_registry):
    with measured(spark) as metrics:
        Registry(spark, awkward_registry).raw("procedures")
    assert metrics.plans and metrics.rows_read == 0
