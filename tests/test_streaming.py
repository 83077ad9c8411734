"""Test that streaming results match batch results across micro-batches, late data and restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr
from cohortsmith.config import make_config
from cohortsmith.plans.cohort import latest_procedure_per_patient
from cohortsmith.sources.batch_log import BatchLog
from cohortsmith.sources.keyed_table import KeyedTable
from cohortsmith.storage import Folder
from cohortsmith.streaming.deliveries import stream_duration_alerts
from cohortsmith.streaming.procedures import (
    find_new_matches,
    stream_latest_procedure,
    stream_readmission_match,
)
from cohortsmith.streaming.running_summary import RunningSummary
from tests.registries import (
    add_file,
    make_edge_case_tables,
    procedure,
    readmission,
    write_registry,
)
from tests.support import (
    assert_same_rows,
    measured,
    get_physical_plan,
    collect_rows,
    table,
)

ONE_FILE_PER_BATCH = make_config(streaming={"max_bytes_per_batch": 1})
# Maps each job to its streaming sources and the last table it writes in a micro-batch.
STREAMS = {
    "stream_latest_procedure": (["procedures"], "latest"),
    "stream_cohort_summary": (["procedures"], "summary"),
    "stream_readmission_match": (["procedures", "readmissions"], "matches"),
    "stream_validate_quarantine": (["feed"], "quarantine"),
    "stream_duration_alerts": (["feed"], "alerts"),
    "stream_merge_ledger": (["feed"], "ledger"),
    "stream_daily_volume": (["feed"], "daily_volume"),
}


def test_readmission_match_is_independent_of_arrival_order(spark, tmp_path):
    def make_procedure_row(procedure_id, surgery_date):
        return procedure_id, None, None, surgery_date, None, None

    add_file(tmp_path, "procedures", [make_procedure_row("early", "2020-01-01")])
    add_file(tmp_path, "readmissions", [("late", "2025-04-01", None)])
    assert (
        stream_readmission_match(spark, tmp_path, out_dir=tmp_path / "out").count() == 0
    )
    add_file(tmp_path, "procedures", [make_procedure_row("late", "2025-01-01")])
    add_file(
        tmp_path,
        "readmissions",
        [("early", "2020-03-31", None), ("early", "2020-04-01", None)],
    )
    matches_df = stream_readmission_match(spark, tmp_path, out_dir=tmp_path / "out")
    assert_same_rows(
        matches_df.select("procedure_id", "days_after"), [("early", 90), ("late", 90)]
    )


def test_find_new_matches_prunes_partitions_by_side_and_period(spark, tmp_path):
    add_file(
        tmp_path,
        "procedures",
        [procedure(n, day=f"{2000 + n}-01-01") for n in range(26)],
    )
    add_file(tmp_path, "readmissions", [readmission(n) for n in range(100, 200)])
    stream_readmission_match(spark, tmp_path, out_dir=tmp_path / "out")
    add_file(tmp_path, "readmissions", [readmission(25)])
    stream_readmission_match(spark, tmp_path, out_dir=tmp_path / "out")

    matches_df = find_new_matches(
        BatchLog(Folder(spark, tmp_path / "out" / "seen")), version=2, days=90
    )
    with measured(spark) as metrics:
        assert collect_rows(matches_df.select("procedure_id")) == [("PRC_100025",)]
    assert re.search(
        r"PartitionFilters: .*side#\d+ = operation.*period#\d+L IN",
        get_physical_plan(matches_df),
    )
    assert metrics.rows_read <= 4


def test_running_summary_updates_incrementally(spark, as_if_large, tmp_path):
    out_dir = Folder(spark, tmp_path)
    num_rows = 200_000
    summary = RunningSummary(
        rows=KeyedTable(out_dir / "rows", "id", sort_snapshots=True),
        counts=KeyedTable(out_dir / "counts", "kind"),
        figures=KeyedTable(out_dir / "figures", "kind"),
        observe=lambda df: df.select("kind"),
        summarize=lambda counts_df: counts_df,
    )
    initial_df = spark.range(num_rows).withColumn(
        "kind", expr("if(id = 0, 'rare', 'usual')")
    )
    summary.update(1, initial_df, keys=initial_df)
    updates_df = table(spark, "id bigint, kind string", [(0, None), (num_rows, None)])
    with measured(spark) as metrics:
        for _ in range(2):
            summary.update(
                2, updates_df, keys=table(spark, "id bigint", [0, 1, num_rows])
            )
    assert_same_rows(summary.figures.read(), [("usual", num_rows - 2), (None, 2)])
    assert metrics.rows_shuffled < 100 and metrics.rows_read < num_rows / 4


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "raw_procedures.parquet").mkdir()
    assert (
        stream_latest_procedure(spark, tmp_path, out_dir=tmp_path / "out").count() == 0
    )
    add_file(
        tmp_path,
        "procedures",
        [("PRC_000001", "PAT_0001", "HOSP_01", "2025-01-01", 10, 90.0)],
    )
    for _ in range(2):
        assert (
            stream_latest_procedure(spark, tmp_path, out_dir=tmp_path / "out").count()
            == 1
        )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    config = make_config(streaming={"interval": "1 second"})
    out_dir = tmp_path / "out"
    (tmp_path / "raw_procedures.parquet").mkdir()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(stream_latest_procedure, spark, tmp_path, config, out_dir)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            add_file(
                tmp_path, "procedures", make_edge_case_tables(size=40)["procedures"]
            )
            query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
    assert_same_rows(future.result(), latest_procedure_per_patient(spark, tmp_path))


def test_stream_raises_when_tables_exist_without_checkpoint(
    spark, awkward_registry, tmp_path
):
    stream_latest_procedure(spark, awkward_registry, out_dir=tmp_path)
    (tmp_path / "progress").rename(tmp_path / "mislaid")
    with pytest.raises(RuntimeError, match="lost their progress"):
        stream_latest_procedure(spark, awkward_registry, out_dir=tmp_path)


def test_alert_thresholds_stay_fixed_when_history_grows(spark, tmp_path):
    tables = make_edge_case_tables(size=200)
    data_dir = write_registry(tmp_path / "data", **{**tables, "feed": []})
    expected = collect_rows(
        stream_duration_alerts(spark, write_registry(tmp_path / "whole", **tables))
    )
    stream_duration_alerts(spark, data_dir, out_dir=tmp_path / "out")
    add_file(data_dir, "procedures", [(None, None, None, None, None, 5000.0)] * 500)
    add_file(data_dir, "feed", tables["feed"])
    assert expected
    assert_same_rows(
        stream_duration_alerts(spark, data_dir, out_dir=tmp_path / "out"), expected
    )
