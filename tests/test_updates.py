"""Test that stored tables stay in sync with the feed despite reordering, duplicates and restarts."""

import pytest
from pyspark.sql.functions import month

from cohortsmith.config import make_config
from cohortsmith.plans.updates import (
    StoredCohort,
    cohort_incremental_refresh,
    cohort_refresh_changes,
    procedure_upsert,
)
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import Folder
from tests.parallel import side_by_side
from tests.registries import baseline, delivery, procedure, write_registry
from tests.support import (
    measured,
    collect_rows,
)

SWAPPED_LABELS_CONFIG = make_config(
    value_mappings={
        "joint_type_raw": {"target": "joint_type", "labels": {10: "KNEE", 20: "HIP"}}
    }
)


def read_deliveries_for_months(registry, *months):
    return registry.raw("feed").where(month("received_at").isin(*months))


@pytest.mark.parametrize("job", [procedure_upsert, cohort_incremental_refresh])
@side_by_side
def test_updated_labels_apply_to_deliveries_no_longer_in_feed(spark, tmp_path, job):
    sources = {
        "procedures": [procedure(1), procedure(2)],
        "patients": [baseline(1), baseline(2)],
    }
    initial_data_dir = write_registry(
        tmp_path / "a", **sources, feed=[delivery(1, procedure(2, joint=20))]
    )
    job(spark, initial_data_dir, out_dir=tmp_path / "out")
    rerun_df = job(
        spark,
        write_registry(tmp_path / "b", **sources),
        SWAPPED_LABELS_CONFIG,
        tmp_path / "out",
    )
    labels = dict(collect_rows(rerun_df.select("patient_id", "joint_type")))
    assert labels == {"PAT_0001": "KNEE", "PAT_0002": "HIP"}


def test_build_and_first_refresh_avoid_redundant_scans(spark, as_if_large, tmp_path):
    num_rows = 20_000
    data_dir = write_registry(
        tmp_path / "data",
        procedures=[procedure(n) for n in range(num_rows)],
        feed=[delivery(1, procedure(2, joint=20))],
    )
    registry = Registry(spark, data_dir)
    cohort = StoredCohort(registry, Folder(spark, tmp_path / "out"))
    with measured(spark) as build_metrics:
        cohort.build()
    with measured(spark) as refresh_metrics:
        cohort.refresh(registry.raw("feed"))
    # The build scans the source, the stored history and the cohort once each.
    # The refresh scans the stored history twice and the cohort once.
    assert build_metrics.rows_read < 3.5 * num_rows
    assert refresh_metrics.rows_read < 3.5 * num_rows
