"""Tests that patient roster partition sizes stay bounded as the registry grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortsmith.operators import skew
from cohortsmith.plans.patients import patient_roster
from tests.registries import baseline, procedure, write_registry
from tests.support import assert_matches_sql, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("patients", [1000, 4000])
def test_partition_size_stays_bounded_as_patient_count_grows(
    spark, tmp_path, monkeypatch, patients
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    data_dir = write_registry(
        tmp_path,
        procedures=[procedure(i) for i in range(patients)],
        patients=[baseline(i) for i in range(10, patients + 10)],
    )
    roster_df = patient_roster(spark, data_dir)
    assert_matches_sql(roster_df, "patient_roster", data_dir)
    sizes = [
        row["count"]
        for row in roster_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) <= 200


def test_skewed_patient_procedure_count_shuffles_by_procedure_id(spark, tmp_path):
    hot_key_rows = [procedure(i % 2000, patient="PAT_0000") for i in range(4000)]
    other_rows = [
        procedure(1),
        procedure(1),
        procedure(2, id=None),
        procedure(3, patient=None),
    ]
    data_dir = write_registry(
        tmp_path,
        procedures=hot_key_rows + other_rows,
        patients=[baseline(0), baseline(1), baseline(9)],
    )
    roster_df = patient_roster(spark, data_dir)
    assert_matches_sql(roster_df, "patient_roster", data_dir)
    shuffles = [
        line
        for line in get_physical_plan(roster_df).splitlines()
        if "hashpartitioning" in line
    ]
    assert any("procedure_id" in line for line in shuffles)
