"""Tests for joining a small table to a large materialized one without shuffling unmatched rows."""

import datetime

import pytest
from pyspark.sql.functions import col, when

from cohortsmith.operators.merge import Merge, MergeStep, chain_merges
from cohortsmith.plans.consolidation import ConsolidatedBuild
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import Folder, materialize
from tests.registries import baseline, procedure, readmission, write_registry
from tests.support import assert_matches_sql, assert_same_rows, measured, table

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 20_000


@pytest.mark.parametrize("partners", [10, 1500])
def test_materialized_merge_shuffles_only_candidate_matches(spark, partners):
    key = when(col("id") % 100 > 0, col("id") % (ROWS - 5))
    left = materialize(spark.range(ROWS).select(key.alias("k"), "id"))
    right_keys = [*range(partners), 1, None, -1]
    right = table(
        spark, "k bigint, v bigint", [(k, v) for v, k in enumerate(right_keys)]
    )
    with measured(spark) as metrics:
        [merge] = chain_merges(
            left, [MergeStep("step", "right", "k")], lambda _: right, True
        )
    assert_same_rows(merge.rows, left.join(right, "k", "left"))
    assert_same_rows(merge.entry(), Merge(left, right, "k").entry())
    assert metrics.rows_shuffled < ROWS / 4


@pytest.mark.parametrize("rows", [0, 2000])
def test_build_collects_merge_counts_during_write(spark, tmp_path, rows):
    edge_cases = [
        procedure(1),
        procedure(2, id=None),
        procedure(3, patient=None),
        (None,) * 6,
    ]
    data_dir = write_registry(
        tmp_path / "data",
        procedures=[*map(procedure, range(rows)), *edge_cases[:rows]],
        patients=[*map(baseline, range(5, rows)), baseline(7), (None,) * 4],
        readmissions=[readmission(1), readmission(1), (None,) * 3],
    )
    build = ConsolidatedBuild(
        Registry(spark, data_dir), Folder(spark, tmp_path / "out"), True
    )
    build.run(stop_after="latest")
    with measured(spark) as metrics:
        build.run(stop_after="ledger")
    assert_matches_sql(
        build.read("merged").drop("origin"), "harmonize_sources", data_dir
    )
    col_counts_without_origin = {
        name: col(name) - 1 for name in ("left_cols", "output_cols")
    }
    ledger_df = build.read("ledger").withColumns(col_counts_without_origin)
    assert_matches_sql(ledger_df, "cohort_merge_ledger", data_dir)
    # Allow two scans of the latest procedures, three each of the baselines and first merge output.
    assert metrics.rows_read < 8 * rows + 100
