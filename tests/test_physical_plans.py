"""Tests for scans and shuffles in the physical plans generated for large tables."""

import re

import pytest

from cohortsmith.config import DEFAULT_CONFIG
from cohortsmith.plans.merges import merge_ledger_by_join_type
from cohortsmith.plans.outcomes import top_readmission_diagnoses
from cohortsmith.plans.stages import Cohort
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_cohort_scans_each_source_once_without_python_udfs(spark, awkward_registry):
    plan = get_physical_plan(Cohort.read(spark, awkward_registry, DEFAULT_CONFIG).clean)
    assert count_plan_nodes(plan, "Scan parquet") == 3
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )


def test_deduplication_and_first_merge_share_a_shuffle(spark, awkward_registry):
    plan = get_physical_plan(Cohort.read(spark, awkward_registry, DEFAULT_CONFIG).rows)
    source_shuffles, second_merge_shuffles = 3, 1
    assert count_plan_nodes(plan, "Exchange") == source_shuffles + second_merge_shuffles


def test_scan_prunes_columns_and_pushes_down_key_filters(spark, awkward_registry):
    plan = get_physical_plan(
        Cohort.read(spark, awkward_registry, DEFAULT_CONFIG).clean.select("bmi")
    )
    assert "ReadSchema: struct<case_ref_id:string,re_dt:string>" in plan
    assert "PushedFilters: [IsNotNull(raw_pt_id)]" in plan


def test_merge_ledger_reads_only_keys_without_joining(spark, awkward_registry):
    plan = get_physical_plan(merge_ledger_by_join_type(spark, awkward_registry))
    read_schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    assert sorted(read_schemas) == ["pt_ref_id:string", "raw_pt_id:string"]
    assert "Join" not in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_registry):
    plan = get_physical_plan(top_readmission_diagnoses(spark, awkward_registry))
    assert "row_number(), 11, Partial" in plan
