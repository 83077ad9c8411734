"""Tests that large key sets are neither inlined in the query plan nor broadcast in joins."""

import pytest
from pyspark.sql.functions import col, lit

from cohortsmith.operators.joins import narrow_to
from cohortsmith.operators.key_filter import build_key_filter
from cohortsmith.operators.skew import is_broadcastable
from cohortsmith.session import session_settings
from cohortsmith.sources.keyed_table import KeyedTable
from cohortsmith.storage import Folder
from tests.support import assert_same_rows, get_physical_plan, table

ROWS, CHANGED = 40_000, 10_000


@pytest.fixture
def updated(spark, tmp_path):
    """Yield a table whose changed keys fit the broadcast threshold on disk but not in memory."""
    keyed_table = KeyedTable(Folder(spark, tmp_path), "id")
    for version, row_count in enumerate([ROWS, CHANGED, 10]):
        keyed_table.update(
            version, spark.range(0, row_count, 1, 1).withColumn("v", lit(version))
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert is_broadcastable(keyed_table.keys_changed_after(0))
        yield keyed_table


def test_large_key_filter_is_not_inlined_in_query_plan(spark):
    null_key_df = table(spark, "id bigint", [None])
    key_filter = build_key_filter(spark.range(300_000).union(null_key_df), "id")
    df = spark.range(600_000).union(null_key_df)
    assert "Subquery" not in get_physical_plan(df.where(key_filter))
    assert df.where(key_filter).where("id < 300000 OR id IS NULL").count() == 300_001
    assert 297_000 < df.where(~key_filter).count() <= 300_000


def test_read_does_not_broadcast_large_changed_key_set(updated):
    expected = [(key, (key < CHANGED) + (key < 10)) for key in range(ROWS)]
    for df in (updated.read(), updated.read(keys=col("id") >= 0)):
        assert_same_rows(df, expected)
        assert "Broadcast" not in get_physical_plan(df)


def test_prefilter_does_not_broadcast_large_key_set(updated):
    filtered_df = narrow_to(updated.read(0), updated.keys_changed_after(0), "id")
    assert "Broadcast" not in get_physical_plan(filtered_df)
    assert filtered_df.where(col("id") < CHANGED).count() == CHANGED
    assert filtered_df.count() < 1.1 * CHANGED


def test_lookup_does_not_broadcast_large_key_set(updated):
    for version in (0, 1):
        matched_df = updated.look_up(updated.keys_changed_after(0), version)
        assert_same_rows(matched_df, [(key, version) for key in range(CHANGED)])
        assert "Broadcast" not in get_physical_plan(matched_df)
