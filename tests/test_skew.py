"""Tests that joins stay correct and partitions balanced when one key has a third of all rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from cohortsmith.operators.joins import (
    attach,
    balanced_join,
    narrow_to,
    with_partner,
    anti_join_batch,
    without_partner,
)
from cohortsmith.operators.key_filter import build_key_filter
from cohortsmith.operators.merge import Merge, MergeStep, chain_merges
from cohortsmith.operators.skew import find_hot_keys, is_broadcastable
from cohortsmith.session import session_settings
from tests.parallel import side_by_side
from tests.support import assert_same_rows, measured, get_physical_plan, table

ROWS = 48_000
PARTITIONS = 16


@pytest.fixture(autouse=True)
def fixed_partitions(spark, as_if_large):
    settings = {
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def make_skewed_df(spark, key_col, hot_key, offset=0):
    """Build a DataFrame where a third of the rows are hot-key duplicates; other keys are unique."""
    is_hot = col("id") % 3 == 0
    key = when(is_hot, lit(hot_key).cast("string")).otherwise(
        (col("id") + offset).cast("string")
    )
    df = spark.range(0, ROWS, numPartitions=PARTITIONS)
    return df.select(
        key.alias(key_col), when(~is_hot, col("id")).alias(f"{key_col}_value")
    )


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def assert_same_large_rows(actual_df, expected_df):
    checksum_exprs = [count("*"), F.sum(F.hash(to_json(struct(*expected_df.columns))))]
    assert (
        actual_df.agg(*checksum_exprs).first()
        == expected_df.agg(*checksum_exprs).first()
    )


def test_find_hot_keys_assigns_salt_buckets_by_frequency(spark):
    key = when(col("k_value") % 21 == 1, "warm").otherwise(col("k"))
    assert find_hot_keys(make_skewed_df(spark, "k", "hot"), key) == {
        "hot": 128,
        "warm": 16,
    }
    assert find_hot_keys(make_skewed_df(spark, "k", None), col("k")) == {}
    assert find_hot_keys(make_skewed_df(spark, "k", "hot").limit(0), col("k")) == {}


def test_composite_hot_key_is_salted(spark):
    left, right = (
        make_skewed_df(spark, "k", hot).withColumn("part", lit(7))
        for hot in ("1001", None)
    )
    merged_df = Merge(
        left, right.withColumnRenamed("k_value", "other"), ["k", "part"]
    ).rows
    assert merged_df.where("other IS NOT NULL").count() == ROWS
    assert largest_task_share(merged_df) < 0.17


def test_null_keys_are_distributed_without_sampling(spark):
    df = make_skewed_df(spark, "k", None).withColumn(
        "id", monotonically_increasing_id()
    )
    sources = {"id": spark.range(ROWS), "k": df.select("k").dropna()}
    steps = [MergeStep(key, key, key) for key in sources]
    merged_df = chain_merges(df, steps, lambda step: sources[step.source])[-1].rows
    enriched_df = attach(
        df, sources["k"].withColumn("x", lit(1)), ["k"], spread_nulls_by=["id"]
    )
    for joined_df in (merged_df, enriched_df):
        assert joined_df.count() == ROWS
        assert largest_task_share(joined_df) < 0.1


@pytest.mark.parametrize("keys", [0, 10, 5000])
@pytest.mark.parametrize("nulls", [0, 1])
@side_by_side
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, keys, nulls):
    keys_df = table(spark, "id bigint", [*range(keys), *[None] * nulls])
    df = spark.range(ROWS).union(table(spark, "id bigint", [None]))
    key_filter = build_key_filter(keys_df, "id")
    matched_ids = {row.id for row in df.where(key_filter).collect()}
    assert matched_ids >= set(range(keys)) and (None in matched_ids) == bool(nulls)
    assert len(matched_ids) <= keys + nulls + 0.01 * ROWS * (keys > 10)
    assert df.where(~key_filter).count() == ROWS + 1 - len(matched_ids)


def test_anti_join_batch_avoids_shuffling_unmatched_rows(spark):
    df = make_skewed_df(spark, "k", None)
    batch_df = df.where("k_value < 3000")
    with measured(spark) as metrics:
        unmatched_count = len(anti_join_batch(df, batch_df, "k").toArrow())
    assert unmatched_count == ROWS - 2000
    assert metrics.rows_shuffled < ROWS / 6


def test_plain_join_produces_skewed_partition(spark):
    left = make_skewed_df(spark, "a", "1001")
    right = make_skewed_df(spark, "b", None)
    assert largest_task_share(left.join(right, col("a") == col("b"), "left")) > 1 / 3


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize(
    "left_hot, right_hot",
    [("1001", None), (None, "1001"), ("1001", "1003"), ("lone", "single")],
)
@side_by_side
def test_salted_joins_are_correct_and_balanced(spark, how, left_hot, right_hot):
    left = make_skewed_df(spark, "a", left_hot)
    right = make_skewed_df(spark, "b", right_hot, offset=300)
    joined_df = balanced_join(left, right, "a", "b", how)
    assert_same_large_rows(joined_df, left.join(right, col("a") == col("b"), how))
    assert largest_task_share(joined_df) < 0.17


def test_hot_key_on_both_sides_emits_each_pair_once(spark):
    def make_join_input(key_col):
        key = when(col("id") % 10 > 0, "hot").otherwise(concat(lit(key_col), "id"))
        return spark.range(0, 2500, numPartitions=4).select(key.alias(key_col))

    assert find_hot_keys(make_join_input("a"), col("a")).keys() == {"hot"}
    assert (
        balanced_join(
            make_join_input("a"), make_join_input("b"), "a", "b", "full"
        ).count()
        == 2250**2 + 2 * 250
    )


@pytest.mark.parametrize("hot", ["1001", "lone", None])
@side_by_side
def test_salted_lookups_are_correct_and_balanced(spark, hot):
    left = make_skewed_df(spark, "k", hot)
    right = make_skewed_df(spark, "k", None, offset=ROWS // 3).union(
        left.where("k = '1001'")
    )
    lookup_df = right.groupBy("k").count()
    for actual_df, how in [
        (attach(left, lookup_df, ["k"], salt=True), "left"),
        (with_partner(left, right, "k", salt=True), "left_semi"),
        (without_partner(left, right, "k", salt=True), "left_anti"),
    ]:
        assert_same_large_rows(actual_df, left.join(lookup_df, "k", how))
        assert largest_task_share(actual_df) < 0.25


@pytest.mark.parametrize("hot", ["1001", None])
def test_unsalted_joins_trigger_aqe_skew_join_optimization(spark, hot):
    df = make_skewed_df(spark, "k", hot).withColumn(
        "payload", md5(rand(0).cast("string"))
    )
    lookup_df = make_skewed_df(spark, "k", None).groupBy("k").count()
    aqe_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, aqe_settings):
        for joined_df in (
            attach(df, lookup_df, ["k"]),
            without_partner(df, lookup_df, "k"),
            balanced_join(df, lookup_df.toDF("b", "n"), "k", "b", "left", salt=False),
        ):
            joined_df.toArrow()
            assert "skew=true" in get_physical_plan(joined_df)


def test_small_batch_filters_large_table_without_shuffle(spark):
    large_df = spark.range(100_000)
    batch_df = spark.range(3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert is_broadcastable(batch_df) and not is_broadcastable(large_df)
        filtered_df = narrow_to(large_df, batch_df, "id")
        assert_same_rows(filtered_df, batch_df)
        assert "hashpartitioning" not in get_physical_plan(filtered_df)
        assert narrow_to(large_df, large_df, "id") is large_df


def test_small_left_side_prefilters_skewed_right_side_with_broadcast_semi_join(spark):
    batch_df = table(spark, "a string", ["hot", "1", "absent", None])
    large_df = make_skewed_df(spark, "b", "hot")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = balanced_join(batch_df, large_df, "a", "b", "left")
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined_df)
        assert_same_large_rows(
            joined_df, batch_df.join(large_df, col("a") == col("b"), "left")
        )
        assert largest_task_share(joined_df) < 0.3
