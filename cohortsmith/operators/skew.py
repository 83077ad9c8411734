"""Data skew utilities: size estimation, hot key detection, repartitioning and salting."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
SMALL_TASK_BYTES = 512 * 1024
ROWS_PER_TASK = 500_000
# In-memory size of a row containing a single short ID.
KEY_BYTES = 32
# Salt buckets are hash-partitioned, so many are needed to balance even a few partitions.
MIN_SALT_BUCKETS = 256
SALT_BUCKETS_PER_PARTITION = 4
NO_SALT = -1


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark would broadcast these rows; if so, any subset fits in one task."""
    if rows.isStreaming:
        return False
    return estimate_size_bytes(rows) <= _broadcast_limit(rows.sparkSession)


def can_broadcast_keys(rows: DataFrame, key: str) -> bool:
    """Return whether the key column of a materialized table is safe to broadcast.

    Spark estimates a column's size as a fraction of the compressed file size, which can make
    millions of keys look small. The row count is therefore checked as well.
    """
    keys = rows.select(key)
    return is_broadcastable(keys) and keys.count() * KEY_BYTES <= _broadcast_limit(
        rows.sparkSession
    )


def repartition_if_small(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a small table by the keys of an upcoming sort and aggregation.

    A small table is read by one or two tasks, which would otherwise do the entire sort. A large one
    is returned unchanged so that partial aggregation reduces its hot keys before any shuffle.
    """
    if not is_broadcastable(rows):
        return rows
    num_partitions = math.ceil(estimate_size_bytes(rows) / SMALL_TASK_BYTES)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(min(num_partitions, parallelism), 2), *keys)


def split_for_grouping(rows: DataFrame, key: str) -> list[DataFrame]:
    """Split a materialized table into DataFrames with disjoint keys, to be grouped separately.

    A task keeps all its groups in memory, so a large table's non-hot keys are repartitioned based
    on its row count. Hot keys are left for partial aggregation to reduce before any shuffle.
    """
    if is_broadcastable(rows):
        return [repartition_if_small(rows, [key])]
    hot_keys = find_hot_keys(rows, xxhash64(key))
    is_hot = xxhash64(key).isin(list(hot_keys))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(rows.count() / ROWS_PER_TASK), parallelism)
    non_hot_df = rows.where(~is_hot).repartition(num_partitions, key)
    return [non_hot_df, rows.where(is_hot)] if hot_keys else [non_hot_df]


def find_hot_keys(rows: DataFrame, key: Column) -> dict:
    """Find the non-null key values that would each fill at least half a shuffle partition.

    Maps each hot key to a salt bucket count proportional to its frequency, rounded up to a power of
    two. Keys are detected from a sample, and the threshold limits the result to two keys per
    partition. False positives and false negatives only affect performance.
    """
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    sample = (
        rows.select(key.alias("key"))
        .where(isnotnull("key"))
        .sample(SAMPLE_FRACTION, seed=0)
    )
    counts = sample.groupBy("key").count()
    frequency = col("count") / counts.agg(F.sum("count")).scalar()
    hot_keys = counts.where(
        (col("count") >= MIN_SAMPLED_ROWS) & (frequency >= 1 / max_hot_keys)
    )
    bucket_counts = hot_keys.select(
        "key", ceil(frequency * max_salt_buckets(rows.sparkSession))
    ).collect()
    return {
        value: 1 << (num_buckets - 1).bit_length()
        for value, num_buckets in bucket_counts
    }


def salt_buckets_for_key(key: Column, hot: Mapping[object, int]) -> Column:
    """Return the salt bucket count for a row's key, or null if the key is not in ``hot``."""
    cases = [
        when(
            key.isin([_literal(value) for value in hot if hot[value] == num_buckets]),
            num_buckets,
        )
        for num_buckets in sorted(set(hot.values()))
    ]
    return coalesce(*cases, lit(None).cast("int"))


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket count for a key shared by every row."""
    return max(
        SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark), MIN_SALT_BUCKETS
    )


def add_salt(
    rows: DataFrame, num_buckets: Column, name: str, by_content: bool
) -> DataFrame:
    """Add a salt in ``[0, num_buckets)``, or ``NO_SALT`` where ``num_buckets`` is null.

    The salt is a hash of the input partition ID, which spreads even identical rows. Unlike a random
    salt, it stays the same when a retried task reads its rows in a different order. ``by_content``
    also hashes the row's values, which spreads rows more evenly but prevents column pruning.
    """
    hash_cols = [
        column for column, dtype in rows.dtypes if by_content and "map<" not in dtype
    ]
    salt = pmod(F.hash(spark_partition_id(), *hash_cols), num_buckets)
    return rows.withColumn(name, coalesce(salt, lit(NO_SALT)))


def replicate_for_salt(rows: DataFrame, num_buckets: Column, name: str) -> DataFrame:
    """Replicate hot key rows once per salt bucket, for joining with the output of ``add_salt``."""
    salts = coalesce(sequence(lit(0), num_buckets - 1), array(lit(NO_SALT)))
    return rows.withColumn(name, explode(salts))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a materialized table."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _literal(value: object) -> Column:
    if isinstance(value, Row):
        return struct(
            *[lit(field).alias(name) for name, field in value.asDict().items()]
        )
    return lit(value)
