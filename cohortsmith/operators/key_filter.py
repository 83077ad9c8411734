"""Filter a large table by the keys of a smaller one at scan time, before any shuffle."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitmap_construct_agg,
    call_function,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Up to this many keys are inlined as an IN list, which lets Parquet skip row groups and pages.
MAX_LISTED_KEYS = 1000
# These give a false positive rate of about 0.5% while the Bloom filter is within capacity.
BITS_PER_KEY = 16
PROBES = 4
# Every task receives the filter, so cap its size. Exceeding capacity adds false positives.
MAX_FILTER_BYTES = 64 * 1024 * 1024
# Spark copies an inlined filter for each scan and stage, so larger filters are broadcast instead.
MAX_INLINE_BYTES = 512 * 1024
# Size of the bitmaps produced by Spark's bitmap_construct_agg.
_BLOCK_BITS = 32768
_WORD_BITS = 64


def build_key_filter(source_df: DataFrame, key: str) -> Column:
    """Build a predicate on ``key`` that matches every key in ``source_df``, including null.

    The predicate is never null, depends only on the key, and may return false positives.
    ``source_df`` is scanned twice, so it should be materialized.
    """
    keys = source_df.select(key)
    row_count, non_null_count = keys.agg(count("*"), count(key)).first()
    keys = keys.dropna()
    if non_null_count <= MAX_LISTED_KEYS:
        predicate = isnotnull(key) & col(key).isin(
            sorted({value for (value,) in keys.collect()})
        )
    else:
        predicate = isnotnull(key) & _build_bloom_filter(
            keys, xxhash64(key), non_null_count
        )
    return predicate | isnull(key) if non_null_count < row_count else predicate


def _build_bloom_filter(keys: DataFrame, key_hash: Column, num_keys: int) -> Column:
    """Build a Bloom filter predicate. A key's bits share one word, so each row needs one lookup."""
    num_blocks = math.ceil(
        min(num_keys * BITS_PER_KEY, 8 * MAX_FILTER_BYTES) / _BLOCK_BITS
    )
    words = np.zeros((num_blocks, _BLOCK_BITS // _WORD_BITS), np.int64)
    word_index = (shiftrightunsigned(key_hash, 32) % words.size).cast("int")
    bit_offsets = [
        shiftrightunsigned(key_hash, 6 * probe).bitwiseAND(63)
        for probe in range(PROBES)
    ]

    positions_df = keys.select(
        explode(
            array(*[word_index * _WORD_BITS + offset for offset in bit_offsets])
        ).alias("at")
    )
    bitmap_agg = bitmap_construct_agg(col("at") % _BLOCK_BITS)
    for block_index, bitmap in (
        positions_df.groupBy(floor(col("at") / _BLOCK_BITS)).agg(bitmap_agg).collect()
    ):
        words[block_index] = np.frombuffer(bitmap, "<i8")

    one = lit(1).cast("bigint")
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets],
    )
    return (
        _element_at(keys.sparkSession, words.ravel(), word_index).bitwiseAND(mask)
        == mask
    )


def _element_at(spark: SparkSession, words: np.ndarray, index: Column) -> Column:
    if words.nbytes <= MAX_INLINE_BYTES:
        # Use a scalar subquery to keep the filter contents out of the query plan string.
        return spark.createDataFrame(pa.table({"words": [words]})).scalar()[index]
    broadcast_words = spark.sparkContext.broadcast(words)

    @arrow_udf("bigint")
    def filter_word(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_words.value[indices.to_numpy()])

    return filter_word(index)
