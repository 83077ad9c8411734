"""Helpers to read and annotate a corpus and to draw bounded samples for model training."""

import math
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    create_map,
    isnotnull,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortsmith.llm.arrays import chunks
from cohortsmith.operators.skew import estimate_size_bytes
from cohortsmith.session import session_settings
from cohortsmith.storage import materialize, release

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_TASK_BYTES = 256 * 1024
MAX_REPARTITION_TASK_BYTES = 4 * 1024 * 1024

# Spark's default Arrow batch size of 10,000 rows is far too large when each row is a document.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_STORE_SETTINGS = {
    **SMALL_BATCH_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a small stored table across cores if only one or two tasks would read it."""
    size_bytes = estimate_size_bytes(docs)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if not MIN_TASK_BYTES < size_bytes <= cores * MAX_REPARTITION_TASK_BYTES:
        return docs
    return docs.repartition(min(cores, math.ceil(size_bytes / MIN_TASK_BYTES)))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with small Arrow batches, zstd compression and eager shuffle cleanup."""
    with session_settings(df.sparkSession, _STORE_SETTINGS):
        materialized = materialize(df)
    _intermediates.get([]).append(materialized)
    return materialized


def stores_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result, then release its intermediate tables."""

    @wraps(compute)
    def compute_and_store(*args) -> DataFrame:
        intermediates = []
        token = _intermediates.set(intermediates)
        try:
            df = compute(*args)
        finally:
            _intermediates.reset(token)
        result = store(df)
        release(*intermediates)
        return result

    return compute_and_store


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def sum_range_lengths(ranges: Column | str) -> Column:
    """Sum the lengths of the ranges in an array column."""
    zero = lit(0).cast("bigint")
    return aggregate(ranges, zero, lambda acc, span: acc + span["end"] - span["start"])


def annotate(
    docs: DataFrame, compute: Callable[..., Sequence], schema: str, *extra_cols
) -> DataFrame:
    """Add the columns of ``schema`` without a shuffle, replacing any of the same name.

    ``compute`` receives a chunk of ``text`` and of each column in ``extra_cols`` as Arrow arrays,
    and returns one array per new column.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for rows in chunks(columns[0]):
            values = compute(*[column[rows] for column in columns])
            arrays = [
                pa.array(value, field.type) for value, field in zip(values, fields)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    annotate_udf = arrow_udf(annotate_batch, result_type).asNondeterministic()
    temp_col = make_temp_column_name()
    return _flatten_struct(
        docs.withColumn(temp_col, annotate_udf("text", *extra_cols)),
        temp_col,
        result_type.names,
    )


def look_up(docs: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join the value columns of ``lookup_df``, which must be unique on its ``key`` column.

    Unmatched documents get nulls. Adaptive query execution splits skewed keys, unless
    ``lookup_df`` comes directly from an aggregation on the join key.
    """
    value_cols = [name for name in lookup_df.columns if name != "key"]
    key_col = make_temp_column_name()
    struct_col = make_temp_column_name()
    packed = lookup_df.select(
        col("key").alias(key_col), struct(*value_cols).alias(struct_col)
    )
    # Project the join key first so that text needed only to compute it is not shuffled.
    joined = (
        docs.withColumn(key_col, join_key).join(packed, key_col, "left").drop(key_col)
    )
    return _flatten_struct(joined, struct_col, value_cols)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}")
    return rows


def sample_texts(
    docs: DataFrame,
    max_texts: int,
    max_bytes: int,
    group_by: Column | None = None,
    max_groups: int = 1,
) -> DataFrame:
    """Sample distinct, non-empty texts as ``text``, with ``group_by`` cast to string as ``group``.

    Each group takes untruncated texts in hash order until it reaches ``max_texts`` or
    ``max_bytes``, so the sample is independent of partitioning and of duplicate texts.
    """
    group = lit("") if group_by is None else group_by.cast("string")
    texts = docs.select(group.alias("group"), "text").where(col("text") != "")
    texts = texts.where(isnotnull("group"))
    hash_rank = shiftrightunsigned(xxhash64("text"), 11) / float(2**53)
    group_sizes = texts.groupBy("group").agg(approx_count_distinct(hash_rank))
    # Downsample first so each window partition holds little more than its final sample.
    fraction_entries = [
        lit(value)
        for name, size in collect_at_most(group_sizes, max_groups, "groups to sample")
        for value in (name, (1.25 * max_texts + 50) / size)
    ]
    if not fraction_entries:
        return texts
    candidates = texts.where(
        hash_rank < create_map(*fraction_entries)[col("group")]
    ).distinct()
    preceding = (
        Window.partitionBy("group")
        .orderBy(hash_rank)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bytes_before = coalesce(F.sum(octet_length("text")).over(preceding), lit(0))
    within_limits = (count("*").over(preceding) < max_texts) & (
        bytes_before < max_bytes
    )
    return candidates.withColumn("fits", within_limits).where("fits").drop("fits")


def _flatten_struct(
    df: DataFrame, struct_col: str, field_names: Sequence[str]
) -> DataFrame:
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
