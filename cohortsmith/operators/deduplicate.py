"""Deduplicate DataFrames to one complete row per key.

Uses an aggregation rather than a window: partial aggregation emits only one row per key from each
task, so a hot key does not cause shuffle skew. This also works on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_date,
    unix_date,
)

from cohortsmith.functions.parsing import parse_date
from cohortsmith.operators.columns import require_columns
from cohortsmith.operators.joins import attach, key_hash_column_name, with_key_hash
from cohortsmith.operators.skew import repartition_if_small


def get_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    rank: Column,
    tie_breakers: Sequence[str] = (),
    count_column: str | None = None,
) -> DataFrame:
    """Return the row with the lowest ``rank`` for each key. Null ranks sort first.

    Ties are broken by ``tie_breakers`` and then the remaining columns (ascending, nulls last), so
    the result is independent of input order. Null keys are grouped like any other value. Key
    columns come first in the result; ``count_column`` optionally names a column for the group size.
    """
    require_columns(df, [*keys, *tie_breakers])
    group_columns = [key_hash_column_name(keys), *keys]
    value_columns = [name for name in df.columns if name not in group_columns]
    sort_fields = [rank.alias("_rank")]
    for name in dict.fromkeys([*tie_breakers, *value_columns]):
        if name not in keys:
            sort_fields += [isnull(name).alias(f"_no_{name}"), col(name)]
    count_names = [count_column] if count_column else []
    grouped = with_key_hash(repartition_if_small(df, keys), keys).groupBy(
        *group_columns
    )
    deduped_df = grouped.agg(
        F.min(struct(*sort_fields)).alias("_row"),
        *[count("*").alias(name) for name in count_names],
    )
    key_columns = [name for name in group_columns if name in df.columns]
    return deduped_df.select(
        *key_columns, *[f"_row.{name}" for name in value_columns], *count_names
    )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    tie_breakers: Sequence[str] = (),
    prefer_dated: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Return the latest row for each key, converting strings and timestamps to dates first.

    Rows with a null date take precedence, since they may be the latest. With ``prefer_dated``,
    one is selected only if the key has no dated row.
    """
    require_columns(df, [date_column])
    date = col(date_column)
    is_string = dict(df.dtypes)[date_column] == "string"
    parsed_date = parse_date(date, date_format) if is_string else to_date(date)
    rank = -unix_date(date).cast("bigint")
    if prefer_dated:
        rank = coalesce(rank, lit(2**63 - 1))
    return get_first_per_key(
        df.withColumn(date_column, parsed_date), keys, rank, tie_breakers
    )


def get_latest_version(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key, comparing columns in order."""
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = with_key_hash(df, keys).groupBy(key_hash_column_name(keys), *keys)
    latest_df = grouped.agg(F.max(struct(*order_by, *value_columns)).alias("_row"))
    return latest_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def removal_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row deduplication summary with input, kept and removed row counts."""
    counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    input_rows = coalesce(F.sum("_rows"), lit(0))
    kept_rows = count("*")
    return counts_df.agg(
        input_rows.alias("input_rows"),
        kept_rows.alias("kept_rows"),
        (input_rows - kept_rows).alias("removed_rows"),
    )


def removed_rows(
    df: DataFrame, deduped_df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Return the dropped duplicates, each with its key's retained row in the ``kept`` struct.

    ``row_id`` names a unique column that distinguishes a retained row from its exact duplicates.
    """
    value_columns = [name for name in deduped_df.columns if name not in keys]
    retained_df = deduped_df.select(*keys, struct(*value_columns).alias("kept"))
    joined_df = attach(df, retained_df, keys, match_nulls=True, salt=True)
    return joined_df.where(~col(row_id).eqNullSafe(col("kept")[row_id]))
