"""Skew-aware joins for data where one key accounts for a large fraction of the rows.

These joins use no broadcast hints, so Spark broadcasts only based on its own size checks. Shuffle
joins handle hot keys in one of two ways:

* Salting, after sampling the join key to detect hot keys. This works for every join type and for
  keys that fan out, but it evaluates the sampled side one more time.
* Adaptive query execution (AQE), which adds no overhead, but splits only the preserved side of an
  outer join, and only if both sides come directly from a shuffle.

Use ``salt`` for inputs that are cheap to rescan, such as a materialized table. Null keys never
match, so they need neither approach: ``spread_nulls_by`` partitions them by other columns.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, lit, when, xxhash64

from cohortsmith.operators.key_filter import build_key_filter
from cohortsmith.operators.skew import (
    NO_SALT,
    max_salt_buckets,
    replicate_for_salt,
    add_salt,
    estimate_size_bytes,
    can_broadcast_keys,
    find_hot_keys,
    is_broadcastable,
    salt_buckets_for_key,
)

# Above this batch-to-table row ratio, a key filter may prune too few rows to justify its cost.
MAX_BATCH_FRACTION = 2 / 3


def key_hash_column_name(keys: Sequence[str]) -> str:
    """Return the name of the column added by ``with_key_hash``."""
    return "_hash_of_" + "_and_".join(keys)


def with_key_hash(
    rows: DataFrame, keys: Sequence[str], spread_nulls_by: Sequence[str] = ()
) -> DataFrame:
    """Add a hash of the keys to use as the leading column for grouping, joining and sorting.

    Spark sorts fastest when keys differ in their first eight bytes, which IDs with a common prefix
    may not. Operators add the hash automatically. If it is carried over from an aggregation, the
    partitioning and sort order are preserved, so a join on the same keys avoids a shuffle.
    """
    hash_col_name = key_hash_column_name(keys)
    key_hash = _salt_null_keys(F.hash(*keys), keys, spread_nulls_by)
    return (
        rows
        if hash_col_name in rows.columns
        else rows.withColumn(hash_col_name, key_hash)
    )


def is_key_complete(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(operator.and_, map(isnotnull, keys))


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
    salt: bool = True,
) -> DataFrame:
    """Perform an inner, left, right or full equi-join of DataFrames with disjoint column names.

    If ``salt`` is false, hot keys on the left side are handled by AQE where it can split them.
    """
    left_side = _Side(
        with_key_hash(left, [left_key]), left_key, how in ("left", "full")
    )
    right_side = _Side(
        with_key_hash(right, [right_key]), right_key, how in ("right", "full")
    )
    large_sides = [
        side for side in (left_side, right_side) if not is_broadcastable(side.rows)
    ]
    can_broadcast = any(
        side not in large_sides and not side.is_kept_whole
        for side in (left_side, right_side)
    )
    if can_broadcast:
        sides_to_salt = []
    else:
        sides_to_salt = [
            side
            for side in large_sides
            if side is right_side or salt or right_side.is_kept_whole
        ]
    hot_keys = {side: find_hot_keys(side.rows, col(side.key)) for side in sides_to_salt}

    conditions = [
        col(key_hash_column_name([left_key])) == col(key_hash_column_name([right_key])),
        col(left_key) == col(right_key),
    ]
    post_join_filter = lit(True)
    for side in sides_to_salt:
        other_side = right_side if side is left_side else left_side
        if other_side not in large_sides and not side.is_kept_whole:
            side.narrow_to(other_side)
        if hot_keys[side] or side.is_kept_whole:
            salt_col = side.deal(hot_keys[side])
            replica_salt_col = other_side.copy(hot_keys[side])
            conditions.append(salt_col == replica_salt_col)
            # Hot keys exist on the salted side, so drop replicas that only appear to be unmatched.
            post_join_filter &= salt_col.isNotNull() | (replica_salt_col == NO_SALT)
    joined_df = left_side.rows.join(right_side.rows, conditions, how).where(
        post_join_filter
    )
    return joined_df.select(*left.columns, *right.columns)


@dataclass(eq=False)
class _Side:
    """Mutable state for one side of a join during prefiltering and salting."""

    rows: DataFrame
    key: str
    is_kept_whole: bool

    def narrow_to(self, other: "_Side") -> None:
        other_keys_df = other.rows.select(col(other.key).alias(self.key))
        self.rows = narrow_to(self.rows, other_keys_df, self.key)

    def deal(self, hot_keys: dict) -> Column:
        """Salt hot keys and nulls. Nulls never match, but still cause skew on a preserved side."""
        salt_col_name = f"_lane_of_{self.key}"
        key = col(self.key)
        spark = self.rows.sparkSession
        num_buckets = when(key.isNull(), max_salt_buckets(spark)).otherwise(
            salt_buckets_for_key(key, hot_keys)
        )
        self.rows = add_salt(
            self.rows, num_buckets, salt_col_name, by_content=bool(hot_keys)
        )
        return col(salt_col_name)

    def copy(self, hot_keys: dict) -> Column:
        salt_col_name = f"_copy_of_{self.key}"
        self.rows = replicate_for_salt(
            self.rows, salt_buckets_for_key(col(self.key), hot_keys), salt_col_name
        )
        return col(salt_col_name)


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
    salt: bool = False,
    spread_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Left join a lookup table with one row per key. Unmatched rows get null lookup columns."""
    return _join_lookup(rows, lookup, keys, "left", match_nulls, salt, spread_nulls_by)


def with_partner(
    rows: DataFrame,
    others: DataFrame,
    key: str,
    match_nulls: bool = False,
    salt: bool = False,
    shuffle: bool = False,
) -> DataFrame:
    """Return rows whose key exists in ``others`` (left semi join), preserving duplicates.

    Set ``shuffle`` to prevent the keys from being broadcast.
    """
    return _join_lookup(
        rows, _select_keys(others, key, shuffle), [key], "left_semi", match_nulls, salt
    )


def without_partner(
    rows: DataFrame,
    others: DataFrame,
    key: str,
    match_nulls: bool = False,
    salt: bool = False,
    shuffle: bool = False,
) -> DataFrame:
    """Left anti join ``rows`` with ``others``. Set ``shuffle`` to prevent broadcasting the keys."""
    return _join_lookup(
        rows, _select_keys(others, key, shuffle), [key], "left_anti", match_nulls, salt
    )


def anti_join_batch(
    table_df: DataFrame, batch_df: DataFrame, key: str, match_nulls: bool = False
) -> DataFrame:
    """Left anti join a materialized table with a materialized batch that has far fewer keys.

    Equivalent to ``without_partner``, but only candidate matches are joined and shuffled.
    """
    can_broadcast = can_broadcast_keys(batch_df, key)
    if can_broadcast or is_broadcastable(table_df):
        return without_partner(
            table_df, batch_df, key, match_nulls, shuffle=not can_broadcast
        )
    may_match = build_key_filter(
        batch_df if match_nulls else batch_df.dropna(subset=[key]), key
    )
    unmatched_df = without_partner(
        table_df.where(may_match), batch_df, key, match_nulls, shuffle=True
    )
    return table_df.where(~may_match).union(unmatched_df)


def narrow_to(table_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table by the keys of a smaller, materialized batch.

    Call this before joining the two to prune rows at scan time, ahead of the shuffle. Some
    non-matching rows may remain.
    """
    keys = batch_df.select(key)
    if is_broadcastable(table_df) or estimate_size_bytes(keys) >= estimate_size_bytes(
        table_df
    ):
        return table_df
    if can_broadcast_keys(batch_df, key):
        return with_partner(table_df, keys, key, match_nulls=True)
    return table_df.where(build_key_filter(keys, key))


def left_join_with_prefilter(
    table_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    left_join: Callable[[DataFrame], DataFrame],
    row_counts: tuple[int, int] | None = None,
) -> DataFrame:
    """Compute ``left_join(table_df)``, which joins a materialized table with a batch on ``key``.

    If the batch has far fewer rows but is too large to broadcast, only candidate matches are
    joined. The remaining rows are padded with nulls and skip the shuffle. Pass ``row_counts``
    (table, batch) if known, to avoid an extra scan of each input.
    """
    if is_broadcastable(table_df) or is_broadcastable(batch_df):
        return left_join(table_df)
    table_count, batch_count = row_counts or (table_df.count(), batch_df.count())
    if batch_count > MAX_BATCH_FRACTION * table_count:
        return left_join(table_df)
    may_match = build_key_filter(batch_df.where(isnotnull(key)), key)
    joined_df = left_join(table_df.where(may_match))
    return joined_df.unionByName(table_df.where(~may_match), allowMissingColumns=True)[
        joined_df.columns
    ]


def _join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
    salt: bool = False,
    spread_nulls_by: Sequence[str] = (),
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    # Joining on the hash also reshuffles an aggregated lookup, which AQE skew handling requires.
    key_hash = xxhash64(*keys)
    lookup_hash = xxhash64(*aliases.values())
    if not match_nulls:
        lookup = lookup.where(is_key_complete(keys))
        key_hash = _salt_null_keys(key_hash, keys, spread_nulls_by)
    lookup = lookup.withColumnsRenamed(aliases)
    conditions = [
        key_hash == lookup_hash,
        *[equal_null(*pair) for pair in aliases.items()],
    ]
    if (
        salt
        and not is_broadcastable(lookup)
        and not is_broadcastable(rows)
        and (hot_keys := find_hot_keys(rows, key_hash))
    ):
        rows = add_salt(
            rows, salt_buckets_for_key(key_hash, hot_keys), "_lane", by_content=True
        )
        lookup = replicate_for_salt(
            lookup, salt_buckets_for_key(lookup_hash, hot_keys), "_lane_copy"
        )
        conditions.append(col("_lane") == col("_lane_copy"))
    return rows.join(lookup, conditions, how).drop(
        *aliases.values(), "_lane", "_lane_copy"
    )


def _salt_null_keys(
    key_hash: Column, keys: Sequence[str], salt_columns: Sequence[str]
) -> Column:
    return (
        when(is_key_complete(keys), key_hash).otherwise(F.hash(*salt_columns))
        if salt_columns
        else key_hash
    )


def _select_keys(rows: DataFrame, key: str, shuffle: bool) -> DataFrame:
    keys = rows.select(key)
    if shuffle:
        return keys.distinct().hint("merge")
    return keys if is_broadcastable(keys) else keys.distinct()
