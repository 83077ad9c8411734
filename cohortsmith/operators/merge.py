"""Audited joins: merge two sources on a join key and reconcile input and output row counts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cohortsmith.functions.numeric import percent
from cohortsmith.operators.columns import (
    rename_columns,
    require_columns,
    require_distinct_names,
    explode_variants,
    union_all,
)
from cohortsmith.operators.joins import (
    balanced_join,
    key_hash_column_name,
    is_key_complete,
    left_join_with_prefilter,
    with_key_hash,
    with_partner,
    without_partner,
)
from cohortsmith.storage import materialize, release

JOIN_TYPES = ("left", "inner", "right", "full", "semi", "anti")
COLLISION_SUFFIX = "_right"
_COMPOSITE_KEY = "_merge_key"
_MATCHED = "_matched"

Key = str | Sequence[str]


@dataclass(frozen=True)
class MergeStep:
    """Configuration for one merge: its source, join key and join type."""

    name: str
    source: str
    key: Key
    how: str = "left"
    priority: int = 0

    def __post_init__(self):
        _require_join_type(self.how)

    @property
    def keys(self) -> list[str]:
        """The join key columns."""
        return _key_columns(self.key)


class Merge:
    """A join of two DataFrames on one or more key columns, with audit metrics.

    Keys containing a null never match, and duplicate keys fan out. Right columns whose names
    collide with left columns get the suffix ``_right``. The join key appears once, among the
    columns of the preserved side; a full join keeps both keys.

    Hot keys are salted. Disable ``salt`` if the left side is too expensive to sample, and set
    ``spread_nulls_by`` to still partition its null keys by other columns. With ``left_is_stored``,
    a left join scans the left side twice to avoid shuffling unmatched rows. ``left_rows`` is the
    left row count, if already known.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        key: Key,
        how: str = "left",
        name: str = "merge",
        salt: bool = True,
        spread_nulls_by: Sequence[str] = (),
        left_is_stored: bool = False,
        left_rows: int | None = None,
    ):
        _require_join_type(how)
        self.keys = _key_columns(key)
        self.how = how
        self.name = name
        self._salt = salt
        require_columns(left, self.keys, f"The left side of {name}")
        require_columns(right, self.keys, f"The right side of {name}")
        if left[self.keys].dtypes != right[self.keys].dtypes:
            raise ValueError(
                f"The two sides of {name} give the key {self.keys} different types"
            )
        self._key = self.keys[0] if len(self.keys) == 1 else _COMPOSITE_KEY
        self._left_columns = [
            column
            for column in left.columns
            if column != key_hash_column_name(self.keys)
        ]
        self._right_columns = right.columns
        self._left = with_key_hash(self._with_key(left), [self._key], spread_nulls_by)
        self._right = self._with_key(right)
        self._left_is_stored = left_is_stored
        self._left_rows = left_rows
        self._stored: DataFrame | None = None
        self._totals: dict[str, int] = {}

    @property
    def rows(self) -> DataFrame:
        """The joined DataFrame."""
        return (self._stored or self._marked_rows).drop(_MATCHED)

    @property
    def stored_rows(self) -> int | None:
        """The output row count for a materialized left join, otherwise None."""
        return sum(self._totals.values()) if self._totals else None

    def store(self, writer: Callable[[DataFrame], DataFrame] | None = None) -> "Merge":
        """Execute the join once and materialize it in the shared folder until ``release``.

        If given, ``writer`` saves the result permanently instead and returns the saved DataFrame.
        Left joins collect matched and unmatched row counts during the write.
        """
        writer = writer or materialize
        if self.how != "left":
            self._stored = writer(self.rows)
            return self
        observation = Observation()
        observed_df = self._marked_rows.observe(
            observation,
            F.count(_MATCHED).alias("pairs"),
            count_if(isnull(_MATCHED)).alias("left_only"),
        )
        self._stored = writer(observed_df.drop(_MATCHED))
        self._totals = observation.get
        return self

    def release(self) -> None:
        """Release the materialized result. It must not be read afterwards."""
        if self._stored:
            release(self._stored)

    def entry(self) -> DataFrame:
        """Return the audit record. For a materialized left join, the output is not rescanned."""
        if not self._totals:
            return self.entries([self.how])
        counts = self._totals | dict(zip(("left_rows", "right_rows"), self._row_counts))
        single_row_df = self._left.sparkSession.range(0, 1, numPartitions=1)
        totals_df = single_row_df.select(
            *[_long_literal(count).alias(name) for name, count in counts.items()]
        )
        return explode_variants(totals_df, [self._entry(self.how)])

    def entries(self, join_types: Sequence[str]) -> DataFrame:
        """Compute an audit record for each join type from key counts, without running any joins."""
        key_counts_df = count_rows_per_key(self._left, self._right, self._key)
        left_rows = col("left_rows")
        right_rows = col("right_rows")
        is_matched = col("key_value").isNotNull() & (left_rows > 0) & (right_rows > 0)
        totals_df = key_counts_df.agg(
            _total(left_rows).alias("left_rows"),
            _total(right_rows).alias("right_rows"),
            _total(when(is_matched, left_rows * right_rows)).alias("pairs"),
            _total(when(~is_matched, left_rows)).alias("left_only"),
            _total(when(~is_matched, right_rows)).alias("right_only"),
        )
        return explode_variants(totals_df, [self._entry(how) for how in join_types])

    def fan_out(self) -> DataFrame:
        """Return the join keys that duplicate left rows and the number of rows each adds."""
        key_counts_df = count_rows_per_key(self._left, self._right, self._key).where(
            isnotnull("key_value")
        )
        left_rows = col("left_rows")
        right_rows = col("right_rows")
        fan_out_df = key_counts_df.where((left_rows >= 1) & (right_rows >= 2))
        return fan_out_df.withColumn("added_rows", left_rows * (right_rows - 1))

    @cached_property
    def _marked_rows(self) -> DataFrame:
        """The joined DataFrame, with an indicator column for rows that have a right-side record."""
        if self.how in ("semi", "anti"):
            filter_fn = with_partner if self.how == "semi" else without_partner
            return filter_fn(self._left, self._right, self._key, salt=self._salt)[
                self._left_columns
            ]
        left_names, right_names = self._output_names(self.how)
        output_columns = [*left_names.values(), *right_names.values()]
        require_distinct_names(output_columns)
        for side, names in (("left", left_names), ("right", right_names)):
            names |= {
                key: f"_{side}_{key}"
                for key in (*self.keys, self._key)
                if key not in names
            }
        left_names[key_hash_column_name([self._key])] = key_hash_column_name(
            [left_names[self._key]]
        )
        left = rename_columns(self._left, left_names)
        join_fn = partial(
            balanced_join,
            right=rename_columns(self._right, right_names).withColumn(
                _MATCHED, lit(True)
            ),
            left_key=left_names[self._key],
            right_key=right_names[self._key],
            how=self.how,
            salt=self._salt,
        )
        if self._left_is_stored and self.how == "left" and len(self.keys) == 1:
            joined_df = left_join_with_prefilter(
                left, self._right, self._key, join_fn, self._row_counts
            )
        else:
            joined_df = join_fn(left)
        return joined_df.select(*output_columns, _MATCHED)

    @cached_property
    def _row_counts(self) -> tuple[int, int]:
        left_rows = self._left.count() if self._left_rows is None else self._left_rows
        return left_rows, self._right.count()

    def _with_key(self, df: DataFrame) -> DataFrame:
        """Add a struct column for a composite key, set to null if any key column is null."""
        if len(self.keys) == 1:
            return df
        return df.withColumn(
            self._key, when(is_key_complete(self.keys), struct(*self.keys))
        )

    def _entry(self, how: str) -> dict[str, object]:
        _require_join_type(how)
        pairs = col("pairs")
        left_only = col("left_only")
        right_only = col("right_only")
        matched = col("left_rows") - left_only
        output_rows = {
            "left": [pairs, left_only],
            "inner": [pairs],
            "right": [pairs, right_only],
            "full": [pairs, left_only, right_only],
            "semi": [matched],
            "anti": [left_only],
        }
        return {
            "join_type": how,
            "left_rows": col("left_rows"),
            "left_cols": _long_literal(len(self._left_columns)),
            "right_rows": col("right_rows"),
            "right_cols": _long_literal(len(self._right_columns)),
            "output_rows": sum(output_rows[how]),
            "output_cols": _long_literal(sum(map(len, self._output_names(how)))),
            "matched_both": matched,
            "left_only": left_only,
            "unmatched_pct": unmatched_percent(left_only, col("left_rows")),
        }

    def _output_names(self, how: str) -> tuple[dict[str, str], dict[str, str]]:
        """Return the input-to-output name mapping for each side's retained columns."""
        dropped_columns = self.keys if how == "right" else []
        left_names = {
            name: name for name in self._left_columns if name not in dropped_columns
        }
        if how in ("semi", "anti"):
            return left_names, {}
        keep_right_key = how in ("right", "full")
        right_columns = [
            name
            for name in self._right_columns
            if name not in self.keys or keep_right_key
        ]
        return left_names, {
            name: name + COLLISION_SUFFIX if name in left_names else name
            for name in right_columns
        }


def chain_merges(
    base_df: DataFrame,
    steps: Sequence[MergeStep],
    load_source: Callable[[MergeStep], DataFrame],
    store_each: bool = False,
    final_writer: Callable[[DataFrame], DataFrame] | None = None,
    unique_key: str | None = None,
) -> list[Merge]:
    """Build one merge per step, using each result as the left side of the next.

    By default, the steps form one lazy plan and adaptive query execution handles left-side skew.
    With ``store_each``, every result is materialized, and ``base_df`` should be too. Each join then
    runs once, however often it is read or audited, and its left side is cheap to salt.
    ``final_writer`` writes the last of these results directly to its destination, avoiding a copy.
    A ``unique_key`` of ``base_df`` cannot be skewed, so it is not sampled for hot keys.
    """
    merges: list[Merge] = []
    for step_number, step in enumerate(steps, start=1):
        left, previous_keys = (
            (merges[-1].rows, merges[-1].keys) if merges else (base_df, ())
        )
        is_unique_key = not merges and step.keys == [unique_key]
        merge = Merge(
            left,
            load_source(step),
            step.key,
            step.how,
            step.name,
            salt=store_each and not is_unique_key,
            spread_nulls_by=previous_keys,
            left_is_stored=store_each,
            left_rows=merges[-1].stored_rows if merges else None,
        )
        if store_each:
            merge.store(final_writer if step_number == len(steps) else None)
        merges.append(merge)
    return merges


def ledger(merges: Sequence[Merge]) -> DataFrame:
    """Return a numbered audit record per merge, with input, output and unmatched left counts."""
    return union_all(
        merge.entry().select(
            _long_literal(step).alias("step"), lit(merge.name).alias("step_name"), "*"
        )
        for step, merge in enumerate(merges, start=1)
    )


def fan_out(merges: Sequence[Merge]) -> DataFrame:
    """Return the join keys that cause fan-out in each merge, labeled by step number."""
    return union_all(
        merge.fan_out().select(_long_literal(step).alias("step"), "*")
        for step, merge in enumerate(merges, start=1)
    )


def count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` per ``key_value`` in either input, including null.

    Uses a single aggregation on the key, so hot keys are partially aggregated before the shuffle.
    """
    keys_df = union_all(
        df.select(col(key).alias("key_value"), lit(is_left).alias("is_left"))
        for df, is_left in ((left, True), (right, False))
    )
    return keys_df.groupBy("key_value").agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )


def unmatched_percent(left_only: Column, left_rows: Column) -> Column:
    """Return the percentage of unmatched left rows, or 0 if the left side is empty."""
    return coalesce(percent(left_only, left_rows), lit(0.0))


def _key_columns(key: Key) -> list[str]:
    if not key:
        raise ValueError("A merge needs at least one key column")
    return [key] if isinstance(key, str) else list(key)


def _require_join_type(how: str) -> None:
    if how not in JOIN_TYPES:
        raise ValueError(f"Unsupported join type {how!r}; choose one of {JOIN_TYPES}")


def _total(counts: Column) -> Column:
    return coalesce(F.sum(counts), lit(0))


def _long_literal(value: int) -> Column:
    return lit(value).cast("bigint")
