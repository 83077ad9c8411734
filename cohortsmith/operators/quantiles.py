"""Exact quantiles without collecting a group's values into a single task.

Rows are aggregated to one count per group and distinct value, which stays small for measurements
regardless of the row count. A running total over those counts gives the sorted positions of each
value, so a quantile becomes a regular aggregate: pass ``nearest_quantile``,
``interpolated_quantile`` or ``median`` to ``Distribution.summarize``. The same counts support
``mean`` and ``sample_stddev``. Unlike these statistics, counts can be merged across groups and
retracted without rounding error.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from cohortsmith.operators.columns import unpivot_measures, union_all
from cohortsmith.operators.joins import attach
from cohortsmith.operators.skew import is_broadcastable
from cohortsmith.storage import materialize

VALUE = "_value"
ROWS = "_rows"
ROWS_THROUGH = "_rows_through"
GROUP_ROWS = "_rows_in_group"


class Distribution:
    """The frequency distribution of a column within each group.

    ``counts`` has the grouping columns, ``VALUE`` and ``ROWS``. Null keys form their own group.
    Null values get a count of zero, so groups that contain only nulls are preserved.
    """

    def __init__(self, counts: DataFrame, by: Sequence[str]):
        self.counts = counts
        self.by = list(by)

    @classmethod
    def of(cls, df: DataFrame, column: str, by: Sequence[str] = ()) -> "Distribution":
        """Compute the value counts in one pass and materialize them."""
        values = df.withColumn(VALUE, col(column).cast("double"))
        return cls(
            materialize(values.groupBy(*by, VALUE).agg(F.count(column).alias(ROWS))), by
        )

    @classmethod
    def of_measures(
        cls, df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
    ) -> "Distribution":
        """Apply ``of`` to several columns at once, adding ``measure`` as a grouping column."""
        return cls.of(
            unpivot_measures(df, measures, keep=by), "value", [*by, "measure"]
        )

    @classmethod
    def from_parts(cls, counts: DataFrame, by: Sequence[str]) -> "Distribution":
        """Merge partial counts that may have several rows per group and value."""
        return cls(counts.groupBy(*by, VALUE).agg(F.sum(ROWS).alias(ROWS)), by)

    def where(self, condition: Column) -> "Distribution":
        """Filter the distribution by a condition on its groups or values."""
        return Distribution(self.counts.where(condition), self.by)

    def regroup(self, by: Sequence[str]) -> "Distribution":
        """Roll up to fewer grouping columns without rescanning the source rows."""
        return self if list(by) == self.by else Distribution.from_parts(self.counts, by)

    @cached_property
    def ranked(self) -> DataFrame:
        """The counts with the running total ``ROWS_THROUGH`` and the group total ``GROUP_ROWS``."""
        weighted = self.counts.withColumn("_sum", col(VALUE) * col(ROWS))
        return with_running_totals(weighted, self.by, [ROWS, "_sum"])

    def summarize(self, **figures: Column) -> DataFrame:
        """Return one row per group with the non-null count ``n`` and the named aggregates."""
        return self.ranked.groupBy(*self.by).agg(
            coalesce(F.sum(ROWS), lit(0)).alias("n"),
            *[agg_expr.alias(name) for name, agg_expr in figures.items()],
        )


def with_running_totals(
    counts: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_through`` (running total by ``VALUE``) and ``<column>_in_group`` (total).

    Both are computed per group. A group may have too many distinct values for one task to sort, so
    the counts are range-partitioned unless they are small. Running totals are computed within each
    partition, then offset by the total of the preceding partitions.
    """
    if is_broadcastable(counts):
        return _with_window_totals(counts, by, VALUE, columns)
    partitioned = counts.repartitionByRange(*by, VALUE)
    with_partition_id = materialize(
        partitioned.withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*by, "_slice"]
    subtotals = with_partition_id.groupBy(*partition_keys).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets = _with_window_totals(subtotals, by, "_slice", columns).select(
        *partition_keys,
        struct(*[(col(f"{c}_through") - col(c)).alias(c) for c in columns]).alias(
            "_before"
        ),
        *[f"{name}_in_group" for name in columns],
    )
    local_totals = _with_window_totals(
        with_partition_id, partition_keys, VALUE, columns
    )
    local_totals = local_totals.drop(*[f"{name}_in_group" for name in columns])
    joined = attach(local_totals, offsets, partition_keys, match_nulls=True)
    running_totals = {
        f"{c}_through": col("_before")[c] + col(f"{c}_through") for c in columns
    }
    return joined.withColumns(running_totals).drop("_slice", "_before")


def to_counts(df: DataFrame, each: int = 1) -> DataFrame:
    """Convert rows to counts for ``merge_counts``. Pass ``each=-1`` to retract them."""
    return df.withColumn(ROWS, lit(each).cast("bigint"))


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Sum ``ROWS`` grouped by all other columns, dropping groups that sum to zero."""
    combined = union_all(counts)
    sums = combined.groupBy(*combined.drop(ROWS).columns).agg(F.sum(ROWS).alias(ROWS))
    return sums.where(col(ROWS) != 0)


def value_at(position: Column) -> Column:
    """Return the value at a zero-based position in a group's sorted values."""
    return F.min(when(col(ROWS_THROUGH) > position, col(VALUE)))


def nearest_position(count: Column, p: float) -> Column:
    """Compute ``floor((count - 1) * p + 0.5)`` in integer arithmetic to avoid rounding errors."""
    fraction = _to_fraction(p)
    return _integer_divide(
        (count - 1) * (2 * fraction.numerator) + fraction.denominator,
        2 * fraction.denominator,
    )


def nearest_quantile(p: float) -> Column:
    """Return the value nearest to position ``(n - 1) * p``. The quartiles of 1 to 4 are 2 and 3."""
    return value_at(nearest_position(col(GROUP_ROWS), p))


def interpolated_quantile(p: float) -> Column:
    """Interpolate linearly between the two values around position ``(n - 1) * p``."""
    fraction = _to_fraction(p)
    scaled_position = (col(GROUP_ROWS) - 1) * fraction.numerator
    lower = value_at(_integer_divide(scaled_position, fraction.denominator))
    upper = value_at(
        _integer_divide(
            scaled_position + (fraction.denominator - 1), fraction.denominator
        )
    )
    return lower + (upper - lower) * (
        F.max(scaled_position % fraction.denominator) / fraction.denominator
    )


def median() -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    count = col(GROUP_ROWS)
    return (
        value_at(_integer_divide(count - 1, 2)) / 2
        + value_at(_integer_divide(count, 2)) / 2
    )


def mean() -> Column:
    """Return the mean, or null if there are no values."""
    return try_divide(F.sum("_sum"), F.sum(ROWS))


def sample_stddev() -> Column:
    """Return the sample standard deviation, or null if there are fewer than two values."""
    deviation = col(VALUE) - try_divide("_sum_in_group", GROUP_ROWS)
    return sqrt(try_divide(F.sum(deviation * deviation * col(ROWS)), F.sum(ROWS) - 1))


def count_rows_where(condition: Column) -> Column:
    """Count the source rows that meet a condition by summing their value counts."""
    return coalesce(F.sum(when(condition, col(ROWS))), lit(0))


def _with_window_totals(
    counts: DataFrame, by: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(order_by)
    frames = {
        "through": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "in_group": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return counts.withColumns(
        {
            f"{c}_{suffix}": F.sum(c).over(frame)
            for c in columns
            for suffix, frame in frames.items()
        }
    )


def _to_fraction(p: float) -> Fraction:
    if not 0 <= p <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {p}")
    return Fraction(p).limit_denominator(100_000)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
