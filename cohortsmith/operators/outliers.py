"""Outlier detection with Tukey's fences: values more than ``k`` IQRs below Q1 or above Q3."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from cohortsmith.operators.columns import explode_variants
from cohortsmith.operators.joins import attach
from cohortsmith.operators.quantiles import (
    VALUE,
    Distribution,
    nearest_quantile,
    count_rows_where,
)
from cohortsmith.storage import materialize

DEFAULT_IQR_FACTOR = 1.5
BOUND_COLUMNS = ("lower_bound", "upper_bound")


class Fences(NamedTuple):
    """Outlier bounds for a whole table. Both are None if it has no non-null values."""

    lower_bound: float | None
    upper_bound: float | None

    @classmethod
    def of(cls, df: DataFrame, column: str, k: float = DEFAULT_IQR_FACTOR) -> "Fences":
        """Compute the bounds from the exact quartiles of a column."""
        return cls.from_table(compute_iqr_fences(df, column, k=k))

    @classmethod
    def from_table(cls, fences: DataFrame) -> "Fences":
        """Read the bounds from the single row returned by an ungrouped ``compute_iqr_fences``."""
        [bounds] = fences.select(*BOUND_COLUMNS).collect()
        return cls(*bounds)

    def columns(self) -> dict[str, Column]:
        """Return the bounds as literal columns."""
        return {
            name: lit(bound).cast("double") for name, bound in self._asdict().items()
        }

    def exclude(self, value: Column) -> Column:
        """Return whether the value is strictly outside the bounds, or null for a null value."""
        return is_outside(value, *self.columns().values())


def fence_columns(q1: Column, q3: Column, k: float) -> dict[str, Column]:
    """Build the ``lower_bound`` and ``upper_bound`` expressions from the quartiles."""
    margin = (q3 - q1) * float(k)
    return {"lower_bound": q1 - margin, "upper_bound": q3 + margin}


def is_outside(value: Column, lower: Column, upper: Column) -> Column:
    """Return whether the value is outside the inclusive range from ``lower`` to ``upper``."""
    return (value < lower) | (value > upper)


def outlier_flag_name(column: str) -> str:
    """Return the name of the outlier flag column for ``column``."""
    return f"{column}_outlier_iqr"


def compute_iqr_fences(
    df: DataFrame, column: str, by: Sequence[str] = (), k: float = DEFAULT_IQR_FACTOR
) -> DataFrame:
    """Compute ``n``, quartiles ``q1`` and ``q3``, ``lower_bound`` and ``upper_bound`` per group."""
    return compute_fences_from_distribution(Distribution.of(df, column, by), k)


def compute_fences_from_distribution(
    distribution: Distribution, k: float = DEFAULT_IQR_FACTOR
) -> DataFrame:
    """Compute the same result as ``compute_iqr_fences`` from precomputed value counts."""
    quartiles = distribution.summarize(
        q1=nearest_quantile(0.25), q3=nearest_quantile(0.75)
    )
    return quartiles.withColumns(fence_columns(col("q1"), col("q3"), k))


def with_fences(
    df: DataFrame, column: str, by: Sequence[str] = (), k: float = DEFAULT_IQR_FACTOR
) -> DataFrame:
    """Add the ``lower_bound`` and ``upper_bound`` of each row's group. Scans the input twice."""
    if not by:
        return df.withColumns(Fences.of(df, column, k).columns())
    fences = materialize(
        compute_iqr_fences(df, column, by, k).select(*by, *BOUND_COLUMNS)
    )
    return attach(df, fences, by, match_nulls=True, salt=True)


def flag_outliers(
    df: DataFrame, column: str, by: Sequence[str] = (), k: float = DEFAULT_IQR_FACTOR
) -> DataFrame:
    """Add a ``<column>_outlier_iqr`` flag based on each group's bounds. No rows are removed."""
    is_outlier = is_outside(col(column), *map(col, BOUND_COLUMNS))
    return (
        with_fences(df, column, by, k)
        .withColumn(outlier_flag_name(column), is_outlier)
        .drop(*BOUND_COLUMNS)
    )


def build_fence_report(
    df: DataFrame, measures: Sequence[str], factors: Mapping[str, float]
) -> DataFrame:
    """Report quartiles, bounds and outlier counts per measure and named IQR factor, in one pass."""
    distribution = Distribution.of_measures(df, measures)
    quartiles = distribution.summarize(
        q1=nearest_quantile(0.25), q3=nearest_quantile(0.75)
    )
    single_row_df = distribution.counts.agg(count("*"))
    all_measures = explode_variants(
        single_row_df, [{"measure": measure} for measure in measures]
    )
    counts = distribution.counts.unionByName(all_measures, allowMissingColumns=True)
    counts = attach(counts, quartiles, ["measure"]).fillna({"n": 0})
    fences = [
        {"fence": fence, **fence_columns(col("q1"), col("q3"), k)}
        for fence, k in factors.items()
    ]
    counts_with_fences = explode_variants(counts, fences, keep=counts.columns)
    return counts_with_fences.groupBy(
        "measure", "fence", "n", "q1", "q3", *BOUND_COLUMNS
    ).agg(
        count_rows_where(col(VALUE) < col("lower_bound")).alias("below_rows"),
        count_rows_where(col(VALUE) > col("upper_bound")).alias("above_rows"),
    )
