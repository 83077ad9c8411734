"""The numbers behind box plots and scatter plots, so that no chart needs the whole table."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, least, when

from cohortsmith.functions.numeric import bin_lower_bound
from cohortsmith.operators.joins import attach
from cohortsmith.operators.outliers import DEFAULT_IQR_FACTOR, fence_columns
from cohortsmith.operators.quantiles import (
    VALUE,
    Distribution,
    interpolated_quantile,
    count_rows_where,
)
from cohortsmith.operators.summary import with_share

# Interpolated quartiles carry rounding error, which must not turn a value on a fence into a flier.
FLIER_TOLERANCE = 1e-9


class BoxPlot:
    """One box per group, drawn the usual way: interpolated quartiles and whiskers of 1.5 IQR.

    Passing the column's ``distribution``, if it is at hand, saves a pass over the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        by: Sequence[str],
        distribution: Distribution | None = None,
    ):
        self.rows = rows
        self.column = column
        self.by = list(by)
        self._distribution = distribution or Distribution.of(rows, column, by)

    def boxes(self) -> DataFrame:
        """Per group: ``n``, the quartiles, the ends of the whiskers and the number of fliers."""
        values = attach(
            self._distribution.counts, self._quartiles, self.by, match_nulls=True
        )
        is_flier = self._side(col(VALUE)).isNotNull()
        within_reach = when(~is_flier, col(VALUE))
        return values.groupBy(*self.by, "n", "q1", "median", "q3").agg(
            least(F.min(within_reach), "q1").alias("whisker_low"),
            greatest(F.max(within_reach), "q3").alias("whisker_high"),
            count_rows_where(is_flier).alias("flier_count"),
        )

    def fliers(self) -> DataFrame:
        """The rows beyond their box's whiskers, with ``side`` low or high. Reads the rows again."""
        rows = attach(self.rows, self._quartiles, self.by, match_nulls=True)
        sided = rows.select(
            *self.rows.columns, self._side(col(self.column)).alias("side")
        )
        return sided.where(isnotnull("side"))

    @cached_property
    def _quartiles(self) -> DataFrame:
        return self._distribution.summarize(
            q1=interpolated_quantile(0.25),
            median=interpolated_quantile(0.5),
            q3=interpolated_quantile(0.75),
        )

    @staticmethod
    def _side(value: Column) -> Column:
        lower, upper = fence_columns(col("q1"), col("q3"), DEFAULT_IQR_FACTOR).values()
        is_low = value < lower - FLIER_TOLERANCE
        is_high = value > upper + FLIER_TOLERANCE
        return when(is_low, "low").when(is_high, "high")


def scatter_points(rows: DataFrame, x: str, y: str, series: str) -> DataFrame:
    """Every row that has both coordinates, as a point of its series."""
    return rows.select(series, x, y).dropna(subset=[x, y])


def density_grid(
    points: DataFrame, series: str, axes: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Count points per grid cell, as ``n`` and as ``share_pct`` of their series.

    ``axes`` maps the name for a cell's lower edge to the column and the width of a cell along it.
    """
    edges = [
        bin_lower_bound(col(column), width).alias(edge)
        for edge, (column, width) in axes.items()
    ]
    cells = points.groupBy(series, *edges).agg(count("*").alias("n"))
    return with_share(cells, "n", [series], "share_pct")
