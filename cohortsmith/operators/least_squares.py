"""Closed-form least-squares regression per group, from single-pass variances and covariances."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

# Two predictors are treated as collinear if their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit fails to converge."""


def fit_line(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Fit a simple linear regression per group.

    Returns ``n``, ``intercept``, ``slope`` and Pearson ``correlation``. The coefficients are null
    if ``x`` is constant, and the correlation is null if either column is constant.
    """
    covariance = covar_pop(x, y)
    slope = when(_is_non_constant(x), try_divide(covariance, var_pop(x)))
    correlation = try_divide(covariance, stddev_pop(x) * stddev_pop(y))
    grouped = df.dropna(subset=[x, y]).groupBy(*by)
    return grouped.agg(
        count("*").alias("n"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        slope.alias("slope"),
        when(_is_non_constant(x) & _is_non_constant(y), correlation).alias(
            "correlation"
        ),
    )


def fit_plane(df: DataFrame, x1: str, x2: str, y: str, by: Sequence[str]) -> DataFrame:
    """Fit a two-predictor linear regression per group.

    Returns ``n``, ``intercept``, ``slope1`` and ``slope2``. The coefficients are null if there is
    no unique solution.
    """
    grouped = df.dropna(subset=[x1, x2, y]).groupBy(*by)
    var1 = var_pop(x1)
    var2 = var_pop(x2)
    cov_x1_x2 = covar_pop(x1, x2)
    cov_x1_y = covar_pop(x1, y)
    cov_x2_y = covar_pop(x2, y)
    determinant = var1 * var2 - cov_x1_x2 * cov_x1_x2
    is_full_rank = (
        _is_non_constant(x1)
        & _is_non_constant(x2)
        & (determinant > var1 * var2 * COLLINEARITY_TOLERANCE)
    )
    slope1 = when(
        is_full_rank, try_divide(cov_x1_y * var2 - cov_x2_y * cov_x1_x2, determinant)
    )
    slope2 = when(
        is_full_rank, try_divide(cov_x2_y * var1 - cov_x1_y * cov_x1_x2, determinant)
    )
    return grouped.agg(
        count("*").alias("n"),
        (avg(y) - slope1 * avg(x1) - slope2 * avg(x2)).alias("intercept"),
        slope1.alias("slope1"),
        slope2.alias("slope2"),
    )


def predict_from_plane(x1: str, x2: str) -> Column:
    """Return the prediction for rows joined with their group's ``fit_plane`` coefficients."""
    return col("intercept") + col("slope1") * col(x1) + col("slope2") * col(x2)


def build_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle of sums of products, in row-major order."""
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = upper_triangle
    return upper + np.triu(upper, 1).T


def _is_non_constant(column: str) -> Column:
    """Compare min and max, since rounding can give a constant column a small positive variance."""
    return F.min(column) < F.max(column)
