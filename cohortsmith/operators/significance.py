"""Statistical significance tests."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, sqrt, try_divide

from cohortsmith.operators.quantiles import with_running_totals

# Critical value of the Kolmogorov distribution at the 5% significance level.
KOLMOGOROV_CRITICAL_VALUE = 1.358


def binomial_mid_p(events: Column, trials: Column, probability: Column) -> Column:
    """Return the exact two-sided binomial mid-p value, which gives the observed count half weight.

    Valid for any number of trials. Returns null if ``probability`` is null.
    """

    def compute_mid_p(k: int, n: int, p: float | None) -> float | None:
        if p is None or not 0 < p < 1:
            return None if p is None else float(k == n * p)
        k, p, q = (k, p, 1 - p) if k <= n * p else (n - k, 1 - p, p)
        log_binom_coef = (
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        )
        term = math.exp(log_binom_coef + k * math.log(p) + (n - k) * math.log(q))
        tail = term / 2
        # Terms shrink away from the mean and become negligible after a few standard deviations.
        while k and tail + term > tail:
            term, k = term * k / (n - k + 1) * q / p, k - 1
            tail += term
        return 2 * min(tail, 1 - tail)

    def compute_mid_p_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_mid_p, *[column.to_pylist() for column in columns]),
            pa.float64(),
        )

    return arrow_udf(compute_mid_p_batch, "double")(events, trials, probability)


def with_ecdf_distance(
    counts: DataFrame, by: Sequence[str], first_col: str, second_col: str
) -> DataFrame:
    """Add ``share_gap``, the absolute difference between two empirical CDFs at each value.

    ``counts`` is a materialized table with one row per group and ``VALUE``, and one count column
    per sample. A group's maximum difference is the Kolmogorov-Smirnov statistic. The difference is
    null if either sample is empty.
    """
    first_ecdf, second_ecdf = (
        try_divide(f"{name}_through", f"{name}_in_group")
        for name in (first_col, second_col)
    )
    totals = with_running_totals(counts, by, [first_col, second_col])
    return totals.select(
        *counts.columns, F.abs(first_ecdf - second_ecdf).alias("share_gap")
    )


def is_ks_significant(
    ks_statistic: Column, first_size: Column, second_size: Column
) -> Column:
    """Return whether a two-sample Kolmogorov-Smirnov statistic is significant at the 5% level."""
    scale = sqrt(try_divide(lit(1.0), first_size) + try_divide(lit(1.0), second_size))
    return ks_statistic > KOLMOGOROV_CRITICAL_VALUE * scale
