"""Multiple imputation by chained equations (MICE), pooled with Rubin's rules.

Each measure is regressed on the others in turn, and its missing values are drawn from the posterior
predictive distribution of that regression (van Buuren and Groothuis-Oudshoorn, 2011). Several
chains run independently, and the variance between them measures the uncertainty due to missing
data (Rubin, 1987).

The regressions only need cross-product sums. These are computed once for complete rows, so each
sweep only processes incomplete rows, for all chains and strata at once.

Convergence is checked by coupling: a diagnostic chain uses the same random numbers as the first
chain but distant initial values. Once the two agree, the result no longer depends on the
initialization (Johnson, 1996).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from cohortsmith.functions.draws import normal_draw
from cohortsmith.functions.numeric import clamp
from cohortsmith.operators.columns import explode_variants
from cohortsmith.operators.least_squares import ConvergenceError, build_symmetric_matrix
from cohortsmith.storage import materialize, release

# Strength of the ridge prior that shrinks slopes toward zero, as an equivalent number of rows.
PRIOR_ROWS = 0.1
# Maximum difference between the coupled chains' means and cross-products, in standard errors.
CONVERGENCE_TOLERANCE = 0.1
_DIAGNOSTIC_CHAIN = 0


class _ProductSums(NamedTuple):
    stratum: str
    chain: int | None
    imputed: Sequence[bool]
    matrix: np.ndarray


@dataclass(frozen=True)
class ChainedImputation:
    """Imputes null values in ``measures`` using chained equations.

    Models are fitted separately for each of ``strata``, and rows in other strata are dropped. Rows
    of the same ``subject`` are not independent, so they are aggregated into one, using the mean of
    each measure and the maximum of each covariate. ``covariates`` are numeric predictors; their
    nulls are imputed too, but they are not pooled. Draws are deterministic given the subject and
    seed, so they do not depend on partitioning or task retries. ``limits`` apply only to imputed
    values. Raises ``ConvergenceError`` if the chains have not converged after ``max_sweeps``.
    """

    measures: Sequence[str]
    stratum: str
    strata: Sequence[str]
    subject: str
    covariates: Sequence[str] = ()
    limits: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    chains: int = 5
    max_sweeps: int = 200
    seed: int = 0

    def __post_init__(self):
        if self.chains < 2:
            raise ValueError("Multiple imputation needs at least two chains")

    def impute(self, df: DataFrame) -> DataFrame:
        """Return complete subjects once with a null ``chain``, and imputed ones once per chain.

        ``<column>_imputed`` flags the values that were missing. A column with no observed values in
        a stratum stays null in that stratum.
        """
        filtered_df = df.where(col(self.stratum).isin(list(self.strata)))
        subjects = filtered_df.groupBy(self.subject, self.stratum).agg(
            *[F.max(name).cast("double").alias(name) for name in self.covariates],
            *[avg(name).alias(name) for name in self.measures],
        )
        imputed_flags = {f"{name}_imputed": isnull(name) for name in self._variables}
        subjects = materialize(subjects).withColumns(imputed_flags)
        is_incomplete = greatest(lit(False), *imputed_flags)
        complete_df = subjects.where(~is_incomplete).withColumn(
            "chain", lit(None).cast("int")
        )
        imputed_df = self._start(subjects.where(is_incomplete), subjects)
        fixed_sums, sums = self._product_sums(complete_df), self._product_sums(
            imputed_df
        )
        for sweep in range(self.max_sweeps):
            models = self._draw_models([*fixed_sums, *sums], sweep)
            imputed_df, previous_df = (
                materialize(self._redraw(imputed_df, models, sweep)),
                imputed_df,
            )
            release(previous_df)
            sums = self._product_sums(imputed_df)
            if all(
                _has_converged([*fixed_sums, *sums], stratum) for stratum in self.strata
            ):
                return complete_df.unionByName(
                    imputed_df.where(col("chain") != _DIAGNOSTIC_CHAIN)
                )
        raise ConvergenceError(
            f"The chains have not settled after {self.max_sweeps} sweeps"
        )

    def pool(self, imputed_df: DataFrame) -> DataFrame:
        """Return the pooled mean and its uncertainty for each stratum and measure.

        ``within_variance`` is the variance that the mean would have with complete data, and
        ``between_variance`` is its variance across chains. ``std_error`` combines the two, and
        ``missing_information`` is the fraction of the total variance due to missing values.
        """
        variants = [
            {"measure": name, "value": col(name), "imputed": col(f"{name}_imputed")}
            for name in self.measures
        ]
        values = explode_variants(imputed_df, variants, keep=[self.stratum, "chain"])
        partial_stats = values.groupBy(self.stratum, "measure", "chain", "imputed").agg(
            count("value").alias("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("var"),
        )
        all_chains = sequence(lit(1), lit(self.chains))
        chain_ids = when(isnull("chain"), all_chains).otherwise(array("chain"))
        partial_stats = partial_stats.withColumn("chain", explode(chain_ids))

        n = col("n")
        mean = col("mean")
        is_imputed = col("imputed")
        chain_mean = try_divide(F.sum(n * mean), F.sum(n))
        sum_squares = (
            F.sum(n * (col("var") + mean * mean)) - F.sum(n) * chain_mean * chain_mean
        )
        n_observed = when(~is_imputed, n)
        chain_stats = partial_stats.groupBy(self.stratum, "measure", "chain").agg(
            F.sum(n).alias("n"),
            F.sum(when(is_imputed, n).otherwise(0)).alias("imputed_rows"),
            try_divide(F.sum(n_observed * mean), F.sum(n_observed)).alias(
                "observed_mean"
            ),
            chain_mean.alias("mean"),
            try_divide(clamp(sum_squares, 0.0, math.inf), F.sum(n) - 1).alias("var"),
        )

        within_var = avg(try_divide("var", "n"))
        between_var = var_samp("mean")
        imputation_var = between_var * (1 + 1 / self.chains)
        return chain_stats.groupBy(self.stratum, "measure").agg(
            F.max("n").alias("n"),
            F.max("imputed_rows").alias("imputed_rows"),
            count("*").alias("imputations"),
            avg("observed_mean").alias("observed_mean"),
            avg("mean").alias("pooled_mean"),
            sqrt(avg("var")).alias("pooled_std"),
            within_var.alias("within_variance"),
            between_var.alias("between_variance"),
            sqrt(within_var + imputation_var).alias("std_error"),
            try_divide(imputation_var, within_var + imputation_var).alias(
                "missing_information"
            ),
        )

    @property
    def _variables(self) -> list[str]:
        return [*self.covariates, *self.measures]

    @cached_property
    def _terms(self) -> list[Column]:
        """The design matrix columns. A column with no observed values is treated as a constant."""
        return [lit(1.0), *[coalesce(name, lit(0.0)) for name in self._variables]]

    def _start(self, incomplete_df: DataFrame, subjects: DataFrame) -> DataFrame:
        """Initialize chains at the observed means, and the diagnostic chain one stddev higher."""
        names = self._variables
        stats = [struct(avg(name), stddev_pop(name)).alias(name) for name in names]
        stratum_stats = subjects.groupBy(self.stratum).agg(*stats).collect()
        is_diagnostic = (col("chain") == _DIAGNOSTIC_CHAIN).cast("double")

        def initial_value(name: str, row: Row) -> Column:
            mean, stddev = map(lit, row[name])
            return when(
                col(self.stratum) == row[self.stratum], mean + is_diagnostic * stddev
            )

        chain = explode(sequence(lit(_DIAGNOSTIC_CHAIN), lit(self.chains)))
        initial_values = {
            name: coalesce(name, *[initial_value(name, r) for r in stratum_stats])
            for name in names
        }
        return incomplete_df.withColumn("chain", chain).withColumns(initial_values)

    def _product_sums(self, df: DataFrame) -> list[_ProductSums]:
        """Collect one small cross-product matrix per stratum, chain and missingness pattern."""
        terms = self._terms
        products = [F.sum(a * b) for a, b in combinations_with_replacement(terms, 2)]
        groups = df.groupBy(
            self.stratum, "chain", *[f"{c}_imputed" for c in self._variables]
        )
        sums = [
            _ProductSums(
                stratum, chain, imputed, build_symmetric_matrix(triangle, len(terms))
            )
            for stratum, chain, *imputed, triangle in groups.agg(
                array(*products)
            ).collect()
        ]
        if not all(np.isfinite(part.matrix).all() for part in sums):
            raise ValueError(
                "Some values are too large to fit; make them null to impute them"
            )
        return sums

    def _draw_models(self, sums: Sequence[_ProductSums], sweep: int) -> pa.Table:
        """Sample a regression per stratum, chain and column, using that column's observed rows."""
        models = []
        for (stratum_index, stratum), chain in product(
            enumerate(self.strata), range(self.chains + 1)
        ):
            rng = np.random.default_rng(
                [self.seed, sweep, stratum_index, max(chain, 1)]
            )
            chain_sums, model_row = _select_product_sums(sums, stratum, chain), {
                self.stratum: stratum,
                "chain": chain,
            }
            for index, name in enumerate(self._variables):
                if observed := [
                    part.matrix for part in chain_sums if not part.imputed[index]
                ]:
                    model_row[f"_model_{name}"] = draw_regression(
                        sum(observed), 1 + index, rng
                    )
            models.append(model_row)
        types = {self.stratum: pa.string(), "chain": pa.int32()}
        types |= {f"_model_{name}": pa.list_(pa.float64()) for name in self._variables}
        return pa.Table.from_pylist(models, pa.schema(types))

    def _redraw(self, df: DataFrame, models: pa.Table, sweep: int) -> DataFrame:
        """Resample each column's missing values in turn, given the latest values of the others."""
        # Safe to broadcast: one row per configured stratum and chain, regardless of data size.
        models = broadcast(df.sparkSession.createDataFrame(models))
        imputed_df = df.join(models, [self.stratum, "chain"])
        terms = self._terms
        chain = greatest("chain", lit(1))
        for index, name in enumerate(self._variables):
            noise = normal_draw(col(self.subject), chain, self.seed, sweep, index)
            model = col(f"_model_{name}")
            draw = sum(
                model[position] * term for position, term in enumerate([*terms, noise])
            )
            imputed_df = imputed_df.withColumn(
                "_draw", when(col(f"{name}_imputed"), draw)
            )
            clamped_draw = clamp(
                col("_draw"), *self.limits.get(name, (-math.inf, math.inf))
            )
            imputed_df = imputed_df.withColumn(name, coalesce(clamped_draw, name))
        return imputed_df.select(*df.columns)


def draw_regression(
    sums: np.ndarray, response: int, rng: np.random.Generator
) -> list[float]:
    """Return a posterior sample of the coefficients, followed by the residual standard deviation.

    ``sums`` is the cross-product matrix of the terms, with the intercept first. A weak ridge prior
    keeps the fit defined for any number of rows. Constant predictors get a zero coefficient.
    """
    n, means = sums[0, 0], sums[0] / sums[0, 0]
    centered = sums - n * np.outer(means, means)
    has_variance = np.diag(centered) > 1e-12 * np.diag(sums)
    predictors = [index for index in np.flatnonzero(has_variance) if index != response]
    products = centered[np.ix_(predictors, predictors)]
    precision = products + np.diag(np.diag(products)) * PRIOR_ROWS / n
    posterior_mean = np.linalg.solve(precision, centered[predictors, response])
    # Add one row's worth of unexplained variance so that a perfect fit still has some uncertainty.
    residual_ss = (
        centered[response, response] * (1 + 1 / n)
        - posterior_mean @ centered[predictors, response]
    )
    sigma = math.sqrt(max(residual_ss, 0.0) * has_variance[response] / rng.chisquare(n))

    noise = sigma * rng.standard_normal(len(sums))
    coefficients = np.zeros(len(sums))
    coefficients[predictors] = posterior_mean + np.linalg.solve(
        np.linalg.cholesky(precision).T, noise[predictors]
    )
    coefficients[0] = means[response] - coefficients @ means + noise[0] / math.sqrt(n)
    return [*coefficients.tolist(), sigma]


def _select_product_sums(
    sums: Sequence[_ProductSums], stratum: str, chain: int
) -> list[_ProductSums]:
    return [
        part for part in sums if part.stratum == stratum and part.chain in (None, chain)
    ]


def _has_converged(sums: Sequence[_ProductSums], stratum: str) -> bool:
    first, diagnostic = (
        [part.matrix for part in _select_product_sums(sums, stratum, chain)]
        for chain in (1, _DIAGNOSTIC_CHAIN)
    )
    if not first:
        return True
    first, diagnostic = sum(first), sum(diagnostic)
    n, centering = first[0, 0], np.eye(len(first))
    centering[1:, 0] = -first[0, 1:] / n
    scale = np.sqrt(np.abs(np.diag(centering @ first @ centering.T)))
    abs_diff = np.abs(centering @ (diagnostic - first) @ centering.T)
    rounding_tol = 1e-12 * np.outer(*[np.sqrt(np.diag(first))] * 2)
    return bool(
        (
            abs_diff
            <= CONVERGENCE_TOLERANCE * np.outer(scale, scale) / math.sqrt(n)
            + rounding_tol
        ).all()
    )
