"""Logistic regression using Newton's method, with one Spark aggregation per iteration.

Rows with identical features are pre-aggregated, so each iteration scans grouped counts rather than
the full cohort. Unlike MLlib's estimators, the fit reports when no unique finite optimum exists.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, exp, greatest, lit, log1p

from cohortsmith.functions.numeric import dot
from cohortsmith.operators.least_squares import ConvergenceError, build_symmetric_matrix
from cohortsmith.storage import Folder, materialize

# Separation is the slowest case and is detected within about 40 iterations.
MAX_STEPS = 500
# Newton's method converges quadratically, so this tolerance leaves only rounding error.
STEP_TOLERANCE = 1e-6
# Relative eigenvalue threshold below which the information matrix is treated as singular.
SINGULARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model for ``n`` rows with ``events`` positive outcomes.

    ``coefficients`` and ``std_errors`` list the intercept first. Both are None if the data have no
    unique finite fit.
    """

    features: list[str]
    n: int
    events: int
    coefficients: list[float] | None = None
    std_errors: list[float] | None = None

    @property
    def is_fitted(self) -> bool:
        """Whether the model has fitted coefficients."""
        return self.coefficients is not None

    def probability(self) -> Column:
        """Return the event probability predicted from the feature columns, or null if unfitted."""
        if not self.is_fitted:
            return lit(None).cast("double")
        return _sigmoid(dot(self.coefficients, [lit(1.0), *map(col, self.features)]))

    def save(self, folder: Folder) -> DataFrame:
        """Save the model as a table with one row per term and return the saved table."""
        terms = ["intercept", *self.features]
        nulls = [None] * len(terms)
        model_data = {
            "position": list(range(len(terms))),
            "term": terms,
            "n": [self.n] * len(terms),
            "events": [self.events] * len(terms),
            "coefficient": pa.array(self.coefficients or nulls, pa.float64()),
            "std_error": pa.array(self.std_errors or nulls, pa.float64()),
        }
        return folder.write_table(folder.spark.createDataFrame(pa.table(model_data)))

    @classmethod
    def load(cls, folder: Folder) -> "LogisticModel":
        """Load a saved model."""
        intercept, *slopes = terms = sorted(folder.read_table().collect())
        model = cls([slope.term for slope in slopes], intercept.n, intercept.events)
        if intercept.coefficient is None:
            return model
        return replace(
            model,
            coefficients=[term.coefficient for term in terms],
            std_errors=[term.std_error for term in terms],
        )


def fit_logistic(
    df: DataFrame, features: Sequence[str], outcome: str, rescue_penalty: float = 0.0
) -> LogisticModel:
    """Fit an unpenalized logistic regression to a 0/1 outcome by maximum likelihood.

    Returns an unfitted model if features are constant, collinear or separate the outcomes. With a
    positive ``rescue_penalty``, falls back to a ridge fit, which exists if both outcomes occur.
    Raises ``ConvergenceError`` if the fit fails to converge and no such cause is detected.
    """
    complete_df = df.dropna(subset=[*features, outcome])
    counts_df = materialize(
        complete_df.groupBy(*features).agg(
            count("*").alias("_n"), F.sum(outcome).alias("_events")
        )
    )
    n, events, mins, maxs = counts_df.agg(
        coalesce(F.sum("_n"), lit(0)),
        coalesce(F.sum("_events"), lit(0)),
        array(*[F.min(name).cast("double") for name in features]),
        array(*[F.max(name).cast("double") for name in features]),
    ).first()
    unfitted_model = LogisticModel(list(features), n, events)
    if events in (0, n):
        return unfitted_model

    # Scale features to [-1, 1] so that the tolerances do not depend on their units.
    centers = np.add(mins, maxs) / 2
    scales = np.where(np.less(mins, maxs), np.subtract(maxs, mins) / 2, 1.0)
    scaled_features = [
        (col(f) - c) / s for f, c, s in zip(features, centers.tolist(), scales.tolist())
    ]
    likelihood = _Likelihood(counts_df, [lit(1.0), *scaled_features])
    initial_weights = np.array(
        [math.log(events / (n - events))] + [0.0] * len(features)
    )
    optimum = _maximize_likelihood(likelihood, initial_weights, penalty=0.0)
    if optimum is None and rescue_penalty > 0:
        optimum = _maximize_likelihood(likelihood, initial_weights, rescue_penalty)
    if optimum is None:
        return unfitted_model

    weights, information = optimum
    unscale_matrix = np.diag([1.0, *(1 / scales)])
    unscale_matrix[0, 1:] = -centers / scales
    variances = np.diag(unscale_matrix @ np.linalg.inv(information) @ unscale_matrix.T)
    return LogisticModel(
        list(features),
        n,
        events,
        (unscale_matrix @ weights).tolist(),
        np.sqrt(variances).tolist(),
    )


class _Likelihood:
    """Evaluate the log-likelihood, gradient and Fisher information over grouped counts."""

    def __init__(self, counts_df: DataFrame, terms: Sequence[Column]):
        self._design = counts_df.withColumns(
            {f"_x{i}": term for i, term in enumerate(terms)}
        )
        self._terms = [col(f"_x{i}") for i in range(len(terms))]
        log_odds = col("_log_odds")
        trials = col("_n")
        events = col("_events")
        p_event = _sigmoid(log_odds)
        p_non_event = _sigmoid(-log_odds)
        self._parts = {
            "_loss": events * _softplus(-log_odds)
            + (trials - events) * _softplus(log_odds),
            "_residual": events * p_non_event - (trials - events) * p_event,
            "_variance": trials * p_event * p_non_event,
        }
        term_pairs = combinations_with_replacement(self._terms, 2)
        self._sums = [
            -F.sum("_loss"),
            array(*[F.sum(col("_residual") * term) for term in self._terms]),
            array(*[F.sum(col("_variance") * a * b) for a, b in term_pairs]),
        ]

    def at(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scored_df = self._design.withColumn("_log_odds", dot(weights, self._terms))
        [(log_likelihood, gradient, upper_triangle)] = (
            scored_df.withColumns(self._parts).agg(*self._sums).collect()
        )
        return (
            log_likelihood,
            np.array(gradient),
            build_symmetric_matrix(upper_triangle, len(weights)),
        )


def _maximize_likelihood(
    likelihood: _Likelihood, weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the optimal weights and information matrix, or None if the matrix becomes singular."""
    ridge = np.diag([0.0] + [penalty] * (len(weights) - 1))
    best_objective = -math.inf
    step = np.zeros_like(weights)
    singularity_threshold = None
    for _ in range(MAX_STEPS):
        candidate_weights = weights + step
        objective, gradient, information = likelihood.at(candidate_weights)
        objective -= candidate_weights @ ridge @ candidate_weights / 2
        if math.isnan(objective):
            raise ConvergenceError(
                "The likelihood of the logistic model is not a number"
            )
        if objective < best_objective - 1e-9 * abs(best_objective):
            step /= 2
            continue
        weights = candidate_weights
        best_objective = objective
        information = information + ridge
        eigenvalues = np.linalg.eigvalsh(information)
        singularity_threshold = (
            singularity_threshold or SINGULARITY_TOLERANCE * eigenvalues[-1]
        )
        if eigenvalues[0] <= singularity_threshold:
            return None
        previous_step = step
        step = np.linalg.solve(information, gradient - ridge @ weights)
        if np.abs([previous_step, step]).max() < STEP_TOLERANCE:
            return weights + step, information
    raise ConvergenceError(
        f"The logistic model has not converged after {MAX_STEPS} steps"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def _softplus(value: Column) -> Column:
    """Compute ``log(1 + exp(value))`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
