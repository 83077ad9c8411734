"""Stratified median imputation for missing measurements."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cohortsmith.operators.joins import attach
from cohortsmith.operators.quantiles import VALUE, Distribution, median
from cohortsmith.operators.values import nullify_sentinel

DEFAULT_SENTINEL = 999.0
Fallback = Literal["quarantine", "clean"] | None


def require_fallback(fallback: Fallback) -> None:
    """Raise ``ValueError`` unless ``fallback`` is a supported global median source or ``None``."""
    if fallback not in ("quarantine", "clean", None):
        raise ValueError(f"Unknown fallback {fallback!r}")


def build_median_lookup(
    clean: DataFrame,
    targets: Sequence[str],
    stratum: str,
    sentinel: float = DEFAULT_SENTINEL,
) -> DataFrame:
    """Return the valid count ``n``, stratum median and global median per stratum and measure."""
    distribution = _build_valid_distribution(clean, targets, [stratum], sentinel)
    global_medians_df = (
        distribution.regroup(["measure"]).summarize(global_median=median()).drop("n")
    )
    return attach(
        distribution.summarize(stratum_median=median()), global_medians_df, ["measure"]
    )


def impute_from_clean(
    quarantine: DataFrame,
    clean: DataFrame | Distribution,
    targets: Sequence[str],
    stratum: str,
    sentinel: float = DEFAULT_SENTINEL,
    fallback: Fallback = "quarantine",
    with_origin: bool = False,
) -> DataFrame:
    """Impute null and sentinel values in ``targets`` with the stratum median from ``clean``.

    Other values are unchanged, even if out of range. Sentinels are excluded from all medians. If
    the stratum is null or has no clean values, the global median of the ``fallback`` table is used,
    or null if there is none. ``with_origin`` adds ``<target>_source``, which is ``kept``,
    ``stratum``, ``global`` or ``none``. ``clean`` may also be a precomputed
    ``Distribution.of_measures`` that covers the targets and the stratum.
    """
    require_fallback(fallback)
    distribution = _build_valid_distribution(clean, targets, [stratum], sentinel)
    if fallback == "quarantine":
        global_medians = _collect_overall_medians(
            _build_valid_distribution(quarantine, targets, [], sentinel)
        )
    else:
        global_medians = (
            _collect_overall_medians(distribution.regroup(["measure"]))
            if fallback
            else {}
        )

    median_columns = {target: f"_median_{target}" for target in targets}
    pivot_exprs = [
        F.max(when(col("measure") == target, col("median"))).alias(median_column)
        for target, median_column in median_columns.items()
    ]
    lookup_df = (
        distribution.summarize(median=median()).groupBy(stratum).agg(*pivot_exprs)
    )
    joined_df = attach(
        nullify_sentinel(quarantine, targets, sentinel), lookup_df, [stratum]
    )

    imputed = {}
    for target, median_column in median_columns.items():
        candidates = {
            "kept": col(target),
            "stratum": col(median_column),
            "global": lit(global_medians.get(target)).cast("double"),
        }
        imputed[target] = coalesce(*candidates.values())
        if with_origin:
            origins = [
                when(value.isNotNull(), origin) for origin, value in candidates.items()
            ]
            imputed[f"{target}_source"] = coalesce(*origins, lit("none"))
    return joined_df.withColumns(imputed).drop(*median_columns.values())


def _build_valid_distribution(
    source: DataFrame | Distribution,
    targets: Sequence[str],
    by: Sequence[str],
    sentinel: float,
) -> Distribution:
    if isinstance(source, Distribution):
        is_valid = col("measure").isin(list(targets)) & (col(VALUE) != sentinel)
        return source.where(is_valid).regroup([*by, "measure"])
    return Distribution.of_measures(
        nullify_sentinel(source, targets, sentinel), targets, by
    )


def _collect_overall_medians(distribution: Distribution) -> dict[str, float | None]:
    """Collect the global median of each target column to the driver."""
    return dict(
        distribution.summarize(median=median()).select("measure", "median").collect()
    )
