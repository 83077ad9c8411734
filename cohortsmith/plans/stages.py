"""Pipeline stages that turn raw procedures into the validated cohort, shared by all jobs.

    procedures - standardize - latest per patient - merge baseline and readmissions
               - derive measures - flag durations - overrides - contract - clean | quarantine

Stage order affects the results: outlier bounds are computed from the deduplicated rows before any
are quarantined, and the outlier flag itself does not reject rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from cohortsmith.config import Config
from cohortsmith.functions.clinical import age_at, body_mass_index, has_follow_up_within
from cohortsmith.functions.parsing import parse_date
from cohortsmith.operators.columns import require_columns
from cohortsmith.operators.deduplicate import get_first_per_key, get_latest_per_key
from cohortsmith.operators.joins import narrow_to, with_key_hash
from cohortsmith.operators.merge import Merge, chain_merges
from cohortsmith.operators.outliers import Fences, outlier_flag_name
from cohortsmith.operators.values import (
    apply_cell_overrides,
    nullify_sentinel,
    override_where,
    recode,
)
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import materialize

AGE, BMI, DURATION = MEASURES = ("age_at_procedure", "bmi", "surgical_duration_min")
READMITTED = "readmit_90day"
DURATION_FLAG = outlier_flag_name(DURATION)
# The duration before any configured override. The outlier flag is based on this value.
REPORTED_DURATION = "reported_duration_min"
IS_VALID = "is_valid"
IDS = ("procedure_id", "patient_id", "hospital_id")
TIE_BREAKERS = ("procedure_id", "hospital_id", "joint_type", DURATION)
DELIVERY_ORDER = ("received_at", "delivery_id")


def joint_types(config: Config) -> list[str]:
    """Return the joint types allowed by the cohort contract."""
    return list(config.cohort_contract.argument_of("joint_type", "isin"))


def valid_range(config: Config, column: str) -> tuple[float, float]:
    """Return the minimum and maximum values the cohort contract allows for a column."""
    bounds = config.cohort_contract.argument_of(column, "range")
    return float(bounds["min"]), float(bounds["max"])


def cohort_sources(config: Config) -> list[str]:
    """Return the names of the cohort's source tables."""
    return ["procedures", *(step.source for step in config.merge_plans["cohort"].steps)]


def standardize(procedures: DataFrame, config: Config) -> DataFrame:
    """Map codes to labels and parse dates in historical or feed procedure rows."""
    labeled_df = label_codes(procedures, config)
    return labeled_df.withColumn("procedure_date", parse_date(col("procedure_date")))


def label_codes(procedures: DataFrame, config: Config) -> DataFrame:
    """Replace the coded columns with their configured labels."""
    for source_col, mapping in config.value_mappings.items():
        procedures = recode(procedures, source_col, mapping.target, mapping.labels)
    return procedures


def read_procedures(registry: Registry) -> DataFrame:
    """Read and standardize all historical procedure rows."""
    return standardize(registry.read("procedures"), registry.config)


def read_deliveries(registry: Registry) -> DataFrame:
    """Read and standardize all feed rows. Resent deliveries are not deduplicated."""
    return standardize(registry.read("feed"), registry.config)


def keep_latest(procedures: DataFrame) -> DataFrame:
    """Deduplicate by patient, keeping the entire row of the latest procedure."""
    return get_latest_per_key(
        procedures, ["patient_id"], "procedure_date", TIE_BREAKERS
    )


def merge_sources(
    latest_df: DataFrame,
    registry: Registry,
    stand_ins: Mapping[str, DataFrame] | None = None,
    store_each: bool = False,
    write_last: Callable[[DataFrame], DataFrame] | None = None,
) -> list[Merge]:
    """Chain the cohort's configured merges. ``stand_ins`` overrides source tables by name."""
    stand_ins = stand_ins or {}
    return chain_merges(
        latest_df,
        registry.config.merge_plans["cohort"].steps,
        lambda step: stand_ins.get(step.source) or registry.read(step.source),
        store_each,
        write_last,
        unique_key="patient_id",
    )


def cohort_merges(
    registry: Registry, stand_ins: Mapping[str, DataFrame] | None = None
) -> list[Merge]:
    """Build the merges for a full registry. Deduplication and the first merge share one shuffle."""
    procedures = (stand_ins or {}).get("procedures") or read_procedures(registry)
    if registry.config.merge_plans["cohort"].steps[0].keys == ["patient_id"]:
        procedures = with_key_hash(procedures, ["patient_id"])
    return merge_sources(keep_latest(procedures), registry, stand_ins)


def with_age_and_bmi(rows: DataFrame) -> DataFrame:
    """Add age and BMI, derived from the baseline record."""
    return rows.withColumns(
        {
            AGE: age_at(col("procedure_date"), parse_date(col("birth_date"))),
            BMI: body_mass_index(col("weight_lbs"), col("height_inches")),
        }
    )


def derive_measures(merged_df: DataFrame, config: Config) -> DataFrame:
    """Add age, BMI and the readmission flag."""
    readmitted = has_follow_up_within(
        col("procedure_date"),
        parse_date(col("readmission_date")),
        config.readmission_window_days,
    )
    return with_age_and_bmi(merged_df).withColumn(READMITTED, readmitted)


def flag_durations(rows: DataFrame, fences: Fences) -> DataFrame:
    """Add the duration outlier flag using the given bounds."""
    return rows.withColumn(DURATION_FLAG, fences.exclude(col(REPORTED_DURATION)))


def nullify_invalid(
    rows: DataFrame, measures: Sequence[str], config: Config
) -> DataFrame:
    """Set measures to null where they equal the sentinel or fail their own contract rules."""
    nullified_df = config.cohort_contract.only(measures).blank_failures(rows)
    return nullify_sentinel(nullified_df, measures, config.sentinel)


def known_outcome(config: Config) -> Column:
    """Return the readmission flag, or null if an unusable procedure date or id prevents a match."""
    has_valid_id = config.cohort_contract.only(["procedure_id"]).is_valid()
    is_matchable = (
        isnotnull("procedure_date") & isnotnull("procedure_id") & has_valid_id
    )
    return when(is_matchable, col(READMITTED))


def with_manual_overrides(
    features: DataFrame, overrides: DataFrame, is_stored: bool = False
) -> DataFrame:
    """Apply manual overrides to the measures and count them in ``overridden_cells``."""
    order_cols = ["entered_at", "override_id"]
    return apply_cell_overrides(
        features, overrides, "procedure_id", MEASURES, order_cols, is_stored
    )


def feature_rows(
    registry: Registry, stand_ins: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return the full registry's merged rows with derived measures, without the outlier flag."""
    return derive_measures(cohort_merges(registry, stand_ins)[-1].rows, registry.config)


class Cohort:
    """Feature rows with the configured overrides applied, validated against the contract.

    ``rows`` has two extra columns: ``IS_VALID`` and ``REPORTED_DURATION``. A cohort starts as a
    lazy plan without the outlier flag, which requires an extra pass and which most jobs do not
    need. Jobs that read the rows more than once should call ``stored`` first.
    """

    def __init__(self, rows: DataFrame, config: Config):
        self.rows = rows
        self.config = config

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, config: Config) -> "Cohort":
        """Build the cohort from the source tables in ``data_dir``."""
        return cls.of(Registry(spark, data_dir, config))

    @classmethod
    def of(
        cls, registry: Registry, stand_ins: Mapping[str, DataFrame] | None = None
    ) -> "Cohort":
        """Build the cohort for a full registry."""
        return cls.of_features(feature_rows(registry, stand_ins), registry.config)

    @classmethod
    def of_patients(cls, latest_df: DataFrame, registry: Registry) -> "Cohort":
        """Build the cohort for a subset of patients from their materialized latest procedures."""
        filtered_sources = {
            step.source: narrow_to(registry.read(step.source), latest_df, step.keys[0])
            for step in registry.config.merge_plans["cohort"].steps
            if step.keys[0] in latest_df.columns
        }
        merged_df = merge_sources(latest_df, registry, filtered_sources)[-1].rows
        return cls.of_features(
            derive_measures(merged_df, registry.config), registry.config
        )

    @classmethod
    def of_features(
        cls,
        features: DataFrame,
        config: Config,
        manual_overrides: DataFrame | None = None,
        is_stored: bool = False,
    ) -> "Cohort":
        """Build the cohort from rows whose measures are already derived.

        If given, ``manual_overrides`` replaces the overrides in the configuration.
        ``is_stored`` indicates that the features are materialized and cheap to read again.
        """
        require_columns(features, config.cohort_contract.columns, "The cohort")
        rows = features.withColumn(REPORTED_DURATION, col(DURATION))
        if manual_overrides is not None:
            rows = with_manual_overrides(rows, manual_overrides, is_stored)
        else:
            for override in config.overrides:
                rows = override_where(rows, override.where, override.set)
        return cls(rows.withColumn(IS_VALID, config.cohort_contract.is_valid()), config)

    def stored(self, *columns: str) -> "Cohort":
        """Materialize the cohort in the shared folder, optionally pruned to the given columns."""
        required_cols = {*(columns or self.rows.columns), REPORTED_DURATION, IS_VALID}
        selected_cols = [name for name in self.rows.columns if name in required_cols]
        return Cohort(materialize(self.rows.select(*selected_cols)), self.config)

    def flagged(self, fences: Fences | None = None) -> "Cohort":
        """Return the cohort with the duration outlier flag, using its own bounds by default."""
        fences = fences or Fences.of(
            self.rows, REPORTED_DURATION, self.config.iqr_factor
        )
        return Cohort(flag_durations(self.rows, fences), self.config)

    @property
    def clean(self) -> DataFrame:
        """The rows that pass contract validation."""
        return self.rows.where(IS_VALID).drop(IS_VALID, REPORTED_DURATION)

    @property
    def quarantine(self) -> DataFrame:
        """The rows that fail contract validation."""
        return self.rows.where(~col(IS_VALID)).drop(IS_VALID, REPORTED_DURATION)

    @property
    def patients(self) -> DataFrame:
        """One clean row per patient, preferring readmitted rows, with a ``cohort_rows`` count."""
        rows = self.clean.select(
            *IDS, "procedure_date", "joint_type", AGE, BMI, READMITTED
        )
        return get_first_per_key(
            rows, ["patient_id"], -col(READMITTED), [BMI, AGE], "cohort_rows"
        )
