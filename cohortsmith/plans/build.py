"""End-to-end pipeline that builds the cohort, audit tables and report from three raw sources."""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from cohortsmith.config import (
    DEFAULT_CONFIG,
    Config,
    make_config,
    load_packaged_settings,
)
from cohortsmith.functions.parsing import parse_date
from cohortsmith.operators.columns import union_with_label, union_all
from cohortsmith.operators.merge import ledger
from cohortsmith.operators.outliers import Fences
from cohortsmith.operators.quantiles import Distribution
from cohortsmith.plans import reports
from cohortsmith.plans.cohort import audit_counts
from cohortsmith.plans.imputation import impute_quarantine
from cohortsmith.plans.outliers import select_duration_outliers
from cohortsmith.plans.stages import (
    AGE,
    BMI,
    DURATION,
    IS_VALID,
    READMITTED,
    REPORTED_DURATION,
    Cohort,
    cohort_sources,
    derive_measures,
    joint_types,
    keep_latest,
    merge_sources,
    read_procedures,
)
from cohortsmith.session import memoize, run_concurrently
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import Folder, output_folder

log = logging.getLogger(__name__)

PARTITIONING = {"scatter": ["joint_type"]}
ROUTES = ("clean", "quarantine")
SITE_CONFIG = make_config(**load_packaged_settings("site.yml"))


class Phase(NamedTuple):
    """Outputs that depend only on earlier phases, and a function that writes any subset of them."""

    outputs: Sequence[str]
    store: Callable[[Sequence[str]], object]


class CohortBuild:
    """A single run of the cohort build against an output directory.

    Each output is written as a table in a subdirectory of the same name. Downstream outputs read
    the persisted upstream tables, so each join and the validation run only once. Every table is
    tagged with a fingerprint of its configuration and source files, which determines whether a run
    with ``resume`` can reuse it. Outputs within a phase are written concurrently, at most
    ``at_once`` at a time.
    """

    def __init__(
        self,
        registry: Registry,
        folder: Folder,
        resume: bool = False,
        at_once: int | None = None,
    ):
        self.registry = registry
        self.folder = folder
        self.resume = resume
        self.at_once = at_once
        self._joints = joint_types(registry.config)

    def run(self, stop_after: str | None = None) -> dict[str, bool]:
        """Write outputs up to and including ``stop_after`` and return whether each was reused."""
        phases = self.phases()
        if stop_after is not None and not any(
            stop_after in phase.outputs for phase in phases
        ):
            raise ValueError(f"The build has no output named {stop_after!r}")
        reused: dict[str, bool] = {}
        for names, write_outputs in phases:
            if stop_after in names:
                names = names[: names.index(stop_after) + 1]
            reused |= {name: self._is_reusable(name) for name in names}
            if pending := [name for name in names if not reused[name]]:
                write_outputs(pending)
            for name in names:
                log.info(
                    "%s %s",
                    "Reused" if reused[name] else "Wrote",
                    (self.folder / name).path,
                )
            if stop_after in names:
                return reused
        markdown = reports.report_markdown(self.read("report_table"), self._joints)
        self.folder.write_text(reports.REPORT_FILE, markdown)
        return reused

    def read(self, output_name: str) -> DataFrame:
        """Read a previously written output table."""
        return (self.folder / output_name).read_table()

    def sources(self) -> list[str]:
        """Return the names of the source tables the build depends on."""
        return cohort_sources(self.registry.config)

    def procedures(self) -> DataFrame:
        """Return the standardized procedures used as the cohort's input."""
        return read_procedures(self.registry)

    def judge(self, features_df: DataFrame) -> Cohort:
        """Apply overrides to the feature rows, validate them and flag outliers."""
        return Cohort.of_features(features_df, self.registry.config).flagged(
            self.fences
        )

    @cached_property
    def fences(self) -> Fences:
        """Duration outlier bounds, computed over all merged rows."""
        return Fences.of(self.read("merged"), DURATION, self.registry.config.iqr_factor)

    def phases(self) -> list[Phase]:
        """Return the build phases in execution order."""
        config = self.registry.config
        read = self.read
        get_distribution = memoize(self._count_clean_measures)
        get_box_plot = memoize(
            lambda: reports.bmi_box_plot(read("clean"), get_distribution())
        )
        return [
            self.phase_of(latest=lambda: keep_latest(self.procedures())),
            Phase(["merged", "ledger"], self._store_merges),
            Phase(ROUTES, self._store_routes),
            self.phase_of(
                imputed=lambda: impute_quarantine(
                    read("quarantine"), get_distribution(), config
                ),
                audit_counts=self._audit_counts,
                outliers=lambda: select_duration_outliers(read("merged"), self.fences),
                summary=lambda: reports.summary_by_joint(get_distribution()),
                box_stats=lambda: get_box_plot().boxes(),
                box_fliers=lambda: get_box_plot().fliers(),
                scatter=lambda: reports.age_duration_points(read("clean")),
                density=lambda: reports.age_duration_grid(read("clean")),
            ),
            self.phase_of(
                report_table=lambda: reports.report_table(read("summary"), self._joints)
            ),
        ]

    def phase_of(self, **builders: Callable[[], DataFrame]) -> Phase:
        """Create a phase in which each output has its own query plan."""

        def write_output(name: str, fingerprint: str) -> None:
            (self.folder / name).write_table(
                builders[name](), PARTITIONING.get(name, ()), fingerprint
            )

        def write_outputs(names: Sequence[str]) -> None:
            writers = [partial(write_output, name, self._stamp) for name in names]
            run_concurrently(self.registry.spark, writers, self.at_once)

        return Phase(list(builders), write_outputs)

    def _store_merges(self, names: Sequence[str]) -> None:
        write_merged = partial((self.folder / "merged").write_table, stamp=self._stamp)
        latest_df = self.read("latest")
        write_last = write_merged if "merged" in names else None
        merges = merge_sources(
            latest_df, self.registry, store_each=True, write_last=write_last
        )
        if "ledger" in names:
            (self.folder / "ledger").write_table(ledger(merges), stamp=self._stamp)
        for merge in merges:
            merge.release()

    def _store_routes(self, names: Sequence[str]) -> None:
        df = self.judge(derive_measures(self.read("merged"), self.registry.config)).rows
        routed_df = df.withColumn(
            "route", when(col(IS_VALID), "clean").otherwise("quarantine")
        )
        self.folder.write_routed(
            routed_df.drop(IS_VALID, REPORTED_DURATION), names, self._stamp
        )

    def _count_clean_measures(self) -> Distribution:
        """Compute the value counts shared by the summary, box plots and imputation."""
        imputation = self.registry.config.imputation
        measures = dict.fromkeys([*reports.SUMMARY_COLUMNS, *imputation.targets])
        group_cols = dict.fromkeys(["joint_type", READMITTED, imputation.stratum])
        return Distribution.of_measures(
            self.read("clean"), list(measures), list(group_cols)
        )

    def _audit_counts(self) -> DataFrame:
        routed_df = union_with_label(
            "route", {name: self.read(name) for name in ROUTES}
        )
        validated_df = routed_df.withColumn(IS_VALID, col("route") == "clean")
        cohort = Cohort(validated_df, self.registry.config)
        return audit_counts(self.procedures(), self.read("latest"), cohort)

    def _is_reusable(self, output_name: str) -> bool:
        return self.resume and (self.folder / output_name).has_intact_table(self._stamp)

    @cached_property
    def _stamp(self) -> str:
        return self.registry.fingerprint(self.sources())


def cohort_build(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the full build, write all outputs and the report, and return the clean cohort.

    Rerunning overwrites the outputs. If ``resume`` is set, complete outputs built from the same
    sources and configuration are reused.
    """
    out_folder = output_folder(spark, out_dir, "cohort_build")
    build = CohortBuild(Registry(spark, data_dir, config), out_folder, resume)
    build.run()
    return build.read("clean")


def site_configured_build(
    spark: SparkSession,
    data_dir: str,
    config: Config = SITE_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Build with site-specific date formats and return every row with its route and parsed dates.

    Runs ``cohort_build`` with the settings in ``site.yml`` and writes the same outputs.
    Quarantined rows include their imputed BMI, with its provenance in ``bmi_source``, so a custom
    configuration must enable ``with_origin``.
    """
    out_folder = output_folder(spark, out_dir, "site_configured_build")
    clean_df = cohort_build(spark, data_dir, config, out_folder.path).withColumn(
        "bmi_source", lit("kept")
    )
    columns = [
        *("patient_id", "procedure_id", "hospital_id", "joint_type", "procedure_date"),
        *[
            parse_date(col(name)).alias(name)
            for name in ("birth_date", "readmission_date")
        ],
        *(AGE, BMI, "bmi_source", READMITTED),
    ]
    imputed_df = (out_folder / "imputed").read_table()
    return union_with_label(
        "route", {"clean": clean_df[columns], "quarantine": imputed_df[columns]}
    )


def cohort_build_restart(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
    stop_after: str = "ledger",
) -> DataFrame:
    """Simulate failure recovery by stopping a build of the six core tables and resuming it.

    Returns each table's row count and whether the resumed run reused it.
    """
    registry = Registry(spark, data_dir, config)
    out_folder = output_folder(spark, out_dir, "cohort_build_restart")
    CohortBuild(registry, out_folder, at_once=1).run(stop_after)
    resumed_build = CohortBuild(registry, out_folder, resume=True, at_once=1)
    return union_all(
        resumed_build.read(name).agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            lit(is_reused).alias("reused"),
        )
        for name, is_reused in resumed_build.run(stop_after="imputed").items()
    )
