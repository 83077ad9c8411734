"""Incremental updates of stored tables from the feed of new and corrected procedure records."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    make_ym_interval,
    struct,
    to_date,
    trunc,
    when,
)

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.operators.columns import union_all
from cohortsmith.operators.deduplicate import get_latest_version
from cohortsmith.operators.joins import anti_join_batch, without_partner
from cohortsmith.operators.key_filter import build_key_filter
from cohortsmith.operators.outliers import Fences, compute_fences_from_distribution
from cohortsmith.operators.quantiles import VALUE, Distribution, merge_counts, to_counts
from cohortsmith.operators.skew import can_broadcast_keys
from cohortsmith.plans.stages import (
    DELIVERY_ORDER,
    IS_VALID,
    REPORTED_DURATION,
    TIE_BREAKERS,
    Cohort,
    cohort_sources,
    flag_durations,
    keep_latest,
    read_procedures,
    standardize,
)
from cohortsmith.session import run_concurrently
from cohortsmith.sources.keyed_table import KeyedTable
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import (
    Folder,
    materialize,
    output_folder,
    release,
    temporary_copy,
)

AS_DELIVERED = "as_delivered"


class ProcedureStore:
    """A procedures table that holds the latest delivered version of each procedure.

    Delivered rows keep their raw record in ``as_delivered`` so they can be standardized again.
    """

    def __init__(self, registry: Registry, folder: Folder):
        self.registry = registry
        self.table = KeyedTable(
            folder / "procedures", "procedure_id", sort_snapshots=True
        )
        self.rejected = KeyedTable(folder / "rejected_deliveries", "delivery_id")

    def take_in_history(self) -> None:
        """Load the registry's procedures, unless their files and the configuration are unchanged.

        Deliveries already applied to the table are preserved.
        """
        fingerprint = self.registry.fingerprint(["procedures"])
        if self.table.stamp == fingerprint:
            return
        if self.table.version is None:
            raw_df = self.registry.raw("feed").limit(0)
        else:
            raw_df = materialize(
                _filter_delivered(self.table.read()).select(f"{AS_DELIVERED}.*")
            )
        deliveries = self._standardize(raw_df)
        history_df = anti_join_batch(
            read_procedures(self.registry), deliveries, "procedure_id"
        )
        snapshot_df = history_df.unionByName(deliveries, allowMissingColumns=True)
        self.table.replace(
            self.table.next_version, snapshot_df, fingerprint, sort_later=True
        )
        release(raw_df)

    def apply(self, raw_df: DataFrame) -> None:
        """Upsert a batch of raw feed rows, rejecting those without a procedure id.

        A delivery only replaces an older one, so batches can be replayed or arrive out of order.
        """
        deliveries = self._standardize(raw_df)
        has_id = isnotnull("procedure_id")
        existing_df = _filter_delivered(
            self.table.read_around(deliveries.where(has_id))
        )
        existing_df = existing_df.select(
            "procedure_id", *DELIVERY_ORDER, lit(True).alias("stands")
        )
        candidates = deliveries.where(has_id).unionByName(
            existing_df, allowMissingColumns=True
        )
        latest_df = get_latest_version(
            candidates, ["procedure_id"], [*DELIVERY_ORDER, "stands"]
        )
        updates = {
            self.table: latest_df.where(isnull("stands")).drop("stands"),
            self.rejected: deliveries.where(~has_id)
            .select(f"{AS_DELIVERED}.*")
            .distinct(),
        }
        run_concurrently(
            self.registry.spark,
            [
                partial(table.update, table.next_version, df)
                for table, df in updates.items()
            ],
        )

    def procedures(
        self, version: int | None = None, id_filter: Column | None = None
    ) -> DataFrame:
        """Read the stored rows with their source ``delivery_id``, which is null for history.

        ``id_filter`` is a highly selective predicate that references only the procedure id.
        """
        return self.table.read(version, id_filter).drop("received_at", AS_DELIVERED)

    def _standardize(self, raw_df: DataFrame) -> DataFrame:
        df = raw_df.withColumn(AS_DELIVERED, struct(*raw_df.columns))
        return standardize(self.registry.normalize(df, "feed"), self.registry.config)


class StoredCohort:
    """Clean and quarantine tables maintained incrementally from a procedure store.

    A refresh filters every large table by the affected keys at scan time, so it shuffles only the
    rows of affected patients. Outlier bounds are computed from stored duration counts, which are
    updated with deltas. Writing the bounds is the last step and commits the version, so readers
    never see a partial refresh. The outlier flag is computed on read, so the bounds can change
    without rewriting unaffected rows.

    Sorting a table by key is only worth the shuffle when amortized over many small refreshes. A
    build therefore writes unsorted rows, which are sorted on the first compaction into a snapshot.
    """

    def __init__(self, registry: Registry, folder: Folder):
        self.registry = registry
        self.folder = folder
        self.store = ProcedureStore(registry, folder)
        self._clean = KeyedTable(folder / "clean", "patient_id", sort_snapshots=True)
        self._quarantine = KeyedTable(
            folder / "quarantine", "patient_id", sort_snapshots=True
        )
        self._durations = KeyedTable(folder / "duration_counts", VALUE)
        self._limits = KeyedTable(folder / "outlier_limits", "base_version")

    @property
    def version(self) -> int | None:
        """The latest committed version, or None before the first build."""
        return self._limits.version

    @property
    def base_version(self) -> int:
        """The version built from the current sources, with no deliveries applied."""
        return self._limits.read().first()["base_version"]

    def build(self) -> None:
        """Rebuild the procedure store and cohort from the registry's sources if they are stale.

        This happens on the first run and after any change to the configuration or source files.
        The next refresh then applies all current deliveries in the store.
        """
        # Compute the fingerprint first so the stored history is never older than it indicates.
        fingerprint = self.registry.fingerprint(cohort_sources(self.registry.config))
        self.store.take_in_history()
        if self._limits.stamp != fingerprint:
            self._build_from_sources(fingerprint)

    def refresh(self, raw_df: DataFrame) -> None:
        """Apply raw feed rows and recompute all patients affected since the last version."""
        self.build()
        self.store.apply(raw_df)
        base_version, store_version = self._limits.read()[
            "base_version", "store_version"
        ].first()
        spark = self.registry.spark
        with self._affected_since(store_version) as (is_affected, procedures):
            stored_df = union_all(
                table.read(self.version, is_affected) for table in self._sides
            )
            inputs = [
                keep_latest(procedures),
                stored_df.select("patient_id", REPORTED_DURATION),
            ]
            latest_df, old_df = run_concurrently(
                spark, [partial(materialize, df) for df in inputs]
            )

        new_df = Cohort.of_patients(latest_df, self.registry).stored().rows
        version = self._next_version()
        counts = merge_counts(
            self._durations.read(), _durations(new_df), _durations(old_df, each=-1)
        )
        writes = [
            partial(table.update, version, df, old_df)
            for table, df in self._split(new_df)
        ]
        run_concurrently(
            spark, [*writes, partial(self._durations.replace, version, counts)]
        )
        self._publish(
            version, self._limits.stamp, base_version, self.store.table.version
        )
        release(latest_df, old_df, new_df)

    def clean(self, version: int | None = None) -> DataFrame:
        """Read the clean rows and add the outlier flag."""
        return self._flagged(self._clean, version)

    def quarantine(self, version: int | None = None) -> DataFrame:
        """Read the quarantined rows and add the outlier flag."""
        return self._flagged(self._quarantine, version)

    def changes_since(self, version: int) -> DataFrame:
        """Return patients who entered or left the clean cohort, or whose procedure in it changed.

        ``version`` must not be older than ``base_version``.
        """
        changed_keys = self._clean.keys_changed_after(version)
        old_df = self._clean.look_up(changed_keys, version)
        if self._clean.version == self.version == version + 1:
            # A single committed update contains all current rows for the patients it affects.
            new_df = self._clean.written_after(version)
        else:
            new_df = self._clean.look_up(changed_keys, self.version)
        procedure_struct = struct("procedure_date", *TIE_BREAKERS)
        before_df, after_df = (
            df.select("patient_id", procedure_struct.alias(name)).distinct()
            for name, df in (("old", old_df), ("new", new_df))
        )
        change_type = (
            when(isnull("old"), "entered")
            .when(isnull("new"), "left")
            .when(col("old") != col("new"), "changed")
        )
        diff_df = before_df.join(after_df, "patient_id", "full").select(
            "patient_id",
            change_type.alias("change_type"),
            col("old.procedure_id").alias("old_procedure_id"),
            col("new.procedure_id").alias("new_procedure_id"),
        )
        return diff_df.where(isnotnull("change_type"))

    def _build_from_sources(self, stamp: str) -> None:
        # Before its first batch, the store contains exactly the standardized history.
        store_version = 0 if self.store.table.version == 0 else None
        cohort_df = Cohort.of(
            self.registry, {"procedures": self._operations(store_version)}
        ).rows
        routed_df = cohort_df.withColumn(
            "route", when(col(IS_VALID), "clean").otherwise("quarantine")
        )
        version = self._next_version()
        table_names = ["clean", "quarantine"]
        KeyedTable.replace_routed(
            self.folder, table_names, version, routed_df.drop(IS_VALID)
        )
        counts = merge_counts(
            *(_durations(table.read(version)) for table in self._sides)
        )
        self._durations.replace(version, counts)
        self._publish(version, stamp, base_version=version, store_version=store_version)

    def _operations(
        self, store_version: int | None, id_filter: Column | None = None
    ) -> DataFrame:
        """Read the procedures as of ``store_version``, or only the history if it is None."""
        if store_version is not None:
            return self.store.procedures(store_version, id_filter).drop("delivery_id")
        history_df = read_procedures(self.registry)
        return history_df if id_filter is None else history_df.where(id_filter)

    @contextmanager
    def _affected_since(
        self, store_version: int | None
    ) -> Iterator[tuple[Column, DataFrame]]:
        """Yield a predicate for affected patients, along with their current procedures.

        It matches every patient who had a procedure delivered or reassigned to another patient.
        A few false positives are possible, but recomputing their rows leaves them unchanged.
        """
        table, key = self.store.table, "procedure_id"
        if store_version is None:
            deliveries = _filter_delivered(table.read_unresolved()).drop(AS_DELIVERED)
        else:
            deliveries = table.written_after(store_version).drop(AS_DELIVERED)
        # A single batch stores at most one delivery per procedure, so it needs no deduplication.
        is_single_batch = store_version == table.version - 1
        latest_df = (
            deliveries
            if is_single_batch
            else get_latest_version(deliveries, [key], DELIVERY_ORDER)
        )
        spark = self.registry.spark
        is_candidate = build_key_filter(deliveries, key)
        with temporary_copy(
            self._operations(store_version, is_candidate), spark
        ) as candidates:
            patients = union_all(
                df.select("patient_id") for df in (deliveries, candidates)
            )
            is_affected = build_key_filter(patients, "patient_id")
            unchanged_df = self._operations(store_version).where(
                is_affected & ~is_candidate
            )
            needs_shuffle = not can_broadcast_keys(deliveries, key)
            unmatched_df = without_partner(
                candidates, deliveries, key, shuffle=needs_shuffle
            )
            yield is_affected, union_all(
                [unchanged_df, unmatched_df, latest_df.select(*unchanged_df.columns)]
            )

    def _next_version(self) -> int:
        """Return the next version, discarding any uncommitted writes from an interrupted run."""
        version = self._limits.next_version
        for table in (*self._sides, self._durations):
            table.withdraw(version)
        return version

    def _publish(
        self, version: int, stamp: str, base_version: int, store_version: int | None
    ) -> None:
        durations = Distribution(self._durations.read(version), by=[])
        lineage = {"base_version": base_version, "store_version": store_version}
        bounds_df = compute_fences_from_distribution(
            durations, self.registry.config.iqr_factor
        ).withColumns(
            {name: lit(value).cast("bigint") for name, value in lineage.items()}
        )
        self._limits.replace(version, bounds_df, stamp)

    def _split(self, df: DataFrame) -> list[tuple[KeyedTable, DataFrame]]:
        routes = zip(self._sides, (col(IS_VALID), ~col(IS_VALID)))
        return [
            (table, df.where(predicate).drop(IS_VALID)) for table, predicate in routes
        ]

    @property
    def _sides(self) -> tuple[KeyedTable, KeyedTable]:
        return self._clean, self._quarantine

    def _flagged(self, table: KeyedTable, version: int | None) -> DataFrame:
        version = self.version if version is None else version
        fences = Fences.from_table(self._limits.read(version))
        return flag_durations(table.read(version), fences).drop(REPORTED_DURATION)


def procedure_upsert(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the feed in batches by calendar month of receipt and return the stored procedures.

    ``delivery_id`` identifies each row's source delivery. Maintains the keyed tables ``procedures``
    and ``rejected_deliveries``. A rerun also picks up changes to the history or configuration.
    """
    registry = Registry(spark, data_dir, config)
    store = ProcedureStore(registry, output_folder(spark, out_dir, "procedure_upsert"))
    store.take_in_history()
    feed_df = registry.raw("feed")
    month = trunc(to_date("received_at"), "month").cast("string")
    # Collect only the distinct months. The timestamp range filter is pushed down to the scan.
    for (month_start,) in sorted(feed_df.select(month).distinct().collect()):
        start = lit(month_start).cast("timestamp_ntz")
        end = start + make_ym_interval(months=lit(1))
        store.apply(
            feed_df.where((col("received_at") >= start) & (col("received_at") < end))
        )
    return store.procedures()


def cohort_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the feed and return the stored clean cohort. The result matches a full rebuild.

    The cohort is built first if it is missing from ``out_dir`` or its sources or settings changed.
    Otherwise, only affected patients are recomputed.
    """
    out_folder = output_folder(spark, out_dir, "cohort_incremental_refresh")
    return _apply_feed(Registry(spark, data_dir, config), out_folder).clean()


def cohort_refresh_changes(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the feed and return patients who entered, left or changed in the stored clean cohort.

    Changes are always relative to the cohort built from the sources alone, even on a rerun.
    """
    out_folder = output_folder(spark, out_dir, "cohort_refresh_changes")
    cohort = _apply_feed(Registry(spark, data_dir, config), out_folder)
    return cohort.changes_since(cohort.base_version)


def _apply_feed(registry: Registry, folder: Folder) -> StoredCohort:
    cohort = StoredCohort(registry, folder)
    cohort.refresh(registry.raw("feed"))
    return cohort


def _filter_delivered(stored_df: DataFrame) -> DataFrame:
    return stored_df.where(isnotnull("delivery_id"))


def _durations(df: DataFrame, each: int = 1) -> DataFrame:
    return to_counts(df.select(col(REPORTED_DURATION).alias(VALUE)).dropna(), each)
