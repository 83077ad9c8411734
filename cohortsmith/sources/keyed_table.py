"""A versioned Parquet table that supports upserts by key without a full rewrite (merge-on-read).

Each version is a subfolder holding either a full snapshot or a change set with only the rows of
the changed keys. A version is committed once its write completes, so an interrupted write leaves
the previous version readable and can be retried. Concurrent writers are not supported.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortsmith.operators.joins import (
    attach,
    with_partner,
    anti_join_batch,
    without_partner,
)
from cohortsmith.operators.key_filter import build_key_filter
from cohortsmith.operators.skew import can_broadcast_keys, is_broadcastable
from cohortsmith.storage import Folder

_VERSION_NAME = re.compile(r"(\d{10})-(changes|snapshot)")


class _Part(NamedTuple):
    version: int
    is_snapshot: bool
    folder: Folder


class KeyedTable:
    """A table in which an upsert replaces all rows for a key. Null is treated as a regular key.

    ``sort_snapshots`` adds a shuffle to each snapshot write, but lets selective key lookups skip
    most of the data.
    """

    def __init__(
        self,
        folder: Folder,
        key: str,
        changes_per_snapshot: int = 16,
        sort_snapshots: bool = False,
    ):
        self.folder = folder
        self.key = key
        self.changes_per_snapshot = changes_per_snapshot
        self.sort_snapshots = sort_snapshots

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if nothing has been written."""
        return next(
            (part.version for part in self._parts() if part.folder.has_table()), None
        )

    @property
    def next_version(self) -> int:
        """The version number to use for the next update."""
        version = self.version
        return 0 if version is None else version + 1

    @property
    def stamp(self) -> str | None:
        """The input fingerprint that ``replace`` recorded with the latest snapshot."""
        snapshot, _ = self._state()
        return snapshot and snapshot.folder.table_stamp()

    def read(self, version: int | None = None, keys: Column | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest.

        ``keys`` is a selective predicate that references only the key column.
        """
        snapshot_df, change_parts = self._stored(version)
        snapshot_df = snapshot_df if keys is None else snapshot_df.where(keys)
        if not change_parts:
            return snapshot_df
        changes_df = self._read_changes(change_parts)
        changes_df = changes_df if keys is None else changes_df.where(keys)
        upserts_df = changes_df.where("_is_row")
        if len(change_parts) > 1:
            max_versions = changes_df.groupBy(self.key).agg(
                F.max("_version").alias("_newest")
            )
            max_versions = (
                max_versions
                if can_broadcast_keys(changes_df, self.key)
                else max_versions.hint("merge")
            )
            upserts_df = attach(upserts_df, max_versions, [self.key], match_nulls=True)
            upserts_df = upserts_df.where(col("_version") == col("_newest"))
        if keys is None:
            unchanged_df = anti_join_batch(
                snapshot_df, changes_df, self.key, match_nulls=True
            )
        else:
            shuffle = not can_broadcast_keys(changes_df, self.key)
            unchanged_df = without_partner(
                snapshot_df, changes_df, self.key, match_nulls=True, shuffle=shuffle
            )
        return unchanged_df.union(upserts_df.select(*snapshot_df.columns))

    def read_around(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return a superset of the rows whose keys are in the materialized ``keys_df``."""
        if is_broadcastable(self.read_unresolved(version)):
            return self.read(version)
        return self.read(version, build_key_filter(keys_df, self.key))

    def look_up(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return exactly the rows whose keys are in the materialized ``keys_df``."""
        candidates_df = self.read_around(keys_df, version)
        shuffle = not can_broadcast_keys(keys_df, self.key)
        return with_partner(
            candidates_df, keys_df, self.key, match_nulls=True, shuffle=shuffle
        )

    def read_unresolved(self, version: int | None = None) -> DataFrame:
        """Union the snapshot and its changes. Avoids a join but may include superseded rows."""
        snapshot_df, change_parts = self._stored(version)
        if not change_parts:
            return snapshot_df
        return snapshot_df.union(
            self._read_changes(change_parts)
            .where("_is_row")
            .select(*snapshot_df.columns)
        )

    def update(
        self, version: int, df: DataFrame, keys: DataFrame | None = None
    ) -> bool:
        """Upsert ``df`` as a new version, replacing all existing rows for its keys.

        Keys that are in ``keys`` but not in ``df`` are deleted. The update is idempotent: if the
        version is already committed, nothing is written and False is returned.
        """
        snapshot, change_parts = self._state()
        if snapshot is None:
            self.replace(version, df)
            return True
        if version <= max(part.version for part in [snapshot, *change_parts]):
            return False
        changes_df = df.withColumn("_is_row", lit(True))
        if keys is not None:
            tombstones_df = keys.select(self.key, lit(False).alias("_is_row"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", lit(version).cast("bigint"))
        self._part_folder(version, "changes").write_table(changes_df)
        if len(change_parts) + 1 >= self.changes_per_snapshot:
            self.replace(version, self.read(version), self.stamp)
        return True

    def replace(
        self,
        version: int,
        df: DataFrame,
        stamp: str | None = None,
        sort_later: bool = False,
    ) -> None:
        """Write ``df`` as the full snapshot for ``version``, unless one is already committed.

        Sorting evaluates ``df`` twice. ``sort_later`` defers it to the next snapshot.
        """
        snapshot = self._part_folder(version, "snapshot")
        if self.sort_snapshots and not sort_later:
            # The hash lets the rows of a hot key span several files.
            df = df.orderBy(self.key, F.hash(*df.columns))
        if not snapshot.has_table():
            snapshot.write_table(df, stamp=stamp)

    @staticmethod
    def replace_routed(
        folder: Folder, names: Sequence[str], version: int, df: DataFrame
    ) -> None:
        """Write a snapshot for several tables under ``folder`` in a single pass over ``df``.

        Each table gets the rows whose ``route`` matches its name. Sorting is deferred to the
        table's next snapshot.
        """
        folder.write_routed(df, names, within=_part_name(version, "snapshot"))

    def withdraw(self, version: int) -> None:
        """Roll back ``version`` and all later versions, archiving them so they can be rewritten."""
        for part in self._parts():
            if part.version >= version:
                part.folder.set_aside()

    def written_after(self, version: int) -> DataFrame:
        """Return all rows upserted after ``version``, including superseded ones."""
        return self._changes_after(version).where("_is_row").drop("_is_row", "_version")

    def keys_changed_after(self, version: int) -> DataFrame:
        """Return the keys upserted or deleted after ``version``, possibly with duplicates."""
        return self._changes_after(version).select(self.key)

    def obsolete_folders(self, keep_from: int) -> list[Folder]:
        """List the folders that can be expired while retaining versions from ``keep_from`` on."""
        snapshot, _ = self._state(keep_from)
        min_retained_version = snapshot.version if snapshot else 0
        return [
            part.folder for part in self._parts() if part.version < min_retained_version
        ]

    def _changes_after(self, version: int) -> DataFrame:
        later_parts = [
            part
            for part in self._parts()
            if part.version > version and not part.is_snapshot
        ]
        change_parts = [part for part in later_parts if part.folder.has_table()]
        if not change_parts:
            return self.read().withColumn("_is_row", lit(True)).where(lit(False))
        return self._read_changes(change_parts)

    def _stored(self, version: int | None) -> tuple[DataFrame, list[_Part]]:
        snapshot, change_parts = self._state(version)
        if snapshot is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder.path}")
        return snapshot.folder.read_table(), change_parts

    def _state(self, version: int | None = None) -> tuple[_Part | None, list[_Part]]:
        """Return the latest committed snapshot and its later change sets as of ``version``."""
        change_parts = []
        for part in self._parts():
            if (version is None or part.version <= version) and part.folder.has_table():
                if part.is_snapshot:
                    return part, change_parts
                change_parts.append(part)
        return None, change_parts

    def _parts(self) -> list[_Part]:
        """List the parts by descending version, with a version's snapshot before its changes."""
        matches = filter(
            None, map(_VERSION_NAME.fullmatch, reversed(self.folder.names()))
        )
        return [
            _Part(int(m[1]), m[2] == "snapshot", self.folder / m[0]) for m in matches
        ]

    def _part_folder(self, version: int, kind: str) -> Folder:
        return self.folder / _part_name(version, kind)

    def _read_changes(self, change_parts: list[_Part]) -> DataFrame:
        reader = self.folder.spark.read.schema(change_parts[0].folder.table_schema())
        return reader.parquet(*[part.folder.path for part in change_parts])


def _part_name(version: int, kind: str) -> str:
    return f"{version:010d}-{kind}"
