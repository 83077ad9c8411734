"""Maintain per-group aggregates incrementally, without rescanning all rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortsmith.operators.quantiles import merge_counts, to_counts
from cohortsmith.sources.keyed_table import KeyedTable
from cohortsmith.storage import temporary_copy


@dataclass(frozen=True)
class RunningSummary:
    """An incremental aggregation of ``rows``, upserted by key, into ``counts`` and ``figures``.

    ``observe`` maps rows to the groups and values to count, and ``summarize`` computes the metrics
    in ``figures`` from the counts of complete groups. Counts are integers, so retracting superseded
    rows accumulates no rounding error, however long the stream runs.
    """

    rows: KeyedTable
    counts: KeyedTable
    figures: KeyedTable
    observe: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]

    def update(self, version: int, df: DataFrame, keys: DataFrame) -> None:
        """Replace the rows for ``keys`` with ``df`` and update the aggregates.

        ``keys`` must be a materialized batch. The update is idempotent.
        """
        prev_version = self.figures.version
        self.rows.update(version, df, keys)
        if prev_version is None:
            self.counts.update(
                version, merge_counts(to_counts(self.observe(self.rows.read())))
            )
            self.figures.update(version, self.summarize(self.counts.read()))
        elif prev_version < version:
            additions = to_counts(self.observe(self.rows.written_after(prev_version)))
            retractions = to_counts(
                self.observe(self.rows.look_up(keys, prev_version)), each=-1
            )
            with temporary_copy(
                merge_counts(additions, retractions), self.rows.folder.spark
            ) as deltas:
                changed_groups = deltas.select(self.counts.key).distinct()
                prev_counts = self.counts.look_up(changed_groups, prev_version)
                self.counts.update(
                    version, merge_counts(prev_counts, deltas), changed_groups
                )
                metrics = self.summarize(self.counts.written_after(prev_version))
                self.figures.update(version, metrics, changed_groups)
