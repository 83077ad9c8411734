"""Build a consolidated cohort from historical data, hospital extracts, the feed and overrides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.operators.deduplicate import get_latest_version
from cohortsmith.operators.joins import anti_join_batch
from cohortsmith.plans.build import CohortBuild, Phase
from cohortsmith.plans.stages import (
    DELIVERY_ORDER,
    Cohort,
    label_codes,
    read_deliveries,
    read_procedures,
)
from cohortsmith.sources.extracts import split_lines
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import materialize, output_folder


class ConsolidatedBuild(CohortBuild):
    """A cohort build with an initial ingestion phase that combines procedures from all sources."""

    def sources(self) -> list[str]:
        return [*super().sources(), "extract_lines", "feed", "manual_overrides"]

    def procedures(self) -> DataFrame:
        return self.read("procedures")

    def judge(self, features_df: DataFrame) -> Cohort:
        config = self.registry.config
        overrides_df = self.registry.read("manual_overrides")
        cohort = Cohort.of_features(features_df, config, overrides_df, is_stored=True)
        df = cohort.flagged(self.fences).rows
        provenance_cols = ["origin", "overridden_cells"]
        return Cohort(
            df.select(*df.drop(*provenance_cols).columns, *provenance_cols), config
        )

    def phases(self) -> list[Phase]:
        config = self.registry.config
        deliveries_df = read_deliveries(self.registry)
        line_dfs = split_lines(self.registry.read("extract_lines"), config.extracts)
        has_id = isnotnull("procedure_id")
        ingestion_phase = self.phase_of(
            procedures=lambda: consolidate(
                stored=read_procedures(self.registry),
                extract=label_codes(line_dfs["loaded"], config),
                feed=get_latest_version(
                    deliveries_df.where(has_id), ["procedure_id"], DELIVERY_ORDER
                ),
            ),
            rejected_lines=lambda: line_dfs["rejected"],
            rejected_deliveries=lambda: deliveries_df.where(~has_id).distinct(),
        )
        return [ingestion_phase, *super().phases()]


def consolidate(stored: DataFrame, extract: DataFrame, feed: DataFrame) -> DataFrame:
    """Keep all rows from the highest-priority source for each procedure ID, tagged with ``origin``.

    Precedence is ``feed``, then ``extract``, then ``stored``. All rows with a null ID are kept.
    Stored rows that are not replaced are not shuffled.
    """
    source_dfs = {"stored": stored, "extract": extract, "feed": feed}
    stored, extract, feed = (
        df.select(*stored.columns, lit(name).alias("origin"))
        for name, df in source_dfs.items()
    )
    feed = materialize(feed)
    updates_df = materialize(anti_join_batch(extract, feed, "procedure_id")).union(feed)
    return anti_join_batch(stored, updates_df, "procedure_id").union(updates_df)


def consolidated_cohort_build(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build the clean cohort from all ingestion sources, including each row's origin.

    For each procedure, the latest feed delivery takes precedence, followed by hospital extracts and
    then historical data. Manual overrides replace those in the configuration. Writes the
    ``cohort_build`` outputs plus ``procedures``, ``rejected_lines`` and ``rejected_deliveries``.
    """
    out_folder = output_folder(spark, out_dir, "consolidated_cohort_build")
    build = ConsolidatedBuild(Registry(spark, data_dir, config), out_folder, resume)
    build.run()
    return build.read("clean")
