"""Jobs for ingesting hospital extract files and exporting the cohort."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cohortsmith.config import DEFAULT_CONFIG, Config
from cohortsmith.operators.columns import union_with_label
from cohortsmith.plans.stages import DURATION, Cohort
from cohortsmith.session import run_concurrently
from cohortsmith.sources.exports import write_csv
from cohortsmith.sources.extracts import (
    BAD_TYPE,
    LOADED,
    REJECTED_STATUSES,
    SKIPPED,
    ExtractLayout,
    validate_lines,
    misfit,
    read_lines,
    split_lines,
)
from cohortsmith.sources.keyed_table import KeyedTable
from cohortsmith.sources.registry import Registry
from cohortsmith.storage import Folder, output_folder

TYPE_ERROR_COUNTS = {
    "bad_dates": "procedure_date",
    "bad_codes": "joint_type_raw",
    "bad_durations": DURATION,
}


def extract_file_load(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load delimited hospital extracts and return each line's status, with typed values if loaded.

    Reads the registry's ``extract_lines`` table, or the text files under ``files_dir`` if given.
    Lines are upserted into the ``loaded`` and ``rejected`` keyed tables, and the result covers
    every file in those tables.
    """
    lines_df = _read_extract_lines(Registry(spark, data_dir, config), files_dir)
    out_folder = output_folder(spark, out_dir, "extract_file_load")
    loaded_df, rejected_df = load_extracts(lines_df, config.extracts, out_folder)
    loaded_df = loaded_df.select(
        "line_id", lit(LOADED).alias("status"), *config.extracts.columns
    )
    return loaded_df.unionByName(
        rejected_df.select("line_id", "status"), allowMissingColumns=True
    )


def load_extracts(
    lines_df: DataFrame, layout: ExtractLayout, folder: Folder
) -> list[DataFrame]:
    """Upsert lines into the ``loaded`` and ``rejected`` tables by file name and return both tables.

    Reloading a file replaces its previous rows, so loads are idempotent and a corrected file clears
    its rejected lines.
    """
    line_dfs = split_lines(lines_df, layout)

    def upsert_table(name: str) -> DataFrame:
        table = KeyedTable(folder / name, "file_name")
        table.update(
            table.next_version,
            line_dfs[name],
            keys=lines_df.select("file_name").distinct(),
        )
        return table.read()

    return run_concurrently(
        folder.spark, [partial(upsert_table, name) for name in line_dfs]
    )


def extract_file_audit(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    files_dir: str | None = None,
) -> DataFrame:
    """Return per-file counts of loadable lines, malformed lines and field type errors."""
    lines_df = _read_extract_lines(Registry(spark, data_dir, config), files_dir)
    status = col("status")
    statuses = (SKIPPED, LOADED, *REJECTED_STATUSES)
    lines_by_file = validate_lines(lines_df, config.extracts).groupBy("file_name")
    return lines_by_file.agg(
        count("*").alias("total_lines"),
        *[count_if(status == name).alias(f"{name}_lines") for name in statuses],
        *[
            count_if((status == BAD_TYPE) & misfit(column)).alias(name)
            for name, column in TYPE_ERROR_COUNTS.items()
        ],
        F.min(when(status.isin(REJECTED_STATUSES), col("line_no"))).alias(
            "first_bad_line"
        ),
    )


def cohort_export(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the clean cohort as ``parquet``, partitioned by joint type, and as ``csv``.

    Reads both exports back and returns their union, labeled by ``export_format``.
    """
    clean_df = Cohort.read(spark, data_dir, config).stored().flagged().clean
    out_folder = output_folder(spark, out_dir, "cohort_export")
    writers = {
        "parquet": partial(
            (out_folder / "parquet").write_table, clean_df, partition_by=["joint_type"]
        ),
        "csv": partial(write_csv, clean_df, out_folder / "csv"),
    }
    exported_dfs = run_concurrently(spark, list(writers.values()))
    return union_with_label("export_format", dict(zip(writers, exported_dfs)))


def _read_extract_lines(registry: Registry, files_dir: str | None) -> DataFrame:
    if files_dir is None:
        return registry.read("extract_lines")
    return read_lines(registry.spark, files_dir)
