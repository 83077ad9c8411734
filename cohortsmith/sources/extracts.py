"""Parse delimited text files into typed columns, tracking line numbers and rejection reasons.

Spark's CSV reader is not used because it trims, infers and drops data without reporting the line.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    url_decode,
    when,
    xxhash64,
)

from cohortsmith.functions.parsing import parse_as
from cohortsmith.operators.contract import data_type
from cohortsmith.operators.joins import attach
from cohortsmith.storage import Folder, materialize

SKIPPED = "skipped"
LOADED = "loaded"
BAD_FIELD_COUNT = "bad_field_count"
BAD_TYPE = "bad_type"
REJECTED_STATUSES = [BAD_FIELD_COUNT, BAD_TYPE]


@dataclass(frozen=True)
class ExtractLayout:
    """A file's schema: an ordered mapping of header names to types, plus standard column names."""

    separator: str
    fields: Mapping[str, str]
    standard_names: Mapping[str, str]

    def __post_init__(self):
        for type_name in self.fields.values():
            data_type(type_name)

    @property
    def header(self) -> str:
        """The header line."""
        return self.separator.join(self.fields)

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns."""
        return [self.standard_names.get(field, field) for field in self.fields]


def misfit(column: str) -> Column:
    """Return a column's type mismatch flag from the output of ``validate_lines``."""
    return col("misfits")[column]


def validate_lines(lines: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Parse ``line_text``, adding typed columns, ``status`` and the ``misfits`` mismatch flags.

    Empty and header lines are skipped wherever they appear. Fields are not unquoted or trimmed, and
    empty fields become null. The typed columns are only meaningful for loaded lines.
    """
    line = col("line_text")
    num_fields = len(layout.fields)
    # Exploding a one-element array keeps the optimizer from repeating the split for every field.
    fields = explode(array(split(line, re.escape(layout.separator), num_fields + 1)))
    raw_values = {
        name: get("_fields", index) for index, name in enumerate(layout.columns)
    }
    parsed_values = {
        name: when(text != "", parse_as(text, data_type(type_name)))
        for (name, text), type_name in zip(raw_values.items(), layout.fields.values())
    }
    type_mismatches = struct(
        *[((text != "") & isnull(c)).alias(c) for c, text in raw_values.items()]
    )
    status = (
        when(line.isin("", layout.header), SKIPPED)
        .when(size("_fields") != num_fields, BAD_FIELD_COUNT)
        .when(greatest(lit(False), *map(misfit, layout.columns)), BAD_TYPE)
        .otherwise(LOADED)
    )
    parsed_df = lines.withColumn("_fields", fields).withColumns(parsed_values)
    return (
        parsed_df.withColumn("misfits", type_mismatches)
        .withColumn("status", status)
        .drop("_fields")
    )


def split_lines(lines: DataFrame, layout: ExtractLayout) -> dict[str, DataFrame]:
    """Split lines into ``loaded`` (typed values) and ``rejected`` (raw text and status)."""
    validated_df = validate_lines(lines, layout)
    status = col("status")
    lineage_cols = ["line_id", "file_name", "line_no"]
    return {
        "loaded": validated_df.where(status == LOADED).select(
            *lineage_cols, *layout.columns
        ),
        "rejected": validated_df.where(status.isin(REJECTED_STATUSES)).select(
            *lineage_cols, "line_text", "status"
        ),
    }


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files recursively as ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    ``file_name`` is the path relative to ``folder``, and ``line_id`` is a hash of the file name and
    line number. Large files are still read in parallel: lines are numbered within each block, then
    offset by the cumulative line count of the preceding blocks.
    """
    # Materialize the nondeterministic positions so that both reads below see the same values.
    lines = materialize(
        spark.read.text(str(folder), recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    block_stats = lines.groupBy("file", "block").agg(
        F.min("position").alias("first_position"), count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file").orderBy("block")
    ) - col("lines")
    block_offsets = block_stats.select(
        "file",
        "block",
        _relative_path(Folder(spark, folder), col("file")).alias("file_name"),
        (lines_before + 1 - col("first_position")).alias("shift"),
    )
    line_no = col("position") + col("shift")
    return attach(lines, block_offsets, ["file", "block"]).select(
        xxhash64("file_name", line_no).alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        "line_text",
    )


def _relative_path(folder: Folder, uri: Column) -> Column:
    """Return a file's path relative to ``folder``, or its name if ``folder`` is the file itself."""
    depth = urlsplit(folder.uri()).path.count("/")
    encoded_path = regexp_extract(
        uri, f"^[^:]+:(?://[^/]*)?/(?:[^/]*/){{0,{depth}}}(.*)", 1
    )
    # Spark percent-encodes paths but leaves plus signs unescaped.
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
