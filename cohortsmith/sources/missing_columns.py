"""Fail on Parquet files that are missing a declared column, which Spark would fill with nulls.

Spark's reader uses a column's default value for files that do not contain it. Setting a sentinel
marker as the default lets the executors detect those files on any storage backend.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    when,
)
from pyspark.sql.types import StructField, StructType

from cohortsmith.operators.columns import require_columns, union_all

# One marker per type, far outside the range of real data. Other types are checked in one file only.
MARKERS = {
    "string": "'\U0010ffff missing column'",
    "int": "-2147479673",
    "bigint": "-9223372036854719673L",
    "float": "-3.1967e38F",
    "double": "-1.719673e308D",
    "date": "DATE '+196730-01-01'",
    "timestamp": "TIMESTAMP '+196730-01-01 00:00:00Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+196730-01-01'",
}
_DEFAULT = "EXISTS_DEFAULT"


def require_columns_in_files(
    spark: SparkSession, path: str, schema: str, table: str
) -> None:
    """Raise an error naming the file if any file under ``path`` is missing a schema column.

    Footer statistics rule out the markers for files with all columns, so their rows are skipped.
    Spark does not use timestamp statistics, so those columns get a separate column-pruned scan.
    """
    marker_schema = with_markers(schema)
    inferred_df = spark.read.parquet(path)
    files = inferred_df.inputFiles()
    if len(files) == 1:
        require_columns(
            inferred_df, marker_schema.names, f"The file {files[0]} of {table}"
        )
        return
    df = spark.read.schema(marker_schema).parquet(path)
    file_path = col("_metadata.file_path")
    timestamp_fields = [
        f for f in marker_schema if f.dataType.simpleString().startswith("timestamp")
    ]
    field_groups = (
        timestamp_fields,
        [f for f in marker_schema if f not in timestamp_fields],
    )
    invalid_files = union_all(
        df.where(_has_marker(fields)).select(file_path) for fields in field_groups
    )
    if file := invalid_files.agg(F.min("file_path")).first()[0]:
        raise ValueError(
            df.where(file_path == file)
            .select(_missing_columns_message(marker_schema, table))
            .first()[0]
        )
    require_columns(inferred_df, marker_schema.names, f"A file of {table}")


def with_markers(schema: str) -> StructType:
    """Parse a DDL schema and set a marker as the default value of each supported column."""

    def add_marker(field: StructField) -> StructField:
        marker = MARKERS.get(field.dataType.simpleString())
        return StructField(
            field.name, field.dataType, metadata=marker and {_DEFAULT: marker}
        )

    return StructType([add_marker(field) for field in StructType.fromDDL(schema)])


def fail_on_markers(df: DataFrame, table: str) -> DataFrame:
    """Assert at runtime that a DataFrame or stream read using ``with_markers`` has no markers."""
    assertion = assert_true(
        ~_has_marker(df.schema), _missing_columns_message(df.schema, table)
    )
    columns_without_metadata = [
        col(name).alias(name, metadata={}) for name in df.columns
    ]
    return df.where(assertion.isNull()).select(*columns_without_metadata)


def _is_marker(fields: Iterable[StructField]) -> dict[str, Column]:
    marker_fields = [field for field in fields if _DEFAULT in field.metadata]
    return {
        f.name: col(f.name).eqNullSafe(expr(f.metadata[_DEFAULT]))
        for f in marker_fields
    }


def _has_marker(fields: Iterable[StructField]) -> Column:
    return reduce(operator.or_, _is_marker(fields).values(), lit(False))


def _missing_columns_message(marker_schema: StructType, table: str) -> Column:
    missing_names = [
        when(is_missing, name) for name, is_missing in _is_marker(marker_schema).items()
    ]
    format_args = ("_metadata.file_path", lit(table), concat_ws(", ", *missing_names))
    return format_string("The file %s of %s lacks the columns [%s]", *format_args)
