"""Value transformations: numeric cleaning, category recoding and overrides."""

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from cohortsmith.functions.numeric import finite_or_null, sentinel_to_null
from cohortsmith.functions.text import map_code_to_label
from cohortsmith.operators.columns import require_columns
from cohortsmith.operators.joins import attach, left_join_with_prefilter


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite_or_null(col(name)) for name in float_cols})


def nullify_sentinel(
    df: DataFrame, columns: Sequence[str], sentinel: float
) -> DataFrame:
    """Replace the missing-value sentinel with null in the given columns."""
    require_columns(df, columns)
    return df.withColumns(
        {name: sentinel_to_null(col(name), sentinel) for name in columns}
    )


def recode(
    df: DataFrame, source_col: str, target_col: str, labels: Mapping[object, str]
) -> DataFrame:
    """Replace a coded column with its labels, keeping unmapped codes as strings."""
    require_columns(df, [source_col])
    code = col(source_col)
    recoded_df = df.withColumn(
        target_col, coalesce(map_code_to_label(code, labels), code.cast("string"))
    )
    return recoded_df if source_col == target_col else recoded_df.drop(source_col)


def label_from_table(
    df: DataFrame,
    mapping_df: DataFrame,
    source_col: str,
    target_col: str,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Add a label column by looking up each ``source_col`` code in a mapping table.

    ``mapping_df`` has one ``mapped_label`` per ``source_column`` and ``raw_code``. Unmapped codes
    yield null, or the code as a string if ``keep_unmapped`` is set.
    """
    labels_df = mapping_df.where(col("source_column") == source_col).select(
        col("raw_code").alias("_code"), col("mapped_label").alias("_label")
    )
    joined_df = attach(
        df.withColumn("_code", col(source_col).cast("string")), labels_df, ["_code"]
    )
    label = coalesce("_label", "_code") if keep_unmapped else col("_label")
    return joined_df.withColumn(target_col, label).drop("_code", "_label")


def override_where(
    df: DataFrame,
    condition: Column | Mapping[str, object],
    values: Mapping[str, object],
) -> DataFrame:
    """Set columns to literal values in rows matching a predicate or a column-to-value mapping."""
    require_columns(df, values)
    if not isinstance(condition, Column):
        condition = reduce(
            operator.and_, [col(name) == value for name, value in condition.items()]
        )
    return df.withColumns(
        {
            name: when(condition, lit(value)).otherwise(col(name))
            for name, value in values.items()
        }
    )


def apply_cell_overrides(
    df: DataFrame,
    overrides_df: DataFrame,
    join_key: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    is_materialized: bool = False,
) -> DataFrame:
    """Apply cell-level overrides from a table and count them per row in ``overridden_cells``.

    Each override has a ``join_key`` value, a ``column_name`` and a nullable ``new_value``. The
    latest override for each cell, i.e. the greatest by ``order_by``, is applied. Overrides for
    columns outside ``columns`` are ignored. If ``is_materialized`` is set, ``df`` is scanned twice
    to avoid shuffling rows that have no override.
    """
    require_columns(df, [join_key, *columns])
    override_struct = struct(*order_by, "new_value")
    override_cols = {name: f"_entry_{name}" for name in columns}
    latest_override_exprs = [
        F.max(when(col("column_name") == name, override_struct)).alias(override_col)
        for name, override_col in override_cols.items()
    ]
    applicable_df = overrides_df.where(col("column_name").isin(list(columns)))
    lookup_df = applicable_df.groupBy(join_key).agg(*latest_override_exprs)
    join = partial(attach, lookup=lookup_df, keys=[join_key], spread_nulls_by=columns)
    joined_df = (
        left_join_with_prefilter(df, lookup_df, join_key, join)
        if is_materialized
        else join(df)
    )
    updates = {
        name: when(isnull(override_col), col(name)).otherwise(
            col(override_col)["new_value"]
        )
        for name, override_col in override_cols.items()
    }
    override_count = sum(
        isnotnull(override_col).cast("bigint")
        for override_col in override_cols.values()
    )
    return joined_df.withColumns({**updates, "overridden_cells": override_count}).drop(
        *override_cols.values()
    )
