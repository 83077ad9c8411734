"""Helpers for validating, renaming and reshaping columns."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc_nulls_last, inline, lit, struct


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the columns {missing}; it has {df.columns}"
        )


def require_distinct_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, compared case-insensitively as in Spark."""
    counts = Counter(name.lower() for name in names)
    duplicates = sorted({name for name in names if counts[name.lower()] > 1})
    if duplicates:
        raise ValueError(f"More than one column would be named {duplicates}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Preserves column order."""
    require_columns(df, mapping)
    names = [mapping.get(name, name) for name in df.columns]
    require_distinct_names(names)
    return df.toDF(*names)


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot measures to long format with the ``keep`` columns, ``measure`` and ``value``."""
    return df.unpivot(list(keep), list(measures), "measure", "value")


def explode_variants(
    df: DataFrame, variants: Iterable[Mapping[str, object]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per variant, a mapping of names to expressions or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return df.select(*keep, inline(array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def preview(df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first rows deterministically by sorting on all columns, nulls last."""
    return df.orderBy(*[asc_nulls_last(name) for name in df.columns]).limit(limit)
