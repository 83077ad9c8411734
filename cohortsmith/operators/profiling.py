"""Data profiling for raw sources: column statistics, duplicate keys and join key diagnostics."""

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    struct,
    translate,
    when,
)

from cohortsmith.functions.numeric import is_finite
from cohortsmith.functions.parsing import normalize_date_string, parse_date
from cohortsmith.functions.text import matches, normalize_key
from cohortsmith.operators.columns import explode_variants
from cohortsmith.operators.joins import attach, narrow_to, with_partner
from cohortsmith.operators.merge import count_rows_per_key
from cohortsmith.storage import materialize

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"


@dataclass(frozen=True)
class IdFormat:
    """An ID format consisting of a prefix followed by a fixed number of digits."""

    prefix: str
    digits: int

    def classify(self, value: Column) -> Column:
        """Classify as ``null``, ``fitting``, ``wider`` (only extra digits) or ``malformed``."""
        matches_pattern = matches(
            value, rf"^{re.escape(self.prefix)}\d{{{self.digits},}}$"
        )
        return (
            when(value.isNull(), "null")
            .when(~matches_pattern, "malformed")
            .when(length(value) == len(self.prefix) + self.digits, "fitting")
            .otherwise("wider")
        )

    def repair(self, value: Column) -> Column:
        """Normalize a string to the most likely well-formed ID, or null if none can be extracted.

        Handles leading whitespace, a different case or separator in the prefix, full-width digits,
        missing or extra leading zeros, and trailing characters after the number.
        """
        prefix_pattern = re.escape(self.prefix.rstrip(string.punctuation))
        pattern = rf"(?iU)\A\s*{prefix_pattern}[-_\s]*0*([0-9]+)"
        normalized = translate(value, _FULL_WIDTH_DIGITS, string.digits)
        number = nullif(regexp_extract(normalized, pattern, 1), lit(""))
        width = greatest(length(number), lit(self.digits))
        return concat(lit(self.prefix), lpad(number, width, "0"))


def audit_ids(df: DataFrame, formats: Mapping[str, IdFormat]) -> DataFrame:
    """Count the rows in each ``IdFormat.classify`` category per ID column, in one pass."""
    categories = ("null", "fitting", "wider", "malformed")
    classified = df.select(
        *[fmt.classify(col(c)).alias(c) for c, fmt in formats.items()]
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            *[
                count_if(col(name) == category).alias(f"{category}_rows")
                for category in categories
            ],
        )
        for name in formats
    ]
    return classified.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def profile_columns(
    df: DataFrame, date_formats: Mapping[str, Sequence[str]], sentinel: float
) -> DataFrame:
    """Compute each column's range and null, distinct, sentinel and invalid counts in one pass.

    ``date_formats`` maps string date columns to their formats. Sentinel counts and ranges apply
    only to double columns, and the range excludes the sentinel and non-finite values.
    """
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    variants = [
        {
            "position": position,
            "text": null_string if dtype == "double" else col(name).cast("string"),
            "number": col(name) if dtype == "double" else null_double,
        }
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    value_counts = (
        explode_variants(df, variants).groupBy("position", "text", "number").count()
    )
    all_positions = df.sparkSession.range(0, len(variants), numPartitions=1).toDF(
        "position"
    )
    value_counts = value_counts.unionByName(all_positions, allowMissingColumns=True)

    text = col("text")
    number = col("number")
    position = col("position")
    invalid_date_checks = [
        when(
            position == df.columns.index(name),
            parse_date(normalize_date_string(text, formats)).isNull(),
        )
        for name, formats in date_formats.items()
    ]
    is_invalid_date = text.isNotNull() & coalesce(*invalid_date_checks, lit(False))
    valid_number = when(is_finite(number) & (number != sentinel), number)
    profile = value_counts.groupBy("position").agg(
        _sum_where("count", lit(True)).alias("row_count"),
        _sum_where("count", text.isNull() & number.isNull()).alias("null_rows"),
        (count(text) + count(number)).alias("distinct_values"),
        _sum_where("count", number == sentinel).alias("sentinel_rows"),
        _sum_where("count", is_invalid_date | ~is_finite(number)).alias(
            "unreadable_rows"
        ),
        F.min(valid_number).alias("min_value"),
        F.max(valid_number).alias("max_value"),
    )
    column_name = lit(df.columns)[position.cast("int")]
    return profile.select(column_name.alias("column_name"), "*").drop("position")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find duplicate non-null keys and report how their rows differ.

    ``version_count`` is the number of distinct rows for a key, and ``differing_columns`` lists the
    columns with conflicting values. Comparisons are null-safe. Keys are counted first so that only
    the few rows with duplicate keys are compared in full.
    """
    value_cols = [name for name in df.columns if name != key]
    key_counts = df.groupBy(key).agg(count(key).alias("_rows"))
    duplicate_keys = materialize(key_counts.where(col("_rows") > 1).select(key))
    duplicate_rows = with_partner(df, duplicate_keys, key, salt=True)
    versions = duplicate_rows.groupBy(*df.columns).agg(count("*").alias("_copies"))

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    return versions.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("version_count"),
        concat_ws(",", *[when(has_conflict(c), c) for c in value_cols]).alias(
            "differing_columns"
        ),
    )


def diagnose_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    link: str,
    reverse_link: str | None = None,
) -> DataFrame:
    """Count the left rows by the outcome of matching their join key against the right table.

    The outcomes are ``null_key``, ``matched``, ``near_match`` (a match after normalizing both keys)
    and ``absent``. If ``reverse_link`` is given, the same pass also classifies the right rows.
    """
    links = {link: ("left_rows", "right_rows")}
    if reverse_link:
        links[reverse_link] = ("right_rows", "left_rows")
    key_counts = count_rows_per_key(left, right, key)
    normalized_counts = key_counts.groupBy(
        normalize_key(col("key_value")).alias("tidied")
    ).agg(
        F.sum("left_rows").alias("left_rows"),
        F.sum("right_rows").alias("right_rows"),
        *[
            _sum_where(source, col(target) > 0).alias(f"matched_{source}")
            for source, target in links.values()
        ],
    )
    has_key = isnotnull("tidied")
    results = []
    for name, (source, target) in links.items():
        unmatched = col(source) - col(f"matched_{source}")
        outcomes = {
            "null_key": _sum_where(source, ~has_key),
            "matched": _sum_where(f"matched_{source}", has_key),
            "near_match": _sum_where(unmatched, has_key & (col(target) > 0)),
            "absent": _sum_where(unmatched, has_key & (col(target) == 0)),
        }
        results += [
            struct(lit(name), lit(outcome), n) for outcome, n in outcomes.items()
        ]
    totals = normalized_counts.agg(array(*results).alias("results"))
    return totals.select(inline("results").alias("link", "outcome", "row_count"))


def suggest_key_corrections(
    tables: Mapping[str, DataFrame], key: str, id_format: IdFormat
) -> DataFrame:
    """Suggest corrections for malformed join keys that prevent matches between two named tables.

    Returns the ``source_table`` to correct, the ``key_value`` and its ``row_count``, the valid
    ``suggested_key``, and ``partner_rows``, the matches gained once both tables are corrected.
    """
    # Exploding a one-element array keeps the optimizer from repeating the repair in every filter.
    suggested_key = explode(array(id_format.repair(col(key)))).alias("suggested_key")
    left, right = (df.select(key, suggested_key) for df in tables.values())
    malformed_keys = materialize(
        left.union(right).where(col(key) != col("suggested_key"))
    )
    left, right = (
        narrow_to(df, malformed_keys, "suggested_key") for df in (left, right)
    )
    counts = count_rows_per_key(left, right, key)
    counts = materialize(
        counts.withColumn("suggested_key", id_format.repair(col("key_value")))
    )
    totals = counts.groupBy("suggested_key").agg(
        *[F.sum(name).alias(f"all_{name}") for name in ("left_rows", "right_rows")]
    )
    malformed_counts = counts.where(col("key_value") != col("suggested_key"))
    variants = [
        {
            "source_table": name,
            "key_value": col("key_value"),
            "row_count": col(source),
            "suggested_key": col("suggested_key"),
            "partner_rows": col(f"all_{target}") - col(target),
        }
        for name, (source, target) in zip(
            tables, permutations(["left_rows", "right_rows"])
        )
    ]
    suggestions = explode_variants(
        attach(malformed_counts, totals, ["suggested_key"]), variants
    )
    return suggestions.where((col("row_count") > 0) & (col("partner_rows") > 0))


def _sum_where(counts: Column | str, condition: Column) -> Column:
    counts = col(counts) if isinstance(counts, str) else counts
    return coalesce(F.sum(when(condition, counts)), lit(0))
