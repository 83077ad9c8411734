"""Data contracts: declare validation rules and quarantine rows that fail them."""

import logging
import operator
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cohortsmith.functions.parsing import parse_as
from cohortsmith.functions.text import matches
from cohortsmith.operators.columns import require_columns, explode_variants

log = logging.getLogger(__name__)

# Type names supported in configuration.
DATA_TYPES = {
    "String": StringType(),
    "Float64": DoubleType(),
    "Int64": LongType(),
    "Date": DateType(),
    "Boolean": BooleanType(),
}

# Each check builds a predicate on non-null values from a column and its configured argument.
CHECKS = {
    "range": lambda value, limits: value.between(limits["min"], limits["max"]),
    "isin": lambda value, allowed: value.isin(list(allowed)),
    "regex": matches,
}

_FAILURE_COUNTS_SCHEMA = (
    "column_name string, check_name string,"
    " checked_rows bigint, failed_rows bigint, sole_failure_rows bigint"
)


def data_type(name: str) -> DataType:
    """Resolve a configured type name to its Spark type."""
    if name not in DATA_TYPES:
        raise ValueError(f"Unsupported type {name!r}; choose one of {list(DATA_TYPES)}")
    return DATA_TYPES[name]


class ValidationSplit(NamedTuple):
    """Valid and quarantined rows from contract validation, with the same schema."""

    clean: DataFrame
    quarantine: DataFrame


class Rule(NamedTuple):
    """A single validation check on a column. ``passes`` is never null."""

    column: str
    check: str
    passes: Column


@dataclass(frozen=True)
class ColumnContract:
    """A column's declared type, nullability and named checks."""

    name: str
    data_type: DataType
    nullable: bool
    checks: Mapping[str, Any]

    @classmethod
    def from_config(cls, name: str, config: Mapping[str, Any]) -> "ColumnContract":
        """Parse a config entry with ``dtype`` and optional ``nullable`` and ``checks``."""
        declared = config.get("checks") or {}
        checks = {
            check: argument for check, argument in declared.items() if check in CHECKS
        }
        for check in declared.keys() - checks.keys():
            log.warning("Ignoring the unknown check %r of column %s", check, name)
        if "range" in checks and not {"min", "max"} <= checks["range"].keys():
            raise ValueError(f"The range of column {name} needs both min and max")
        return cls(
            name, data_type(config["dtype"]), bool(config.get("nullable")), checks
        )

    def rules(self) -> list[Rule]:
        """Build the column's validation rules. A null value can fail only ``not_null``."""
        value = col(self.name)
        rules = (
            [] if self.nullable else [Rule(self.name, "not_null", value.isNotNull())]
        )
        for check, argument in self.checks.items():
            passes = coalesce(CHECKS[check](value, argument), lit(True))
            rules.append(Rule(self.name, check, passes))
        return rules


@dataclass(frozen=True)
class Contract:
    """Validation rules for a table. Undeclared columns are not validated."""

    columns: Mapping[str, ColumnContract]

    @classmethod
    def from_config(cls, config: Mapping[str, Mapping[str, Any]]) -> "Contract":
        """Build a contract from a mapping of column names to config entries."""
        return cls(
            {name: ColumnContract.from_config(name, config[name]) for name in config}
        )

    @property
    def schema(self) -> StructType:
        """The declared columns as a Spark schema."""
        declared = self.columns.values()
        return StructType(
            [StructField(c.name, c.data_type, c.nullable) for c in declared]
        )

    def argument_of(self, name: str, check: str) -> Any:
        """Return a column check's configured argument, such as its bounds or allowed values."""
        if name not in self.columns or check not in self.columns[name].checks:
            raise ValueError(
                f"This job needs a contract with a {check} check on {name}"
            )
        return self.columns[name].checks[check]

    def ranges(self) -> dict[str, tuple[float, float]]:
        """Return the inclusive ``(min, max)`` bounds of each column with a range check."""
        limits = {
            name: column.checks.get("range") for name, column in self.columns.items()
        }
        return {
            name: (bounds["min"], bounds["max"])
            for name, bounds in limits.items()
            if bounds
        }

    def only(self, names: Collection[str]) -> "Contract":
        """Return a contract restricted to the given columns."""
        return Contract(
            {name: column for name, column in self.columns.items() if name in names}
        )

    def without(self, names: Collection[str]) -> "Contract":
        """Return a contract excluding the given columns."""
        return self.only(self.columns.keys() - set(names))

    def rules(self) -> list[Rule]:
        """Return all rules in column order."""
        return [rule for column in self.columns.values() for rule in column.rules()]

    def is_valid(self) -> Column:
        """Return a non-null predicate that is true when a row passes every rule."""
        return reduce(operator.and_, [rule.passes for rule in self.rules()], lit(True))

    def failed_rules(self) -> Column:
        """Return each row's failed rules as an array of ``column:check`` strings."""
        names = [
            when(~rule.passes, f"{rule.column}:{rule.check}") for rule in self.rules()
        ]
        return array_compact(array(*names).cast("array<string>"))

    def blank_failures(self, df: DataFrame) -> DataFrame:
        """Replace values that fail any of their column's rules with null."""
        valid = {
            name: when(self.only([name]).is_valid(), col(name)) for name in self.columns
        }
        return df.withColumns(valid)

    def split(
        self, df: DataFrame, null_policy: Literal["pass", "drop"] = "pass"
    ) -> ValidationSplit:
        """Split a DataFrame into valid and quarantined rows.

        By default, nulls pass the checks on nullable columns and every row appears in exactly one
        output. With ``null_policy="drop"`` these checks are unknown, as in three-valued logic:
        an affected row that fails no other rule is dropped from both outputs.
        """
        if null_policy not in ("pass", "drop"):
            raise ValueError(f"Unknown null policy {null_policy!r}")
        require_columns(df, self.columns)
        is_valid = self.is_valid()
        clean_df = df.where(is_valid)
        if null_policy == "drop":
            not_null = [
                isnotnull(name)
                for name, column in self.columns.items()
                if column.checks
            ]
            clean_df = clean_df.where(reduce(operator.and_, not_null, lit(True)))
        return ValidationSplit(clean_df, df.where(~is_valid))

    def failure_counts(self, df: DataFrame) -> DataFrame:
        """Count the rows that fail each rule, and those that fail only that rule, in one pass."""
        require_columns(df, self.columns)
        rules = {f"fails_{index}": rule for index, rule in enumerate(self.rules())}
        if not rules:
            return df.sparkSession.createDataFrame([], _FAILURE_COUNTS_SCHEMA)
        flags_df = df.select(
            *[(~rule.passes).alias(flag) for flag, rule in rules.items()]
        )
        flags_df = flags_df.withColumn(
            "is_sole", sum(col(f).cast("int") for f in rules) == 1
        )
        totals_df = flags_df.agg(
            count("*").alias("checked_rows"),
            *[count_if(flag).alias(flag) for flag in rules],
            *[count_if(col(f) & col("is_sole")).alias(f"sole_{f}") for f in rules],
        )
        rule_metrics = [
            {
                "column_name": rule.column,
                "check_name": rule.check,
                "checked_rows": col("checked_rows"),
                "failed_rows": col(flag),
                "sole_failure_rows": col(f"sole_{flag}"),
            }
            for flag, rule in rules.items()
        ]
        return explode_variants(totals_df, rule_metrics)

    def attrition(self, df: DataFrame) -> DataFrame:
        """Apply rules column by column, counting entering, excluded and remaining rows per step."""
        require_columns(df, self.columns)
        steps = dict(enumerate(self.columns, start=1))
        failed_at = [
            when(~self.only([name]).is_valid(), step) for step, name in steps.items()
        ]
        last_step_df = df.select(
            coalesce(*failed_at, lit(len(steps) + 1)).alias("last_step")
        )
        counts = [
            count_if(col("last_step") > passed) for passed in range(len(steps) + 1)
        ]
        remaining = col("rows_left")
        step_metrics = [
            {
                "step": lit(step).cast("bigint"),
                "column_name": name,
                "entering_rows": remaining[step - 1],
                "excluded_rows": remaining[step - 1] - remaining[step],
                "remaining_rows": remaining[step],
            }
            for step, name in steps.items()
        ]
        return explode_variants(
            last_step_df.agg(array(*counts).alias("rows_left")), step_metrics
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast columns to their declared types. Values that cannot be converted become null."""
        require_columns(df, self.columns)
        string_columns = {
            name for name, type_name in df.dtypes if type_name == "string"
        }
        casts = {}
        for name, column in self.columns.items():
            value, dtype = col(name), column.data_type
            casts[name] = (
                parse_as(value, dtype)
                if name in string_columns
                else value.try_cast(dtype)
            )
        return df.withColumns(casts)
