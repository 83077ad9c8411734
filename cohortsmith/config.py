"""Job configuration: sources, value mappings, merge plans, validation rules and limits."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import Any

import yaml

from cohortsmith.functions.parsing import ISO_FORMAT, date_pattern
from cohortsmith.operators.contract import Contract
from cohortsmith.operators.impute import Fallback, require_fallback
from cohortsmith.operators.merge import MergeStep
from cohortsmith.operators.profiling import IdFormat
from cohortsmith.sources.extracts import ExtractLayout


@dataclass(frozen=True)
class SourceColumn:
    """A raw source column and the standard name that jobs use for it."""

    raw_name: str
    name: str
    type: str
    holds_date: bool = False


@dataclass(frozen=True)
class Source:
    """A source table definition. ``key`` is the raw name of its intended primary key."""

    table: str
    columns: tuple[SourceColumn, ...]
    key: str | None = None

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"`{column.raw_name}` {column.type}" for column in self.columns
        )

    @property
    def standard_names(self) -> dict[str, str]:
        """A mapping from raw column names to standard names."""
        return {column.raw_name: column.name for column in self.columns}


@dataclass(frozen=True)
class ValueMapping:
    """A code-to-label mapping and the target column that replaces the coded column."""

    target: str
    labels: Mapping[Any, str]


@dataclass(frozen=True)
class MergePlan:
    """A base source and the ordered merge steps to apply to it."""

    start: str
    steps: tuple[MergeStep, ...]


@dataclass(frozen=True)
class Override:
    """Column values to ``set`` on rows that match every value in ``where``."""

    where: Mapping[str, Any]
    set: Mapping[str, Any]


@dataclass(frozen=True)
class Imputation:
    """Imputation settings for quarantined rows; see ``impute_from_clean``."""

    targets: list[str]
    stratum: str
    fallback: Fallback
    with_origin: bool

    def __post_init__(self):
        require_fallback(self.fallback)


@dataclass(frozen=True)
class Streaming:
    """The micro-batch size limit and trigger interval."""

    max_bytes_per_batch: int
    interval: str | None


@dataclass(frozen=True)
class Config:
    """A validated configuration. ``registry.yml`` documents every setting."""

    sources: Mapping[str, Source]
    date_formats: Mapping[str, tuple[str, ...]]
    value_mappings: Mapping[str, ValueMapping]
    merge_plans: Mapping[str, MergePlan]
    operation_key: tuple[str, ...]
    unidentified_patient: str
    sentinel: float
    readmission_window_days: int
    iqr_factor: float
    outer_iqr_factor: float
    overrides: tuple[Override, ...]
    contracts: Mapping[str, Contract]
    id_formats: Mapping[str, IdFormat]
    imputation: Imputation
    extracts: ExtractLayout
    streaming: Streaming

    @property
    def cohort_contract(self) -> Contract:
        """The data contract that every row of the clean cohort must satisfy."""
        return self.contracts["cohort"]

    @property
    def fingerprint(self) -> str:
        """A hash of all settings, used to trace stored outputs back to their configuration."""
        return hashlib.sha256(repr(self).encode()).hexdigest()

    def date_formats_of(self, source: Source) -> dict[str, tuple[str, ...]]:
        """Return the accepted formats for each raw date column of a source."""
        names = [column.raw_name for column in source.columns if column.holds_date]
        return {name: self.date_formats.get(name, (ISO_FORMAT,)) for name in names}


def load_config(path: str | Path) -> Config:
    """Load a YAML file and merge its settings over the default configuration."""
    return make_config(**yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {})


def make_config(**changes: Any) -> Config:
    """Return the default configuration with the given sections overridden.

    Mapping sections are shallow-merged: each given entry replaces the default with the same key.
    """
    settings = load_packaged_settings("registry.yml")
    for section, change in changes.items():
        if section not in settings:
            raise ValueError(f"Unknown configuration section {section!r}")
        is_mapping = isinstance(settings[section], dict)
        settings[section] = {**settings[section], **change} if is_mapping else change
    return _parse(settings)


def load_packaged_settings(filename: str) -> dict[str, Any]:
    """Load a YAML configuration file bundled with the package."""
    return yaml.safe_load(
        resources.files("cohortsmith").joinpath(filename).read_text(encoding="utf-8")
    )


def _parse(settings: dict[str, Any]) -> Config:
    def parse_section(section, parse_entry):
        return {name: parse_entry(entry) for name, entry in settings[section].items()}

    sources = parse_section("sources", _parse_source)
    extracts = settings["extracts"]
    return Config(
        sources=sources,
        date_formats=_parse_date_formats(settings["date_formats"], sources),
        value_mappings=parse_section(
            "value_mappings", lambda entry: ValueMapping(**entry)
        ),
        merge_plans=parse_section("merge_plans", _parse_merge_plan),
        operation_key=tuple(settings["operation_key"]),
        unidentified_patient=settings["unidentified_patient"],
        sentinel=float(settings["sentinel"]),
        readmission_window_days=int(settings["readmission_window_days"]),
        iqr_factor=float(settings["iqr_factor"]),
        outer_iqr_factor=float(settings["outer_iqr_factor"]),
        overrides=tuple(Override(**entry) for entry in settings["overrides"]),
        contracts=parse_section("contracts", Contract.from_config),
        id_formats=parse_section("id_formats", lambda entry: IdFormat(**entry)),
        imputation=Imputation(**settings["imputation"]),
        extracts=ExtractLayout(
            extracts["separator"],
            extracts["fields"],
            sources[extracts["source"]].standard_names,
        ),
        streaming=Streaming(**settings["streaming"]),
    )


def _parse_source(entry: dict[str, Any]) -> Source:
    columns = tuple(
        SourceColumn(raw_name, **{"name": raw_name, **column})
        for raw_name, column in entry["columns"].items()
    )
    return Source(entry["table"], columns, entry.get("key"))


def _parse_date_formats(entries: dict[str, Any], sources: Mapping[str, Source]) -> dict:
    date_cols = {
        c.raw_name
        for source in sources.values()
        for c in source.columns
        if c.holds_date
    }
    formats = {
        c: (value,) if isinstance(value, str) else tuple(value)
        for c, value in entries.items()
    }
    for name, column_formats in formats.items():
        if name not in date_cols:
            raise ValueError(f"No source has a date column named {name!r}")
        for date_format in column_formats:
            date_pattern(date_format)
    return formats


def _parse_merge_plan(entry: dict[str, Any]) -> MergePlan:
    steps = (MergeStep(**step) for step in entry["steps"])
    return MergePlan(
        entry["start"], tuple(sorted(steps, key=lambda step: step.priority))
    )


DEFAULT_CONFIG = make_config()
