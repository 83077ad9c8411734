"""Independent SQL reference implementations of the jobs under the default configuration.

The queries live alongside the jobs in ``plans/sql`` and ``streaming/sql``, one file per result.
They target DuckDB and favor clarity over performance. Tests compare each job with its reference
query. Queries refer to source tables by name and to other queries by file name.
"""

import re
from functools import cache
from importlib import resources

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")


def is_defined(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _files()


def build_query(name: str) -> str:
    """Build a self-contained query that includes its dependencies as common table expressions."""
    ctes = [
        f"{cte_name} AS (\n{_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_files()[name])
        if is_defined(table)
    ]
    all_deps = [dep for table in direct_deps for dep in _resolve_dependencies(table)]
    return list(dict.fromkeys([*all_deps, name]))


@cache
def _files() -> dict[str, str]:
    sql_dirs = [
        resources.files("cohortsmith") / package / "sql"
        for package in ("plans", "streaming")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }
