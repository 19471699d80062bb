"""Discovery of named queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from txguard.queries import (
    cases,
    features,
    ingest,
    preprocessing,
    scoring,
    serving,
    snapshots,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    features,
    snapshots,
    preprocessing,
    scoring,
    training,
    serving,
    cases,
    streams,
)
_USES_DIRECTIVE = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each query module, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_sql_files() -> dict[str, Path]:
    """Return SQL file paths keyed by name, including those used only as dependencies."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def resolve_sql_dependencies(name: str) -> dict[str, str]:
    """Return a statement and its transitive ``-- uses:`` dependencies in topological order."""
    sql = discover_sql_files()[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for directive in _USES_DIRECTIVE.findall(sql):
        for dependency in directive.split(", "):
            dependencies |= resolve_sql_dependencies(dependency)
    return {**dependencies, name: sql}


def build_reference_sql(name: str) -> str:
    """Build a self-contained DuckDB statement over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
