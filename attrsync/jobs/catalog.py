"""Look up jobs and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

AREAS = (
    "sync",
    "snapshots",
    "state",
    "loading",
    "payloads",
    "delivery",
    "audit",
    "bonuses",
    "reviews",
    "streams",
)

# A reference query declares its dependencies in a line such as ``-- uses: change_set, batches``.
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_area_jobs(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return an area's jobs, which are the public functions defined in its ``queries`` module."""
    module = import_module(f"{__package__}.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference query for a job with default settings, or None if it has no SQL equivalent.

    The query expects each input table to be registered as a view named after its role.
    """
    sql_files = {
        entry.name.removesuffix(".sql"): entry
        for area in AREAS
        for entry in files(f"{__package__}.{area}").iterdir()
        if entry.name.endswith(".sql")
    }
    if name not in sql_files:
        return None
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
