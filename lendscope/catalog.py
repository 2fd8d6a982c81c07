"""Look up queries, and the reference SQL they are tested against, by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages
from types import ModuleType

from pyspark.sql import DataFrame

from lendscope import plans, streaming

QueryFunction = Callable[..., DataFrame]

JOB_PACKAGES = (plans, streaming)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_module_queries(module: ModuleType) -> dict[str, QueryFunction]:
    """Return the public functions a module defines. Each takes a session and a data directory."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_queries() -> dict[str, QueryFunction]:
    """Collect the queries from every ``queries`` module in the batch and streaming packages."""
    queries = {}
    for package in JOB_PACKAGES:
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            if module.name.endswith(".queries"):
                queries |= get_module_queries(import_module(module.name))
    return queries


def find_sql_files() -> dict[str, Path]:
    """Return the ``.sql`` files in the job packages, keyed by file stem."""
    package_dirs = (Path(package.__file__).parent for package in JOB_PACKAGES)
    return {
        path.stem: path for root in package_dirs for path in sorted(root.rglob("*.sql"))
    }


def build_reference_sql(name: str) -> str:
    """Build a self-contained DuckDB statement over views named after the input tables.

    Each SQL file declares its dependencies in a ``-- uses:`` line. They are prepended as
    common table expressions (CTEs).
    """
    sql_files = find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in (
            ",".join(_USES_PATTERN.findall(sql)).replace(",", " ").split()
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
