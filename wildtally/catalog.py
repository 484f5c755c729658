"""Discover the jobs that run on a data folder and their reference SQL definitions."""

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from wildtally import plans, streaming

_PACKAGES = (plans, streaming)
_SHARED_SQL = Path(plans.__file__).with_name("shared_relations.sql")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``run_<name>(spark, data_dir, ...)`` function, keyed by job name."""
    registry = {}
    for package in _PACKAGES:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                if name.startswith("run_") and function.__module__ == module_info.name:
                    registry[name.removeprefix("run_")] = function
    return dict(sorted(registry.items()))


def sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB queries over a data folder's tables, keyed by job name.

    The queries are stored next to the job code and favour readability over speed. Tests compare them with the jobs.
    """
    package_dirs = (Path(package.__file__).parent for package in _PACKAGES)
    paths = sorted(
        path
        for package_dir in package_dirs
        for path in package_dir.rglob("*.sql")
        if path != _SHARED_SQL
    )
    return {
        path.stem: with_shared_relations(path.read_text(encoding="utf-8"))
        for path in paths
    }


def with_shared_relations(query: str) -> str:
    """Prefix ``query`` with the common table expressions shared by the SQL definitions."""
    return f"{_SHARED_SQL.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
