"""Job discovery, and loading of the reference SQL that defines expected job results."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from weekbeat import plans, streaming

Job = Callable[..., DataFrame]

_PACKAGES = (plans, streaming)


@cache
def all_jobs() -> dict[str, Job]:
    """Return all job entry points by name. An entry point is a function named after its module."""
    jobs = {}
    for package in _PACKAGES:
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            name = module.name.rpartition(".")[2]
            if job := getattr(importlib.import_module(module.name), name, None):
                jobs[name] = job
    return jobs


@cache
def _sql_files() -> dict[str, Path]:
    package_dirs = (Path(package.__file__).parent for package in _PACKAGES)
    return {
        file.stem: file
        for package_dir in package_dirs
        for file in package_dir.rglob("*.sql")
    }


def load_reference_sql(name: str) -> str | None:
    """Load the DuckDB reference SQL for a job with default parameters, or None if it has none.

    Each ``${other}`` placeholder is expanded recursively to the query in ``other.sql``.
    """
    if name not in _sql_files():
        return None
    template = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_reference_sql(match[1]), template)
