"""Discovery of jobs and their reference SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from turnout import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the public ``(spark, data_dir, ...)`` functions in ``turnout.plans`` and ``turnout.streaming`` by name."""
    return {
        name: job
        for module in _iter_job_modules()
        for name, job in find_module_jobs(module).items()
    }


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_sql_statements() -> dict[str, str]:
    """Return the DuckDB SQL for each job that has a matching upper-case constant in a ``_sql`` module."""
    jobs_by_name = jobs()
    return {
        name: vars(module)[name.upper()]
        for module in _iter_job_modules()
        for name in jobs_by_name
        if module.__name__.endswith("_sql") and name.upper() in vars(module)
    }


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)
