"""Discovery of jobs that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from measurelake import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Find all public ``(spark, data_dir, ...)`` functions under ``plans`` and ``streaming``."""
    return {
        name: member
        for module in _iter_modules(streaming, plans)
        for name, member in vars(module).items()
        if _is_job(member) and member.__module__ == module.__name__
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _iter_modules(*packages: ModuleType) -> Iterator[ModuleType]:
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield import_module(module_info.name)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
