"""Job discovery. A job is a public function with signature ``(spark, data_dir, ...)`` in one of the job packages."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "ingest",
    "catalog",
    "reports",
    "streaming",
    "network",
    "models",
)

Job = Callable[..., DataFrame]


def _is_job(candidate: object) -> bool:
    return (
        inspect.isfunction(candidate)
        and not candidate.__name__.startswith(("_", "load_"))
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "data_dir"]
    )


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, _is_job)
        if job.__module__ == module.__name__
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"reelwright.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs
