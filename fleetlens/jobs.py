"""Discover the jobs defined in this package."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlens import plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return the public functions in ``plans`` and ``streaming`` whose first parameter is ``spark``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                takes_session = (
                    next(iter(inspect.signature(function).parameters), None) == "spark"
                )
                if (
                    takes_session
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def get_offline_jobs() -> dict[str, Job]:
    """Return the jobs that depend only on the input tables, not on the live registry."""
    return {
        name: job
        for name, job in get_all_jobs().items()
        if "registry" not in inspect.signature(job).parameters
    }


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]
