"""Registry of jobs that can be run by name."""

from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

# A job takes a session, its inputs and any additional options, and returns its main result.
Job = Callable[..., DataFrame]

_REGISTERED_JOBS: list[Job] = []


def job(function: Job) -> Job:
    """Register a function as a job so it can be run by name, e.g. from the CLI."""
    _REGISTERED_JOBS.append(function)
    return function


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        function.__name__: function
        for module in modules
        for function in _REGISTERED_JOBS
        if function.__module__ == module.__name__
    }
