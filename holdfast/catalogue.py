"""Discovery and introspection of jobs that run on a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_NON_JOB_SUFFIXES = ("inputs", "sinks", "_sql")


def discover_jobs(package: ModuleType) -> dict[str, Job]:
    """Return the package's public functions that require exactly ``(spark, data_dir)``, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(package.__path__)
        if not info.name.endswith(_NON_JOB_SUFFIXES)
    )
    return {
        name: function
        for module in (
            import_module(f"{package.__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _get_required_arguments(function) == ["spark", "data_dir"]
    }


def accepts_argument(job: Job, arg_name: str) -> bool:
    """Check whether the job accepts an argument, e.g. ``output_dir`` for jobs that write their own output."""
    return arg_name in inspect.signature(job).parameters


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _get_required_arguments(job: Job) -> list[str]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
