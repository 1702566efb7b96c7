"""Registry of jobs by name, for the CLI and external schedulers."""

import inspect
import sys
from collections.abc import Callable
from types import ModuleType

from tastekin.plans import (
    dense,
    evaluation,
    file_reports,
    loading,
    maintenance,
    models,
    prediction,
    recommendation,
    reports,
    similarity,
    statistics,
)
from tastekin.streaming import loading as live_loading
from tastekin.streaming import ratings as live_ratings
from tastekin.streaming import serving


def _collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


# Jobs that take a SparkSession and raw file paths.
FILE_JOBS = _collect_public_functions(file_reports)
# Jobs that take a SparkSession and the input table directory.
TABLE_JOBS = _collect_public_functions(
    reports,
    loading,
    statistics,
    similarity,
    prediction,
    recommendation,
    dense,
    evaluation,
    models,
    maintenance,
    live_loading,
    live_ratings,
    serving,
)


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job's output with default arguments, or None if undefined."""
    return getattr(sys.modules[job.__module__], f"{job.__name__.upper()}_SQL", None)
