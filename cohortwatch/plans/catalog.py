"""Registry of warehouse jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortwatch.plans import (
    early_alert,
    evaluation,
    features,
    follow_up,
    intake,
    live,
    outreach,
    reports,
    scoring,
    training,
)

_MODULES = (
    intake,
    reports,
    features,
    training,
    early_alert,
    evaluation,
    outreach,
    scoring,
    follow_up,
    live,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def writes_files(name: str) -> bool:
    """Return whether the job accepts an ``output_dir`` to write files to."""
    return "output_dir" in inspect.signature(JOBS[name]).parameters


def supports_tuning(name: str) -> bool:
    """Return whether the job accepts a ``tune`` flag."""
    return "tune" in inspect.signature(JOBS[name]).parameters
