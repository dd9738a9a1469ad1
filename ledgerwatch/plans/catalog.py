"""Discover built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerwatch.plans import (
    evaluation,
    features,
    ledger,
    monitoring,
    profiling,
    scoring,
    streams,
    training,
    workflows,
)

Job = Callable[..., DataFrame]

_MODULES = (
    ledger,
    profiling,
    features,
    training,
    evaluation,
    scoring,
    monitoring,
    streams,
    workflows,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions whose first parameters are ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_tables(job: Job) -> bool:
    """Return whether the job accepts an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(job).parameters


def summary(function: Callable) -> str:
    """Return the first line of the function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
