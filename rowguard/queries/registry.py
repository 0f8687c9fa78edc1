"""Registry for looking up the built-in jobs and their SQL equivalents by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from rowguard.queries import (
    inbox,
    log,
    mining,
    policies,
    reads,
    rules,
    steps,
    streams,
    syncs,
    visibility,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (
        syncs,
        inbox,
        rules,
        policies,
        log,
        reads,
        visibility,
        streams,
        mining,
        steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def sql_of(job: Job) -> str | None:
    """Return the job's equivalent SQL query, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )
