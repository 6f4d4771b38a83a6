"""Registry of the reports and jobs that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_AREAS = ("delivery", "tracker", "growth", "consolidation", "capital")
_MODULES = (
    *(f"plans.{area}.{kind}" for area in _AREAS for kind in ("reports", "jobs")),
    *(f"streaming.{area}" for area in ("delivery", "tracker", "consolidation")),
    *(f"models.{model}" for model in ("churn", "volume", "guidance", "profiles")),
)


def discover_queries() -> dict[str, Query]:
    """Find all reports and jobs: public functions that take ``(spark, data_dir, ...)``."""
    queries = {}
    for module in (import_module(f"tallybridge.{name}") for name in _MODULES):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and leading_params == ["spark", "data_dir"]:
                queries[name] = function
    return queries


def is_job(query: Query) -> bool:
    """Return whether the query is a job, which writes output tables, rather than a report."""
    return "output_dir" in inspect.signature(query).parameters
