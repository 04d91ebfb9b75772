"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from aislewatch.plans import (
    audience,
    brands,
    changelogs,
    charts,
    estimates,
    ingest,
    live_charts,
    live_tables,
    predictions,
    purchases,
    revisions,
    spend,
    windows,
)

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    charts,
    live_charts,
    revisions,
    windows,
    audience,
    purchases,
    spend,
    brands,
    changelogs,
    live_tables,
    estimates,
    predictions,
)


def discover_jobs() -> dict[str, Job]:
    """Return every public function in this package that takes ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_sql(job: Job) -> str | None:
    """Return a job's DuckDB reference query, or None if its result is nondeterministic or not expressible in SQL."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
