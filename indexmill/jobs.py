"""Job registry for the CLI, keyed by job name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import signature

from pyspark.sql import DataFrame

from indexmill.plans import (
    archives,
    audit,
    cleaning,
    files,
    history,
    landing,
    links,
    loading,
    models,
    quality,
    querying,
    refresh,
    repair,
    series,
    shop,
)
from indexmill.streaming import files as file_streams
from indexmill.streaming import rows as row_streams

# Listed in pipeline order. Each module declares its jobs in ``JOBS``.
MODULES = (
    refresh,
    links,
    archives,
    landing,
    files,
    cleaning,
    quality,
    loading,
    shop,
    audit,
    repair,
    querying,
    history,
    series,
    models,
    file_streams,
    row_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for module in MODULES for job in module.JOBS
}


def _get_required_parameters(job: Callable) -> list[str]:
    return [
        name
        for name, parameter in signature(job).parameters.items()
        if parameter.default is parameter.empty
    ]


# Jobs that require only a Spark session and a directory of input tables.
TABLE_JOBS = {
    name: job
    for name, job in JOBS.items()
    if _get_required_parameters(job) == ["spark", "tables_dir"]
}
