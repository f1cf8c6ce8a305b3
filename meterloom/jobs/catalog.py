"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from meterloom.jobs import (
    archive,
    cleaning,
    grid,
    history,
    integration,
    learning,
    live,
    network,
    quality,
    scan,
    scheduled,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    archive,
    scan,
    integration,
    quality,
    cleaning,
    scheduled,
    history,
    grid,
    network,
    live,
    learning,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module that take a ``spark`` parameter, in definition order."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(job).parameters
    }


# Jobs that require only a Spark session and the input table directory.
JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
