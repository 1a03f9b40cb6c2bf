"""Discover the jobs that read from a data directory and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattscreen.plans import (
    deliveries,
    deployment,
    exploration,
    forecasting,
    intervals,
    preparation,
    quality,
    residuals,
    risk,
    sampling,
    screening,
    sensitivity,
    updates,
    yearly,
)
from wattscreen.sources.warehouse import Warehouse

JOB_MODULES = (
    preparation,
    deliveries,
    quality,
    exploration,
    sampling,
    forecasting,
    intervals,
    risk,
    sensitivity,
    deployment,
    residuals,
    updates,
    yearly,
    screening,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose parameters start with ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def run_job(name: str, data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Run a job, writing to the warehouse. If it takes no ``output_dir``, publish its result under the job name."""
    job = discover_jobs()[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(warehouse.spark, data_dir, warehouse.root.path)
    return warehouse.table(name).publish(job(warehouse.spark, data_dir))
