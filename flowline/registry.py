"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from flowline.plans.consumers import jobs as consumer_jobs
from flowline.plans.features import jobs as feature_jobs
from flowline.plans.lineage import jobs as lineage_jobs
from flowline.plans.models import jobs as model_jobs
from flowline.plans.orders import jobs as order_jobs
from flowline.plans.sensors import jobs as sensor_jobs
from flowline.plans.series import jobs as series_jobs
from flowline.streaming import jobs as stream_jobs

Job = Callable[..., DataFrame]

_MODULES = (
    order_jobs,
    sensor_jobs,
    series_jobs,
    feature_jobs,
    model_jobs,
    consumer_jobs,
    lineage_jobs,
    stream_jobs,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_MODULES)
