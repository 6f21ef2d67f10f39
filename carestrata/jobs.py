"""Registry of jobs by name. A job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from carestrata.analytics import jobs as analytics
from carestrata.history import jobs as history
from carestrata.models import jobs as models
from carestrata.plans import jobs as plans
from carestrata.previews import cleaning, loading
from carestrata.quality import jobs as quality
from carestrata.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        streaming,
        analytics,
        history,
        quality,
        models,
        loading,
        cleaning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
