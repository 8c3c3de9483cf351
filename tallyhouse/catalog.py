"""Registry of the queries that can run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import queries as analytics
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and "data_dir" in inspect.signature(function).parameters
    if not name.startswith("_")
}
