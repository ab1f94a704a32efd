"""Registry of all feed archive queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import queries as analytics
from playmart.learning import queries as learning
from playmart.normalized import queries as normalized
from playmart.plans import queries as plans
from playmart.quality import queries as quality
from playmart.reports import queries as reports
from playmart.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, normalized, warehouse, reports, quality, analytics, learning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
