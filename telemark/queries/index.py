"""Registry of predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from telemark.queries import (
    anomalies,
    assistant,
    cost,
    dashboards,
    findings,
    monitors,
    performance,
    predictions,
    quality,
    security,
    streams,
    workload,
)

_QUERY_MODULES = (
    monitors,
    cost,
    performance,
    quality,
    workload,
    security,
    anomalies,
    findings,
    dashboards,
    assistant,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
