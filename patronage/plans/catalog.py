"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronage.plans import (
    churn,
    enrichment,
    exploration,
    loading,
    profiling,
    sales,
    segments,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

THEMES = (
    loading,
    profiling,
    enrichment,
    exploration,
    churn,
    training,
    segments,
    sales,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in THEMES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
