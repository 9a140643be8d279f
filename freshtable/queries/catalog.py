"""Registry of predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from freshtable.queries import (
    cleaning,
    maintenance,
    merges,
    messages,
    streams,
    tables,
    topic,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        messages,
        merges,
        tables,
        cleaning,
        maintenance,
        streams,
        topic,
        warehouse,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
