"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall.queries import (
    contacts,
    devices,
    documents,
    lake,
    sales,
    streams,
    tables,
    topics,
)

BUILTIN_QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (tables, documents, topics, sales, lake, streams, devices, contacts)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
