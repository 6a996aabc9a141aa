"""Catalog of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsweir.plans import entities, feeds, headlines, stored, streams, terms, topics

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in (headlines, feeds, terms, topics, entities, stored, streams)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
