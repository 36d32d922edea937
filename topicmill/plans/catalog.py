"""Registry of the predefined queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topicmill.plans import (
    classifiers,
    discovery,
    evaluation,
    experiments,
    feeds,
    frequencies,
    labels,
    model,
    search,
    text,
    weighting,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    text,
    labels,
    frequencies,
    weighting,
    search,
    model,
    evaluation,
    experiments,
    classifiers,
    discovery,
    feeds,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions in the query modules with the signature ``(spark, tables_dir)``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "tables_dir"]
    }
