"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendscope.queries import (
    change_feed,
    data_quality,
    ingestion,
    modelling,
    processing,
    reporting,
    risk,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            processing,
            ingestion,
            data_quality,
            reporting,
            risk,
            change_feed,
            modelling,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
