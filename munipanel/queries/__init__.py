"""Predefined queries. Each takes a SparkSession and a source location and returns a DataFrame.

``data_dir`` is a folder of Parquet sources or a catalog file; see ``munipanel.sources.catalog``.
A query that runs a job writes to a scratch folder and returns the written data. To persist the
output, call the job in ``munipanel.jobs`` with your own output path.

The ``sql`` folder holds equivalent plain SQL queries, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from munipanel.queries import (
    beneficiaries,
    benefits,
    coverage,
    employment,
    features,
    indicators,
    models,
    quality,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = (
        features,
        benefits,
        beneficiaries,
        employment,
        indicators,
        coverage,
        quality,
        models,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
