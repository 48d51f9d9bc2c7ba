"""Catalog of named queries, each taking a SparkSession and a data directory.

The data directory contains both years' tables (``profile_23.parquet`` ... ``enroll_24.parquet``) and, for the
queries that need them, ``enroll_returns.parquet``, ``state_anemia.parquet`` and ``code_book.parquet``.

Queries that write or update tables also accept ``out_dir``. If it is omitted, they use a new directory
under ``spark.checkpoint.dir`` and log its path.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.queries import (
    dashboard,
    enrolment,
    equity,
    exports,
    infrastructure,
    predictions,
    publishing,
    quality,
    register,
    retention,
    returns,
    staffing,
    streams,
    transitions,
)

_QUERY_MODULES = (
    exports,
    publishing,
    transitions,
    equity,
    retention,
    dashboard,
    infrastructure,
    staffing,
    enrolment,
    register,
    returns,
    quality,
    predictions,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
