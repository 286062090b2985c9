"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans import (
    accounts,
    controls,
    dashboards,
    detection,
    ingestion,
    maintenance,
    quality,
    related_parties,
    runs,
    streams,
    tuning,
    warehousing,
)

QUERY_MODULES = (
    ingestion,
    quality,
    accounts,
    detection,
    related_parties,
    warehousing,
    dashboards,
    runs,
    maintenance,
    streams,
    controls,
    tuning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
