"""Query registry: maps names to the public ``(spark, data_dir)`` functions in the query modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.audit import queries as audit
from martwright.plans.churn import extracts as churn_extracts
from martwright.plans.churn import queries as churn
from martwright.plans.feeds import queries as feeds
from martwright.plans.forecast import queries as forecast
from martwright.plans.market import extracts as market_extracts
from martwright.plans.market import queries as market
from martwright.plans.search import queries as search
from martwright.plans.sessions import queries as sessions
from martwright.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    market,
    market_extracts,
    forecast,
    sessions,
    churn,
    churn_extracts,
    feeds,
    audit,
    search,
    streams,
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES: dict[str, Query] = {
    name: query
    for module in _MODULES
    for name, query in get_public_functions(module).items()
}
