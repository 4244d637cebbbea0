"""SparkSession creation, default job configuration and concurrent step execution."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Joins rely on adaptive query execution (AQE) to handle skew. Unless forced, AQE does not split a
# skewed partition when the next join uses the same key, which is the usual case in the marts.
_ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("martwright")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column expression slows plan building a lot.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A job's batches reuse more generated classes than fit in the default 100-entry cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return apply_default_settings(
        builder.config(map={**defaults, **(settings or {})}).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the default job settings to a session without overriding explicitly set values."""
    # By default, partition discovery launches one task per directory, however small.
    listing_parallelism = str(max(spark.sparkContext.defaultParallelism, 16))
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
    }
    for name, value in get_unset_settings(
        spark, _ADAPTIVE_SETTINGS | listing_settings
    ).items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override settings within a ``with`` block and restore them on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    A failing step does not cancel the others; its exception is raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
