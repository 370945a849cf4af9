"""Helpers for creating and configuring a SparkSession and running actions concurrently."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Tuning only; results are unaffected. Each applies unless the cluster or the caller has set it.
DEFAULT_SETTINGS = {
    # Split skewed partitions even if that adds a shuffle in the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` override the library defaults."""
    spark = (
        SparkSession.builder.appName("tallyworks")
        .config(map=settings or {})
        .getOrCreate()
    )
    _apply_settings(spark, _get_missing_settings(spark, DEFAULT_SETTINGS))
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession,
    defaults: Mapping[str, str],
    overrides: Mapping[str, str] | None = None,
) -> Iterator[None]:
    """Temporarily apply ``overrides``, plus any ``defaults`` not already set on the session.

    A lock is held for the whole block so that threads cannot overwrite each other's settings.
    """
    with _SETTINGS_LOCK:
        settings = {**_get_missing_settings(spark, defaults), **(overrides or {})}
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        _apply_settings(spark, settings)
        try:
            yield
        finally:
            _apply_settings(spark, previous_settings)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently, so straggler tasks don't leave the cluster idle.

    Actions inherit the caller's job group and scheduler pool. Results are returned in input order.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _get_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
