"""Helpers for running independent Spark actions concurrently."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Return the results of ``actions``, run concurrently so stragglers do not idle the cluster.

    The threads inherit the caller's job group and tags; cancelling those cancels these jobs too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``action`` on first call and caches the result."""
    lock = threading.Lock()
    cached_action = cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result
