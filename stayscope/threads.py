"""Submit independent Spark actions concurrently so that they share cluster resources."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_threads: int = 8,
) -> list[Result]:
    """Apply ``action`` to every item concurrently and return the results in order.

    The threads inherit the caller's job group and tags, so cancelling the caller's jobs also
    cancels theirs. On failure, pending items are cancelled and the error is propagated.
    """
    pool = ThreadPoolExecutor(max_threads)
    try:
        # Wrapped once per item: every thread needs its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order."""
    return parallel_map(spark, lambda action: action(), actions)
