"""Helpers for running small Spark jobs concurrently to improve cluster utilization."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLELISM = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = PARALLELISM,
) -> list[Result]:
    """Apply ``work`` to at most ``parallelism`` items at a time, and return the results in order."""
    with results_as_ready(spark, work, items, parallelism) as results:
        return list(results)


@contextmanager
def results_as_ready(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = PARALLELISM,
) -> Iterator[Iterator[Result]]:
    """Like ``parallel_map``, but iterate over results in order, without retaining them, while later items still run.

    Threads inherit the caller's job group, so their jobs are cancelled with it. A failure cancels pending items.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = deque(
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        )
        yield (futures.popleft().result() for _ in range(len(futures)))
    finally:
        pool.shutdown(cancel_futures=True)
