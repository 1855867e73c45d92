"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run ``actions`` in a thread pool under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
