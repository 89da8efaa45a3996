"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently under the caller's job group and return their results in order.

    This keeps executors busy while one action is being planned or waiting for its last task. If an action fails,
    pending actions are cancelled and the error is raised.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
