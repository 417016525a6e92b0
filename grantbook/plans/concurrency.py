"""Run independent Spark actions concurrently so that their stages share the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 12


def run_in_parallel(actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run ``actions`` concurrently and return their results in input order.

    Each action inherits the caller's scratch scope, job group and tags, so cancelling the caller
    also cancels the actions.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    spark = SparkSession.active()
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        wrapped_actions = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
