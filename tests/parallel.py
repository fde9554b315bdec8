"""Run the cases of a parametrised test concurrently.

On small tables, query planning dominates Spark's runtime and uses only one core.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, spark: SparkSession, case: Callable
) -> Iterator[dict[str, Future]]:
    """Submit `case` to a thread pool for each selected test that uses the requesting fixture.

    Each call receives that test's parameters. Yields the futures keyed by test node ID.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            test.nodeid: pool.submit(
                inheritable_thread_target(spark)(case), **test.callspec.params
            )
            for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
