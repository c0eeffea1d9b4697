"""Run parametrised test cases concurrently, since a small query leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

MAX_WORKERS = 5


def run_cases_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, run_case: Callable[..., None]
) -> dict[str, Future]:
    """Call ``run_case`` with the parameters of each selected test in the module that uses the calling fixture.

    Return completed futures keyed by test node id. Calling ``result()`` re-raises any exception from that case.
    """
    # Streaming queries call back into Python. Start the callback server first so they do not race to start it.
    ensure_callback_server_started(spark.sparkContext._gateway)
    tests = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        return {
            test.nodeid: pool.submit(
                inheritable_thread_target(spark)(run_case), **test.callspec.params
            )
            for test in tests
            if request.fixturename in test.fixturenames
        }
