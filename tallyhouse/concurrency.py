"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run `job` on each item and return the results in input order. Jobs inherit the caller's job group and tags.

    After a failure no new jobs start, and the error is raised once the running jobs have finished.
    """
    failures: list[Exception] = []

    def run_job(item: Item) -> Result:
        if failures:
            raise failures[0]
        try:
            return job(item)
        except Exception as error:
            failures.append(error)
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), item)
            for item in items
        ]
        return [future.result() for future in futures]
