"""Run independent Spark jobs concurrently so that a small job does not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(job, *args)`` and wait for all jobs on exit. Jobs inherit the caller's job group."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run all jobs to completion, then return their results or raise the first error in submission order."""
    with job_pool(spark) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]
