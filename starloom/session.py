"""Spark session configuration and helpers for running independent jobs concurrently."""

import functools
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site costs ten JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, local if ``local_cores`` is set, else on the spark-submit master."""
    conf = dict(SETTINGS)
    if local_cores:
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
        # Local files are cheaper to open and list than Spark's defaults assume.
        conf["spark.sql.files.openCostInBytes"] = "512k"
        conf["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "512"
    conf.update(settings or {})
    return SparkSession.builder.appName("starloom").config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a copy of its session, applying ``settings`` only to that copy."""
    spark = df.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if isolated_session.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def side_by_side(
    spark: SparkSession, *tasks: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Start independent tasks concurrently and yield their futures.

    Any of their Spark jobs still running when the context exits are cancelled.
    """
    sc = spark.sparkContext
    job_tag = f"starloom-{uuid.uuid4().hex}"

    def run_with_tag(task: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        return task()

    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_with_tag), task
            )
            for task in tasks
        ]
        try:
            yield futures
        finally:
            while wait(futures, timeout=1).not_done:
                sc.cancelJobsWithTag(job_tag)


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent tasks to completion, then return their results or raise the first error."""
    with side_by_side(spark, *tasks) as futures:
        wait(futures)
    return [future.result() for future in futures]


def memoize(func: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that calls ``func`` on first use and caches the result."""
    lock = threading.Lock()
    cached_func = functools.cache(func)

    def wrapper() -> Any:
        with lock:
            return cached_func()

    return wrapper
