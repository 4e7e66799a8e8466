"""Helpers for building a Spark session and running independent actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(name: str, **config: str) -> SparkSession:
    """Build a session tuned for these jobs. Results do not depend on these settings."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # The default, INT96, has no statistics, which prevents row group skipping for timestamp filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Each micro-batch runs many small plans; a larger cache avoids recompiling their generated code.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map={**defaults, **config})
        .getOrCreate()
    )


def run_concurrently[Result](
    spark: SparkSession, *tasks: Callable[[], Result]
) -> list[Result]:
    """Run independent tasks concurrently, so that small stages of one overlap with large stages of another.

    Waits for all tasks to finish, even if one fails, then raises the first exception in task order.
    """
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
