"""Measure a job's disk usage in a local Spark session."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress

from pyspark.sql import SparkSession

from quoteloom.sources.scratch import get_shared_root


def measure_peak_disk_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the peak size of new shuffle files and staged tables, sampled during and after the run."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    directories = [get_shared_root(spark).removeprefix("file:"), *local_dirs]
    existing_files = _get_file_sizes(directories)
    peak_bytes = 0
    done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not done:
            done = bool(wait([future], timeout=0.05).done)
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for path, size in _get_file_sizes(directories).items()
                    if path not in existing_files
                ),
            )
    future.result()
    return peak_bytes


def _get_file_sizes(directories: list[str]) -> dict[str, int]:
    paths = (
        os.path.join(parent, name)
        for root in directories
        for parent, _, names in os.walk(root)
        for name in names
    )
    sizes = {}
    for path in paths:
        with suppress(FileNotFoundError):
            sizes[path] = os.path.getsize(path)
    return sizes
