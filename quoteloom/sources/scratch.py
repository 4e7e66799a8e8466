"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from quoteloom.sources.files import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="quoteloom-"))
    return spark_context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope``, or else the application, exits."""
    folder = ManagedFolder(spark, get_shared_root(spark), f"quoteloom-{label}")
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Required for long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back, truncating lineage and giving Spark accurate size statistics."""
    path = f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and collect their ``count`` and any extra metrics during the write."""
    observed_df, observation = observe_metrics(rows, **measures)
    return materialize(observed_df), observation.get


def observe_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that reports the row ``count`` and any extra aggregates once the rows are written."""
    observation = Observation()
    metric_cols = (expr.alias(name) for name, expr in measures.items())
    return (
        rows.observe(observation, count("*").alias("count"), *metric_cols),
        observation,
    )


def compute_metrics(rows: DataFrame, **measures: Column) -> dict[str, Any]:
    """Return the row ``count`` and any extra aggregates, keyed by name."""
    metric_cols = (expr.alias(name) for name, expr in measures.items())
    return rows.agg(count("*").alias("count"), *metric_cols).first().asDict()
