"""Distributed connected components, computed without collecting edges to the driver."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from quoteloom.llm.staging import stage, stage_with_cleanup


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Given (``left``, ``right``) edges, map each non-root ``node`` to its ``root``, the smallest node in its component.

    In each iteration, every node selects its smallest neighbor as its parent. Edges to a parent are redirected to the
    grandparent, and other edges to the parents of both endpoints (Liu and Tarjan, 2019). The edge count never grows,
    path lengths halve, and the algorithm converges when every component is a star.
    """
    oriented_df = edges_df.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = stage(oriented_df.filter("node != root").distinct())
    while edges.size:
        edges = stage_with_cleanup(
            edges_df.sparkSession,
            partial(_contract_edges, edges.rows),
            size=col("moved").cast("int"),
        )
    return edges.rows.select("node", "root")


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents_df = stage(
        edges.groupBy("node").agg(F.min("root").alias("parent"))
    ).lookup()
    joined_df = (
        edges.select("node", "root")
        .join(parents_df, "node")
        .join(parents_df.toDF("root", "above"), "root", "left")
    )
    new_src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    new_dst = coalesce("above", "root")
    contracted_df = joined_df.select(
        greatest(new_src, new_dst).alias("node"),
        least(new_src, new_dst).alias("root"),
        ((new_src != col("node")) | col("above").isNotNull()).alias("moved"),
    )
    # An edge that becomes a self-loop ended at a parent's child, so dropping it leaves no work for another iteration.
    return (
        contracted_df.filter("node != root")
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run a task-local union-find: merge ``left``-``right`` edges into ``labels`` (the smallest index per component)."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
