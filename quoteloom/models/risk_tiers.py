"""Assign risk tiers using one-dimensional k-means over the pairs' mean daily moves.

Lloyd's algorithm can converge to a poor local optimum. In one dimension a histogram can be clustered
exactly, so Spark builds a sufficiently fine histogram and the driver clusters only its bins.
"""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, var_pop, when

from quoteloom.operators.rate_history import daily_returns
from quoteloom.sources.scratch import stage_measured

_BINS_PER_PASS = 1024
_MAX_BINS_TO_REFINE = 16

# If the within-bin sum of squares is at most this fraction of the cost, the result is within 1.25x of optimal.
_WITHIN_BIN_VARIANCE_TOLERANCE = 0.01


def assign_risk_tiers(
    rates: DataFrame, num_tiers: int = 4, min_moves: int = 10
) -> DataFrame:
    """Return each pair's mean absolute log return and its risk tier, where tier 1 is the least volatile."""
    pairs = (
        daily_returns(rates)
        .groupBy("currency_pair")
        .agg(
            avg(F.abs("log_return")).alias("mean_move"),
            count("log_return").alias("moves"),
        )
    )
    pairs = pairs.filter((col("moves") >= min_moves) & (col("mean_move") > 0))
    pairs, metrics = stage_measured(
        pairs.withColumn("level", log("mean_move")),
        low=F.min("level"),
        high=F.max("level"),
    )
    boundaries = (
        _find_tier_boundaries(pairs, num_tiers, metrics["low"], metrics["high"])
        if metrics["count"]
        else []
    )
    tier = sum(
        ((col("level") >= boundary).cast("int") for boundary in boundaries), lit(1)
    )
    return pairs.select("currency_pair", "mean_move", tier.alias("tier"))


def find_optimal_breaks(
    means: np.ndarray, weights: np.ndarray, num_clusters: int
) -> tuple[float, list[int]]:
    """Split sorted points into at most ``num_clusters`` contiguous clusters using dynamic programming.

    Return the minimum weighted sum of squares and the start index of each cluster after the first.
    """
    num_points = len(means)
    num_clusters = min(num_clusters, len(means))
    cost = np.full((num_clusters + 1, num_points + 1), np.inf)
    cost[0, 0] = 0.0
    last_start = np.zeros(cost.shape, int)
    for end in range(1, num_points + 1):
        offsets = means[end - 1 :: -1] - means[end - 1]
        rev_weights = weights[end - 1 :: -1]
        cluster_cost = np.cumsum(rev_weights * offsets**2) - np.cumsum(
            rev_weights * offsets
        ) ** 2 / np.cumsum(rev_weights)
        totals = cost[:-1, :end] + cluster_cost[::-1]
        cost[1:, end], last_start[1:, end] = totals.min(axis=1), totals.argmin(axis=1)
    breaks = [num_points]
    for cluster in range(num_clusters, 1, -1):
        breaks.insert(0, int(last_start[cluster, breaks[0]]))
    return float(cost[num_clusters, num_points]), breaks[:-1]


def _find_tier_boundaries(
    pairs: DataFrame, num_tiers: int, low: float, high: float
) -> list[float]:
    """Return the lower bound of each tier after the first, refining high-variance bins until within tolerance."""
    edges: set[float] = set()
    ranges_to_refine = [(low, high)]
    while True:
        for start, end in ranges_to_refine:
            edges.update(
                np.linspace(
                    start, end, _BINS_PER_PASS // len(ranges_to_refine)
                ).tolist()
            )
        bins = _histogram(pairs, sorted(edges))
        cost, breaks = find_optimal_breaks(
            np.array([row.mean for row in bins]),
            np.array([row.pairs for row in bins]),
            num_tiers,
        )
        if sum(row.spread for row in bins) <= _WITHIN_BIN_VARIANCE_TOLERANCE * max(
            cost, 0.0
        ):
            return [bins[start].low for start in breaks]
        high_variance_bins = sorted(bins, key=lambda row: row.spread)[
            -_MAX_BINS_TO_REFINE:
        ]
        ranges_to_refine = [(row.low, row.high) for row in high_variance_bins]


def _histogram(pairs: DataFrame, edges: list[float]) -> list[Row]:
    """Collect one row per non-empty bin, in bin order. The number of edges bounds the result size."""
    binned = Bucketizer(
        splits=[-np.inf, *edges, np.inf], inputCol="level", outputCol="bin"
    ).transform(pairs)
    sum_of_squares = when(
        F.min("level") < F.max("level"), var_pop("level") * count("*")
    ).otherwise(0.0)
    bins = binned.groupBy("bin").agg(
        count("*").alias("pairs"),
        avg("level").alias("mean"),
        F.min("level").alias("low"),
        F.max("level").alias("high"),
        sum_of_squares.alias("spread"),
    )
    return sorted(bins.collect())
