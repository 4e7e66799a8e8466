"""Pairwise correlation of coin returns.

A self-join of the returns would produce one row per coin pair per minute. Instead, the returns are
partitioned into tiles of a fixed number of minutes and coins. Each task reduces two tiles to one row
of moments per coin pair, and Spark merges those rows across time periods.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from quoteloom.functions.numbers import price_ratio
from quoteloom.operators.grouping import get_last_row_per_key
from quoteloom.operators.smoothing import select_priced_ticks
from quoteloom.sources.scratch import stage_measured

_COIN_PAIR_KEYS = ["coin_a", "coin_b"]
_MOMENT_COLUMNS = [
    f"{name}_{side}" for side in "ab" for name in ("mean", "squares", "low", "high")
] + ["products"]


def compute_minute_returns(ticks: DataFrame) -> DataFrame:
    """Compute each coin's log returns between the closing prices of consecutive minutes, skipping gaps."""
    ticks_with_minute = select_priced_ticks(ticks).withColumn(
        "minute", floor(unix_seconds("event_time") / 60)
    )
    closes = get_last_row_per_key(
        ticks_with_minute, ["coin", "minute"], ["event_time", "id"]
    )
    coin_window = Window.partitionBy("coin").orderBy("minute")
    is_consecutive = lag("minute").over(coin_window) == col("minute") - 1
    log_return = log(price_ratio(col("price_usd"), lag("price_usd").over(coin_window)))
    return closes.select(
        "coin", "minute", when(is_consecutive, log_return).alias("log_return")
    ).dropna()


def coin_correlation(
    ticks: DataFrame,
    min_minutes: int = 3,
    coins_per_tile: int = 256,
    minutes_per_tile: int = 720,
) -> DataFrame:
    """Compute the Pearson correlation of each coin pair's returns over shared minutes; null if either is constant."""
    returns, metrics = stage_measured(
        compute_minute_returns(ticks), coins=approx_count_distinct("coin")
    )
    num_tiles = metrics["coins"] // coins_per_tile + 1
    tiled = returns.withColumn("tile", pmod(xxhash64("coin"), lit(num_tiles)))
    tiled = tiled.withColumn(
        "other_tile", explode(sequence(lit(0), lit(num_tiles - 1)))
    )
    group_keys = {
        "period": floor(col("minute") / minutes_per_tile),
        "first_tile": least("tile", "other_tile"),
        "second_tile": greatest("tile", "other_tile"),
    }
    schema = ", ".join(
        [
            "coin_a string, coin_b string, minutes bigint",
            *(f"{name} double" for name in _MOMENT_COLUMNS),
        ]
    )
    partial_moments = (
        tiled.withColumns(group_keys)
        .groupBy(*group_keys)
        .applyInPandas(_make_tile_moments_fn(), schema)
    )
    return _merge_moments(partial_moments).where(col("shared_minutes") >= min_minutes)


def _make_tile_moments_fn() -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Return the tile aggregation as a closure. It is pickled by value, so executors do not need this package."""

    def compute_side_moments(
        side: str, series: np.ndarray, shared_mask: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        """Return one side's mean-centered returns and summary statistics, with one row per coin pair."""
        mean = series.mean(axis=1, where=shared_mask)
        centered = np.where(shared_mask, series - mean[:, None], 0.0)
        return centered, {
            f"mean_{side}": mean,
            f"squares_{side}": (centered**2).sum(axis=1),
            f"low_{side}": series.min(axis=1, where=shared_mask, initial=np.inf),
            f"high_{side}": series.max(axis=1, where=shared_mask, initial=-np.inf),
        }

    def compute_tile_moments(key: tuple, returns: pd.DataFrame) -> pd.DataFrame:
        _, first_tile, second_tile = key
        pivoted = returns.pivot(
            index=["coin", "tile"], columns="minute", values="log_return"
        ).sort_index()
        coins, tiles = (
            pivoted.index.get_level_values(name).to_numpy() for name in ("coin", "tile")
        )
        values, chunks = pivoted.to_numpy(), []
        for i, coin in enumerate(coins):
            aligned_returns = values[:, ~np.isnan(values[i])]
            overlap_mask = ~np.isnan(aligned_returns)
            is_in_tile_pair = (tiles != tiles[i]) | (first_tile == second_tile)
            other_indices = np.flatnonzero(
                (np.arange(len(coins)) > i) & is_in_tile_pair & overlap_mask.any(axis=1)
            )
            shared_mask = overlap_mask[other_indices]
            centered_a, moments_a = compute_side_moments(
                "a", np.broadcast_to(aligned_returns[i], shared_mask.shape), shared_mask
            )
            centered_b, moments_b = compute_side_moments(
                "b", aligned_returns[other_indices], shared_mask
            )
            pair_keys = {
                "coin_a": np.full(len(other_indices), coin, object),
                "coin_b": coins[other_indices],
            }
            joint_moments = {
                "minutes": shared_mask.sum(axis=1),
                "products": (centered_a * centered_b).sum(axis=1),
            }
            chunks.append(pair_keys | joint_moments | moments_a | moments_b)
        return pd.DataFrame(
            {
                name: np.concatenate([chunk[name] for chunk in chunks])
                for name in chunks[0]
            }
        )

    return compute_tile_moments


def _merge_moments(partial_moments: DataFrame) -> DataFrame:
    """Re-center each period's moments on the overall means, then sum them to compute the correlation."""
    minutes = col("minutes")
    pair_window = Window.partitionBy(*_COIN_PAIR_KEYS)

    def offset_from_overall_mean(mean: Column) -> Column:
        return mean - F.sum(minutes * mean).over(pair_window) / F.sum(minutes).over(
            pair_window
        )

    shifted = partial_moments.withColumns(
        {
            f"shift_{side}": offset_from_overall_mean(col(f"mean_{side}"))
            for side in "ab"
        }
    )
    sum_squares = {
        side: F.sum(col(f"squares_{side}") + minutes * col(f"shift_{side}") ** 2)
        for side in "ab"
    }
    sum_products = F.sum(col("products") + minutes * col("shift_a") * col("shift_b"))
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    correlation = when(
        both_vary,
        F.round(try_divide(sum_products, sqrt(sum_squares["a"] * sum_squares["b"])), 6),
    )
    return shifted.groupBy(*_COIN_PAIR_KEYS).agg(
        F.sum(minutes).alias("shared_minutes"), correlation.alias("correlation")
    )
