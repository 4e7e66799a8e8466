"""Algorithms on the conversion graph, where symbols are vertices and stored pairs are edges."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    greatest,
    least,
    lit,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from quoteloom.operators.grouping import get_last_row_per_key
from quoteloom.operators.joins import join_lookup
from quoteloom.settings import PYTHON_TASK_ROWS
from quoteloom.sources.scratch import materialize, stage_measured
from quoteloom.tables import RECENCY_ORDER

_PATH_SCHEMA = "symbol string, hops int, via string, usd_value double"
_DATE_SYMBOL_KEYS = ["rate_date", "symbol"]


def find_usd_conversion_paths(rates: DataFrame) -> DataFrame:
    """Return each symbol's USD value along its shortest path to USD, or nulls if it is unreachable.

    Runs a breadth-first search (BFS) from USD, with one join per level, while the frontier keeps growing. The
    unvisited graph is then split into connected components, and unreachable ones are dropped. A long path would
    cost one Spark job per symbol, so each component that fits in a task is searched locally. Only larger
    components continue with the distributed BFS.
    """
    spark = rates.sparkSession
    links = materialize(_bidirectional_edges(rates))
    levels = [
        spark.sql("SELECT 'USD' symbol, 0 hops, CAST(NULL AS string) via, 1d usd_value")
    ]
    max_frontier_size = 1
    for frontier, frontier_size in _bfs_levels(links, levels[0]):
        levels.append(frontier)
        if frontier_size <= max_frontier_size:
            levels += _find_remaining_paths(
                links.join(reduce(DataFrame.union, levels), "symbol", "left_anti"),
                frontier,
            )
            break
        max_frontier_size = frontier_size
    return (
        links.select("symbol")
        .distinct()
        .join(reduce(DataFrame.union, levels), "symbol", "left")
    )


def find_convertible_groups(rates: DataFrame) -> DataFrame:
    """Find the connected components of each date's graph, labeling each with its alphabetically first symbol."""
    links = _filter_usable_rates(rates).select(
        "rate_date", least("base", "quote"), greatest("base", "quote")
    )
    members = _connected_components(links.toDF("rate_date", "left", "right").distinct())
    groups = members.groupBy("rate_date", "root").agg(
        F.min("symbol").alias("group_symbol"),
        F.count("*").alias("group_size"),
        F.max(col("symbol") == "USD").alias("has_usd"),
    )
    groups, metrics = stage_measured(groups)
    return join_lookup(
        members, groups, ["rate_date", "root"], metrics["count"], salt_by="symbol"
    ).drop("root")


def _filter_usable_rates(rates: DataFrame) -> DataFrame:
    return rates.where(
        (col("rate") > 0) & col("rate_date").isNotNull() & (col("base") != col("quote"))
    )


def _bidirectional_edges(rates: DataFrame) -> DataFrame:
    """Build forward and inverse edges from each pair's latest row. ``worth`` is the price of ``symbol`` in ``via``."""
    latest = get_last_row_per_key(
        _filter_usable_rates(rates).select("base", "quote", "rate", *RECENCY_ORDER),
        ["base", "quote"],
        RECENCY_ORDER,
    )
    rate = col("rate").cast("double")
    both_directions = stack(
        lit(2), "base", "quote", lit(False), rate, "quote", "base", lit(True), 1 / rate
    )
    return latest.select(both_directions.alias("symbol", "via", "is_inverse", "worth"))


def _rename_symbol_to_via(frontier: DataFrame) -> DataFrame:
    return frontier.select(col("symbol").alias("via"), "hops", "usd_value")


def _bfs_levels(
    links: DataFrame, frontier: DataFrame
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each subsequent BFS level and its size. Ties go to the smallest ``via``, then to the forward edge.

    Edges are bidirectional, so any visited neighbor is in one of the last two levels. Only the levels are materialized.
    """
    route = struct(
        "via",
        "is_inverse",
        "hops",
        (col("worth") * col("usd_value")).alias("usd_value"),
    )
    prev_frontier = frontier
    while True:
        best_routes = (
            links.join(_rename_symbol_to_via(frontier), "via")
            .groupBy("symbol")
            .agg(F.min(route).alias("route"))
        )
        paths = best_routes.select(
            "symbol",
            (col("route.hops") + 1).alias("hops"),
            "route.via",
            "route.usd_value",
        )
        level, metrics = stage_measured(
            paths.join(prev_frontier.union(frontier), "symbol", "left_anti")
        )
        if not metrics["count"]:
            return
        prev_frontier, frontier = frontier, level
        yield level, metrics["count"]


def _find_remaining_paths(links: DataFrame, frontier: DataFrame) -> list[DataFrame]:
    """Find the paths of all symbols beyond the frontier, given the edges of the unvisited symbols."""
    rows_per_task = PYTHON_TASK_ROWS.get(links.sparkSession)
    is_frontier_edge = col("hops").isNotNull()
    edges = materialize(links.join(_rename_symbol_to_via(frontier), "via", "left"))
    unvisited_endpoint = when(is_frontier_edge, col("symbol")).otherwise(col("via"))
    # These edges are not tied to a date, so use a placeholder for rate_date.
    subgraph = edges.where(col("symbol") <= unvisited_endpoint).select(
        date_from_unix_date(lit(0)), "symbol", unvisited_endpoint
    )
    edges = materialize(
        edges.join(
            _connected_components(subgraph.toDF("rate_date", "left", "right")).drop(
                "rate_date"
            ),
            "symbol",
        )
    )

    components = edges.groupBy("root").agg(
        F.count("*").alias("size"), F.max(is_frontier_edge).alias("is_entered")
    )
    is_small = col("size") <= rows_per_task
    reachable, metrics = stage_measured(
        components.where("is_entered"), links=F.sum("size"), large=count_if(~is_small)
    )
    edges = join_lookup(edges, reachable, ["root"], metrics["count"], salt_by="symbol")
    shard = pmod(xxhash64("root"), lit(ceil((metrics["links"] or 1) / rows_per_task)))
    paths = [
        edges.where(is_small)
        .groupBy(shard)
        .applyInPandas(_make_local_bfs_fn(), _PATH_SCHEMA)
    ]
    if metrics["large"]:
        paths += [
            level
            for level, _ in _bfs_levels(
                materialize(edges.where(~is_small).select(links.columns)), frontier
            )
        ]
    return paths


def _make_local_bfs_fn() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return an in-memory ``_bfs_levels`` for a shard of whole components. Only frontier edges have ``hops`` set."""

    def local_bfs(edges: pd.DataFrame) -> pd.DataFrame:
        adjacency: dict[str, list] = {}
        for edge in edges.sort_values("is_inverse").itertuples():
            adjacency.setdefault(edge.via, []).append(edge)
        frontier = {
            edge.via: (int(edge.hops), edge.usd_value)
            for edge in edges.dropna(subset="hops").itertuples()
        }
        paths: dict[str, tuple] = {}
        while frontier:
            prev_frontier, frontier = frontier, {}
            for via, (hops, usd_value) in sorted(prev_frontier.items()):
                for edge in adjacency.get(via, []):
                    if edge.symbol not in paths:
                        frontier[edge.symbol] = (hops + 1, edge.worth * usd_value)
                        paths[edge.symbol] = (
                            edge.symbol,
                            hops + 1,
                            via,
                            edge.worth * usd_value,
                        )
        return pd.DataFrame(
            paths.values(), columns=["symbol", "hops", "via", "usd_value"]
        )

    return local_bfs


def _connected_components(links: DataFrame) -> DataFrame:
    """Label each date's symbols with a ``root`` that identifies their connected component.

    Each iteration hash-partitions a date's edges into shards of bounded size and runs union-find within each
    shard. A symbol that appears in several shards adds edges between its local roots, and those edges form the
    next iteration's graph. Roots are chosen by a reseeded hash, so even a long path shrinks by a constant factor.
    """
    rows_per_task = PYTHON_TASK_ROWS.get(links.sparkSession)
    root_mappings = []
    for iteration in count():
        links, metrics = stage_measured(links)
        if root_mappings and not metrics["count"]:
            break
        shard_counts = links.groupBy("rate_date").agg(
            F.ceil(F.count("*") / rows_per_task).alias("shards")
        )
        # Safe to broadcast: there is only one row per date.
        sharded = links.join(broadcast(shard_counts), "rate_date").withColumns(
            {
                "shard": pmod(xxhash64("left", "right", lit(iteration)), col("shards")),
                "left_rank": xxhash64("left", lit(iteration)),
                "right_rank": xxhash64("right", lit(iteration)),
            }
        )
        local_roots = sharded.groupBy("rate_date", "shard")
        local_roots = materialize(
            local_roots.applyInPandas(
                _make_shard_roots_fn(), "rate_date date, symbol string, root string"
            )
        )
        symbol_roots = local_roots.groupBy(*_DATE_SYMBOL_KEYS).agg(
            F.min("root").alias("root"), F.max("root").alias("other")
        )
        root_mappings.append(symbol_roots.drop("other"))
        conflicts = symbol_roots.where("root <> other").select(
            *_DATE_SYMBOL_KEYS, col("root").alias("left")
        )
        links = local_roots.withColumnRenamed("root", "right").join(
            conflicts, _DATE_SYMBOL_KEYS
        )
        links = (
            links.where(col("left") != col("right"))
            .select("rate_date", "left", "right")
            .distinct()
        )

    components = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = components.toDF("rate_date", "root", "final_root")
        resolved = mapping.join(final_roots, ["rate_date", "root"], "left")
        components = materialize(
            resolved.select(
                *_DATE_SYMBOL_KEYS, coalesce("final_root", "root").alias("root")
            )
        )
    return components


def _make_shard_roots_fn() -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Return the per-shard union-find as a closure. It is pickled by value, so executors do not need this package."""

    def find_roots(key: tuple, links: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.concatenate([links["left"], links["right"]])
        symbols = pd.Index(
            pd.unique(
                endpoints[
                    np.argsort(
                        np.concatenate([links["left_rank"], links["right_rank"]])
                    )
                ]
            )
        )
        left, right = np.split(symbols.get_indexer(endpoints), 2)
        root = np.arange(len(symbols))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame(
            {"rate_date": key[0], "symbol": symbols, "root": symbols[root]}
        )

    return find_roots
