"""Tests for shortest paths and connected components in the currency conversion graph."""

from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest

from quoteloom.operators import conversion
from quoteloom.queries import rates as rate_queries
from quoteloom.settings import PYTHON_TASK_ROWS
from quoteloom.tables import RATES
from tests import brute_force
from tests.builders import START_DATE, date_at, rate, write_data_dir
from tests.compare import assert_same_rows


@pytest.fixture
def graph(awkward_rows) -> list[dict]:
    """Return rates for a hub, a disconnected cycle and a random subgraph with ties and bidirectional pairs, plus the edge-case rates."""
    rng = Random(4)
    edges = [(f"H{leaf}", "USD") for leaf in range(40)] + list(
        pairwise(["I1", "I2", "I3", "I1"])
    )
    edges += [
        rng.sample(["USD", *(f"M{node}" for node in range(25))], 2) for _ in range(70)
    ]
    rows = [
        rate(id, "/".join(edge), date_at(id % 2), rng.randint(1, 9))
        for id, edge in enumerate(edges, 10_000)
    ]
    return rows + awkward_rows[RATES]


@pytest.mark.parametrize("links_per_task", [3, 100_000])
def test_paths_match_breadth_first_search(
    spark, tmp_path, graph, configure, links_per_task
):
    configure(PYTHON_TASK_ROWS, links_per_task)
    paths_df = rate_queries.usd_conversion_paths(
        spark, write_data_dir(tmp_path, {RATES: graph})
    )
    assert_same_rows(paths_df, brute_force.usd_paths(graph))


@pytest.mark.parametrize("links_per_task", [3, 100_000])
def test_groups_match_brute_force_connected_components(
    spark, tmp_path, graph, configure, links_per_task
):
    configure(PYTHON_TASK_ROWS, links_per_task)
    groups_df = rate_queries.convertible_groups(
        spark, write_data_dir(tmp_path, {RATES: graph})
    )
    assert_same_rows(groups_df, brute_force.convertible_groups(graph))


def test_long_chain_is_fully_traversed(spark, tmp_path, configure):
    chain = [
        rate(id, "/".join(edge), START_DATE, 1.001)
        for id, edge in enumerate(pairwise(["USD", *map(str, range(400))]))
    ]
    data_dir = write_data_dir(tmp_path, {RATES: chain})
    assert_same_rows(
        rate_queries.usd_conversion_paths(spark, data_dir), brute_force.usd_paths(chain)
    )
    configure(PYTHON_TASK_ROWS, 100)
    assert_same_rows(
        rate_queries.convertible_groups(spark, data_dir),
        brute_force.convertible_groups(chain),
    )


def test_disconnected_components_do_not_force_one_job_per_hop(
    spark, tmp_path, configure
):
    edges = [
        *pairwise(["USD", *map(str, range(40))]),
        *((f"I{leaf}", f"HUB{leaf % 2}") for leaf in range(300)),
    ]
    rows = [rate(id, "/".join(edge), START_DATE, 2) for id, edge in enumerate(edges)]
    configure(PYTHON_TASK_ROWS, 100)
    with patch.object(
        conversion, "stage_measured", wraps=conversion.stage_measured
    ) as stage_spy:
        paths_df = rate_queries.usd_conversion_paths(
            spark, write_data_dir(tmp_path, {RATES: rows})
        )
    assert_same_rows(paths_df, brute_force.usd_paths(rows))
    assert stage_spy.call_count < 10


def test_usd_is_omitted_when_it_has_no_edges(spark, tmp_path):
    paths_df = rate_queries.usd_conversion_paths(
        spark, write_data_dir(tmp_path, {RATES: [rate(1, "A/B", START_DATE, 2)]})
    )
    assert_same_rows(paths_df, [("A", None, None, None), ("B", None, None, None)])
