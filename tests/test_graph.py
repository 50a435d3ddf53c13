import random

import numpy as np
import pytest

from tests.support import to_sorted_pandas, rows
from trialtide.operators.graph import compute_degree_centrality, compute_hits_scores
from trialtide.runtime import create_local_df


def make_follows_df(spark, edges):
    return create_local_df(spark, edges, "follower_uid bigint, target_uid bigint")


def power_iteration(edges, max_iterations=100):
    nodes, endpoint_indices = np.unique(
        [edge for edge in edges if None not in edge], return_inverse=True
    )
    adjacency = np.zeros((len(nodes), len(nodes)))
    np.add.at(adjacency, tuple(endpoint_indices.reshape(-1, 2).T), 1)
    hubs = np.full(len(nodes), 1 / len(nodes))
    for _ in range(max_iterations):
        authorities = adjacency.T @ hubs
        previous_hubs = hubs
        hubs = adjacency @ authorities / (adjacency @ authorities).sum()
        if np.abs(hubs - previous_hubs).sum() < 1e-8:
            break
    return np.column_stack([hubs, authorities / authorities.sum()])


@pytest.fixture(scope="module")
def lopsided():
    """Return a skewed edge list with one hot target, one hot follower, duplicate edges, self-loops and nulls."""
    rng = random.Random(2)
    edges = [(rng.randrange(60), rng.randrange(70)) for _ in range(80)]
    return (
        edges
        + [(n, 0) for n in range(60)] * 5
        + [(1, n) for n in range(60)]
        + [(None, 99), (98, None)]
    )


def test_hits_matches_power_iteration_when_hot_nodes_are_split(
    cluster_like, lopsided, caplog
):
    scores = to_sorted_pandas(
        compute_hits_scores(make_follows_df(cluster_like, lopsided), rows_per_slice=10)
    )
    np.testing.assert_allclose(scores, power_iteration(lopsided), rtol=1e-11, atol=0)
    assert not caplog.records


def test_hits_logs_non_convergence(spark, lopsided, caplog):
    scores = to_sorted_pandas(
        compute_hits_scores(make_follows_df(spark, lopsided), max_iterations=2)
    )
    np.testing.assert_allclose(scores, power_iteration(lopsided, 2), rtol=1e-11)
    assert "after 2 iterations" in caplog.text


def test_handles_single_node_and_empty_graphs(spark):
    assert rows(
        compute_degree_centrality(make_follows_df(spark, [(5, 5), (5, 5)]))
    ) == [(5, 2, 2, 1.0, 1.0)]
    assert rows(compute_hits_scores(make_follows_df(spark, [(5, 5)]))) == [
        (5, 1.0, 1.0)
    ]
    assert rows(compute_hits_scores(make_follows_df(spark, [(5, None)]))) == []
