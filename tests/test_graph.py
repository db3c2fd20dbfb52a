"""Tests for iterative graph algorithms on long paths, chained cycles and slow-to-peel meshes."""

import itertools
import random

import pytest

from cellweave.graph import relaxation
from cellweave.graph.components import (
    strongly_connected_components,
    weakly_connected_components,
)
from cellweave.graph.paths import shortest_paths_to
from cellweave.graph.ranking import compute_pagerank
from cellweave.graph.triangles import four_truss
from cellweave.plans.pinned import CachedMatrix
from tests import brute_force
from tests.support import create_matrix_df, collect_by_key


def clique(nodes):
    return dict.fromkeys(itertools.combinations(nodes, 2), 1)


@pytest.fixture
def hops(monkeypatch):
    """Spy on ``relaxation._hop`` and return a list that records one item per call."""
    calls, original_hop = [], relaxation._hop
    monkeypatch.setattr(
        relaxation, "_hop", lambda *args: calls.append(1) or original_hop(*args)
    )
    return calls


def test_shortest_paths_converge_quickly_on_long_path(spark, hops):
    rng = random.Random(1)
    graph = {
        edge: rng.randint(1, 9)
        for n in range(1000)
        for edge in [(n, n + 1), (n + 1, n)]
    }
    graph[1000, 0] = 10**6
    actual = collect_by_key(shortest_paths_to(create_matrix_df(spark, graph), [0]))
    distances = brute_force.distances_to(graph, 0)
    assert actual == {n: (distances[n], n - 1 if n else None) for n in range(1001)}
    assert len(hops) < 100


def test_shortest_paths_converge_quickly_on_banded_graph(spark, hops):
    rng, nodes = random.Random(2), range(5000)
    edges = [(i, j) for i in nodes for j in nodes[max(i - 3, 0) : i + 4] if i != j]
    graph = {edge: rng.randint(1, 9) for edge in edges}
    actual = collect_by_key(
        shortest_paths_to(create_matrix_df(spark, graph), [0]).drop("next_node")
    )
    assert actual == brute_force.distances_to(graph, 0)
    assert len(hops) < 100


def test_long_paths_are_contracted(spark, hops):
    paths = {(n, n + 1): int(n not in (5, 6, 1200)) for n in range(2000)}
    expected = brute_force.components(paths, strong=False)
    assert (
        collect_by_key(weakly_connected_components(create_matrix_df(spark, paths)))
        == expected
    )
    assert len(hops) < 100


def test_chained_cycles_are_separate_strongly_connected_components(spark):
    cycles = {(n, n + 1): 1 for n in range(30)} | {
        (n + 2, n): -1 for n in range(0, 28, 4)
    }
    expected = brute_force.components(cycles, strong=True)
    assert (
        collect_by_key(strongly_connected_components(create_matrix_df(spark, cycles)))
        == expected
    )


def test_pagerank_recovers_from_cache_eviction(spark, monkeypatch):
    cells = create_matrix_df(spark, clique(range(6)) | {(5, 0): 3})
    expected = collect_by_key(compute_pagerank(cells, iterations=6))
    times_vector = CachedMatrix.times_vector

    def evict_cache_and_multiply(matrix, vector):
        block_manager_master = (
            spark.sparkContext._jsc.sc().env().blockManager().master()
        )
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
        return times_vector(matrix, vector)

    monkeypatch.setattr(CachedMatrix, "times_vector", evict_cache_and_multiply)
    assert collect_by_key(compute_pagerank(cells, iterations=6)) == pytest.approx(
        expected
    )


def test_four_truss_prunes_mesh_and_retains_clique(spark):
    grid_nodes = [10 * x + y for x in range(6) for y in range(6)]
    mesh = {(node, node + offset): 1 for node in grid_nodes for offset in (1, 10, 11)}
    clique_edges = clique([0, 100, 101, 102])
    assert collect_by_key(
        four_truss(create_matrix_df(spark, mesh | clique_edges)), 2
    ) == dict.fromkeys(clique_edges, 2)
