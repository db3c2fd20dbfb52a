"""Brute-force reference implementations of the library's operations, using dictionaries."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

from tests.support import Matrix


def cells(entries: Iterable[tuple]) -> Matrix:
    sums = Counter()
    for i, j, v in entries:
        if None not in (i, j, v) and min(i, j) >= 0:
            sums[i, j] += v
    return dict(sums)


def by_row(matrix: Matrix) -> dict[int, dict[int, int]]:
    rows = defaultdict(dict)
    for (i, j), v in matrix.items():
        rows[i][j] = v
    return rows


def transpose(matrix: Matrix) -> Matrix:
    return {(j, i): v for (i, j), v in matrix.items()}


def product(left: Matrix, *others: Matrix) -> Matrix:
    for rows in map(by_row, others):
        left = cells(
            (i, j, a * b) for (i, k), a in left.items() for j, b in rows[k].items()
        )
    return left


def to_dense(matrix: Matrix) -> tuple[np.ndarray, list[int], list[int]]:
    """Return a dense array of the non-empty rows and columns, with their original indices."""
    rows, row_positions = np.unique([i for i, _ in matrix], return_inverse=True)
    cols, col_positions = np.unique([j for _, j in matrix], return_inverse=True)
    array = np.zeros((len(rows), len(cols)))
    array[row_positions, col_positions] = list(matrix.values())
    return array, rows.tolist(), cols.tolist()


def valid_updates(updates: Iterable[tuple]) -> list[tuple]:
    """Return the valid updates, deduplicated and sorted by timestamp and update id."""
    valid = {
        (update_id, ts, tag, op, i, j, v)
        for update_id, ts, tag, op, i, j, v in updates
        if tag in ("L", "R") and None not in (ts, i, j) and min(i, j) >= 0
        if op == "delete" or (op in ("add", "set") and v is not None)
    }
    return sorted(valid, key=lambda update: (update[1], update[0]))


def replay_updates(
    operands: dict[str, Matrix], updates: Iterable[tuple]
) -> dict[str, Matrix]:
    result = {tag: dict(operands.get(tag, {})) for tag in "LR"}
    for _, _, tag, op, i, j, v in valid_updates(updates):
        old_value = result[tag].pop((i, j), 0)
        if op != "delete":
            result[tag][i, j] = v + old_value if op == "add" else v
    return result


def sum_add_updates(updates: Iterable[tuple], tag: str) -> Matrix:
    return cells(update[4:] for update in set(updates) if update[2:4] == (tag, "add"))


def nodes(matrix: Matrix) -> set[int]:
    return {node for position in matrix for node in position}


def neighbours(matrix: Matrix) -> dict[int, set[int]]:
    adjacency = {node: set() for node in nodes(matrix)}
    for (i, j), v in matrix.items():
        if v and i != j:
            adjacency[i].add(j)
            adjacency[j].add(i)
    return adjacency


def reachable(start: int, successors: dict[int, Iterable[int]]) -> set[int]:
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(successors[stack.pop()]) - visited
        visited |= unvisited
        stack += unvisited
    return visited


def components(matrix: Matrix, strong: bool) -> dict[int, tuple[int, int]]:
    """Map each node to the minimum node id and size of its connected component."""
    edges = {position: v for position, v in matrix.items() if v}
    graphs = (
        [by_row(edges), by_row(transpose(edges))] if strong else [neighbours(matrix)]
    )
    component_by_node = {}
    for node in nodes(matrix):
        if node not in component_by_node:
            component = set.intersection(*(reachable(node, graph) for graph in graphs))
            component_by_node |= dict.fromkeys(
                component, (min(component), len(component))
            )
    return component_by_node


def distances_to(edges: Matrix, target: int) -> dict[int, int]:
    incoming = by_row(transpose(edges))
    distances = {}
    heap = [(0, target)]
    while heap:
        distance, node = heapq.heappop(heap)
        if node not in distances:
            distances[node] = distance
            for source, cost in incoming[node].items():
                heapq.heappush(heap, (distance + cost, source))
    return distances


def truss(matrix: Matrix) -> Matrix:
    graph = neighbours(matrix)
    support = {
        (i, j): len(graph[i] & graph[j]) for i in graph for j in graph[i] if i < j
    }
    supported_edges = {edge: count for edge, count in support.items() if count >= 2}
    return support if supported_edges == support else truss(supported_edges)


def modularity(matrix: Matrix, cluster_by_node: dict[int, int]) -> float:
    edges = [(i, j) for i, adjacent in neighbours(matrix).items() for j in adjacent]
    intra_count = sum(cluster_by_node[i] == cluster_by_node[j] for i, j in edges)
    volumes = Counter(cluster_by_node[i] for i, _ in edges)
    return intra_count / len(edges) - sum(
        (volume / len(edges)) ** 2 for volume in volumes.values()
    )
