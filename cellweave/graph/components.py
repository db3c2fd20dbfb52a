"""Connected components of an adjacency matrix, returned as ``(node, component, members)``."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.vectors import literal_array
from cellweave.graph.edges import (
    undirected_edges,
    canonicalize_labels,
    get_nodes,
    with_endpoint_values,
)
from cellweave.graph.relaxation import relax, relax_until_converged
from cellweave.operators.cells import symmetrize
from cellweave.plans.lineage import IterationCheckpointer, materialize
from cellweave.plans.skew import lookup_join
from cellweave.plans.stacking import union_all

HOPS_PER_CONTRACTION = 16
ORDERS_PER_PHASE = 6
# Large components are searched from up to this many pivots, with this minimum in- and out-degree.
PIVOTS = 256
MIN_PIVOT_DEGREE = 3


def _priority(seed: int, node: str) -> Column:
    """Return a random node priority. Hashing one 64-bit integer is injective, so none are tied."""
    return F.xxhash64(F.lit(seed), node)


def weakly_connected_components(cells: DataFrame) -> DataFrame:
    """Find the weakly connected components, treating non-zero cells as undirected edges.

    Each phase labels every node with the minimum priority within a few hops, then contracts nodes
    with the same label. A typical graph converges in one phase. A long path shrinks by a constant
    factor per phase, so the number of phases is logarithmic for any graph.
    """
    edge_checkpointer = IterationCheckpointer()
    state_checkpointer = IterationCheckpointer()
    label_checkpointer = IterationCheckpointer()
    edges, _ = edge_checkpointer.advance(undirected_edges(cells))
    node_labels = get_nodes(cells).selectExpr("i", "i as label")
    for phase in itertools.count():
        initial_state = get_nodes(edges).withColumn("value", _priority(phase, "i"))
        min_priorities, converged = relax(
            symmetrize(edges).withColumn("v", F.lit(0)),
            initial_state,
            HOPS_PER_CONTRACTION,
            state_checkpointer,
        )
        # A fully contracted component has no edges, so it falls back to its own unique priority.
        label = F.coalesce("value", _priority(phase, "label")).alias("label")
        joined = lookup_join(
            node_labels,
            min_priorities.selectExpr("i as label", "value"),
            "label",
            "left",
        )
        node_labels, _ = label_checkpointer.advance(joined.select("i", label))
        if converged:
            return canonicalize_labels(node_labels, "component")
        labelled_edges = with_endpoint_values(edges, min_priorities, "value")
        edges, _ = edge_checkpointer.advance(
            undirected_edges(labelled_edges.selectExpr("i_value i", "j_value j", "1 v"))
        )


def strongly_connected_components(cells: DataFrame) -> DataFrame:
    """Find the strongly connected components, treating non-zero cells as directed edges.

    Each phase computes the minimum priority reachable from every node, both forward and backward.
    If the two match, the node shares a cycle with the node that has that priority, and the whole
    component is resolved. Nodes that differ in either minimum cannot share a component, so the
    edges between them are dropped. Using several random orderings at once splits even long chains
    in few phases. Sources and sinks lie on no cycle, so they are trimmed before each phase.

    A phase propagates all its priorities along every edge many times. The bulk of each large
    component is therefore contracted first, using a search that visits most edges only a few times.
    """
    edge_checkpointer = IterationCheckpointer()
    edges, edge_metrics = edge_checkpointer.advance(
        cells.where("v != 0 and i != j").select("i", "j")
    )
    phase_labels = []
    pivot_mapping = _find_pivot_components(edges)
    if pivot_mapping is not None:
        edges, edge_metrics = edge_checkpointer.advance(
            _contract_edges(edges, pivot_mapping)
        )
    while edge_metrics["rows"]:
        edges, _ = edge_checkpointer.advance(_trim_edges(edges))
        first_order = len(phase_labels) * ORDERS_PER_PHASE
        bounds = _priority_bounds(
            edges, range(first_order, first_order + ORDERS_PER_PHASE)
        )
        phase_labels.append(bounds.where("label is not null").select("i", "label"))
        unresolved_edges = with_endpoint_values(
            edges, bounds.where("label is null"), "bounds"
        )
        edges, edge_metrics = edge_checkpointer.advance(
            unresolved_edges.where("i_bounds = j_bounds").select("i", "j")
        )

    singleton_labels = get_nodes(cells).selectExpr(
        "i", "struct(-1 as draw, i as owner) as label"
    )
    node_labels = (
        union_all([singleton_labels, *phase_labels])
        .groupBy("i")
        .agg(F.max("label").alias("label"))
    )
    if pivot_mapping is not None:
        node_labels = materialize(node_labels)
        inherited_labels = lookup_join(
            pivot_mapping, node_labels.toDF("pivot", "label"), "pivot"
        ).select("i", "label")
        node_labels = node_labels.join(pivot_mapping, "i", "left_anti").unionByName(
            inherited_labels
        )
    return canonicalize_labels(materialize(node_labels), "component")


def _find_pivot_components(edges: DataFrame) -> DataFrame | None:
    """Return ``(i, pivot)`` for nodes found on a cycle with a high-degree pivot node.

    Returns None if no node qualifies as a pivot. The search may miss a component's most distant
    nodes, which then share a cycle with the pivot in the contracted graph.
    """
    endpoints = edges.selectExpr("stack(2, i, false, j, true) as (i, enters)")
    degrees = endpoints.groupBy("i").agg(
        F.expr("least(count_if(enters), count_if(not enters)) degree")
    )
    candidates = degrees.where(F.col("degree") >= MIN_PIVOT_DEGREE).orderBy(
        F.desc("degree"), "i"
    )
    if not (pivot_ids := [row.i for row in candidates.take(PIVOTS)]):
        return None
    pivots = literal_array(pivot_ids)
    rank = F.when(F.col("i").isin(pivot_ids), F.array_position(pivots, F.col("i")) - 1)
    initial_state = get_nodes(edges).select(
        F.expr("explode(array(i, ~i)) as node"), rank.alias("rank")
    )
    state_checkpointer = IterationCheckpointer()
    state, _ = state_checkpointer.advance(initial_state.toDF("i", "rank"))
    state, _ = relax(
        _union_reversed_graph(edges), state, HOPS_PER_CONTRACTION, state_checkpointer
    )
    ranks = state.groupBy(F.expr("greatest(i, ~i) as i")).agg(
        F.expr(
            "if(count(rank) = 2 and min(rank) = max(rank), int(min(rank)), null) as rank"
        )
    )
    return state_checkpointer.advance(
        ranks.dropna().select("i", pivots[F.col("rank")].alias("pivot"))
    )[0]


def _contract_edges(edges: DataFrame, pivot_mapping: DataFrame) -> DataFrame:
    """Replace mapped nodes with their pivots, then drop self-loops and duplicate edges."""
    for endpoint in "ij":
        edges = lookup_join(
            edges, pivot_mapping.toDF(endpoint, "pivot"), endpoint, "left"
        )
        edges = edges.withColumn(endpoint, F.coalesce("pivot", endpoint)).drop("pivot")
    return edges.where("i != j").select("i", "j").distinct()


def _union_reversed_graph(edges: DataFrame) -> DataFrame:
    """Union the graph with its reverse on negative node IDs ``~i``, giving all edges weight 0."""
    return edges.selectExpr("stack(2, i, j, ~j, ~i) as (i, j)", "0L as v")


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Keep only edges between nodes that have both incoming and outgoing edges."""
    endpoints = edges.selectExpr("stack(2, i, false, j, true) as (i, enters)")
    node_flags = endpoints.groupBy("i").agg(
        F.expr("any(enters) and not every(enters) as through")
    )
    return with_endpoint_values(
        edges, materialize(node_flags.where("through")), "through"
    ).select("i", "j")


def _priority_bounds(edges: DataFrame, orders: range) -> DataFrame:
    """Return a hash ``bounds`` of each node's minimum priorities, and its component ``label``.

    The forward and backward searches run together. ``label`` is null unless their minimums match
    for some ordering.
    """
    combined_edges = _union_reversed_graph(edges)
    initial_state = get_nodes(edges).withColumns(
        {f"lowest{n}": _priority(n, "i") for n in orders}
    )
    min_priorities = relax_until_converged(
        combined_edges, initial_state.withColumn("i", F.expr("explode(array(i, ~i))"))
    )
    label_exprs = [
        f"if(min(lowest{n}) = max(lowest{n}), struct({n} as draw, min(lowest{n}) as owner), null)"
        for n in orders
    ]
    return min_priorities.groupBy(F.expr("greatest(i, ~i) as i")).agg(
        F.bit_xor(F.xxhash64(F.col("i") < 0, *(f"lowest{n}" for n in orders))).alias(
            "bounds"
        ),
        F.expr(f"coalesce({', '.join(label_exprs)}) as label"),
    )
