"""Iterative edge relaxation (min-plus products) for graph searches and label propagation.

The *state* has a node column ``i`` and one column per independent search, which is null until that
search reaches the node. Each hop relaxes the edges ``(i, j, v)``: the value of ``i`` becomes ``v``
plus the value of ``j`` if that is smaller. Only the *frontier*, the nodes flagged ``fresh`` because
they improved in the previous hop, is joined with the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.plans.lineage import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)
from cellweave.plans.pinned import CachedMatrix, pinned
from cellweave.plans.skew import lookup_join

# Most graphs converge within this many hops. Node contraction is only worth its cost after that.
HOPS_BEFORE_BYPASSING = 24
# Maximum number of shortcuts (incoming/outgoing edge pairs) for a node to be contractible.
MAX_BYPASSES = 256


def relax(
    edges: DataFrame,
    state: DataFrame,
    max_hops: int,
    checkpointer: IterationCheckpointer,
) -> tuple[DataFrame, bool]:
    """Relax the edges for at most ``max_hops`` hops. ``state`` must have a row for every node.

    Return the checkpointed state, including its ``fresh`` column, and whether it has converged.
    """
    if "fresh" not in state.columns:
        state = state.withColumn(
            "fresh", F.coalesce(*_get_search_columns(state)).isNotNull()
        )
    with pinned(edges) as (matrix,):
        for remaining_hops in reversed(range(max_hops)):
            next_state = _hop(matrix, state)
            state, metrics = checkpointer.advance_cheaply(
                next_state, remaining_hops, fresh=F.count_if("fresh")
            )
            if not metrics["fresh"]:
                return checkpointer.finish(state), True
    return state, False


def _hop(matrix: CachedMatrix, state: DataFrame) -> DataFrame:
    return _update_state(state, matrix.meet(state.where("fresh")))


def _update_state(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Relax ``state`` using candidate edges ``(i, v)`` joined with their destination's values."""
    search_cols = _get_search_columns(state)
    best_candidates = candidates.groupBy("i").agg(
        *(F.expr(f"min({name} + v) offer_{name}") for name in search_cols)
    )
    min_exprs = {name: f"least({name}, offer_{name})" for name in search_cols}
    return state.join(best_candidates.hint("merge"), "i", "left").selectExpr(
        "i",
        *(f"{min_exprs[name]} as {name}" for name in search_cols),
        " or ".join(
            f"{min_exprs[name]} is distinct from {name}" for name in search_cols
        )
        + " as fresh",
    )


def _get_search_columns(state: DataFrame) -> list[str]:
    return [name for name in state.columns if name not in ("i", "fresh")]


def relax_until_converged(edges: DataFrame, initial_state: DataFrame) -> DataFrame:
    """Return the converged state of the nodes reached by any search. Weights must be non-negative.

    Plain relaxation advances one edge per hop. If convergence is slow, each hop also contracts a
    subset of the lowest-degree nodes, replacing their edges with distance-preserving shortcuts.
    A sparse, high-diameter graph then shrinks by a constant factor per hop. Finally, contracted
    nodes get their values from their former neighbours, in reverse order of contraction.
    """
    search_cols = _get_search_columns(initial_state)
    endpoints = edges.selectExpr("explode(array(i, j)) as i")
    by_node = endpoints.unionByName(initial_state, allowMissingColumns=True).groupBy(
        "i"
    )
    state_checkpointer = IterationCheckpointer()
    edge_checkpointer = IterationCheckpointer()
    contractions = []
    state, _ = state_checkpointer.advance(
        by_node.agg(*(F.min(name).alias(name) for name in search_cols))
    )
    state, converged = relax(edges, state, HOPS_BEFORE_BYPASSING, state_checkpointer)
    while not converged:
        contractible_nodes, metrics = materialize_with_metrics(
            _find_contractible_nodes(edges, state, len(contractions))
        )
        if metrics["rows"]:
            contractions.append(
                contractible_nodes.selectExpr("k as i", "inline(leaving) as (j, v)")
            )
            edges, _ = edge_checkpointer.advance(
                _contract_nodes(edges, contractible_nodes)
            )
        state, converged = relax(
            edges,
            state,
            1 if metrics["rows"] else HOPS_BEFORE_BYPASSING,
            state_checkpointer,
        )
    for out_edges in reversed(contractions):
        candidates = lookup_join(out_edges, state.withColumnRenamed("i", "j"), "j")
        state, _ = state_checkpointer.advance(_update_state(state, candidates))
    return state.drop("fresh").dropna("all", subset=search_cols)


def _find_contractible_nodes(
    edges: DataFrame, state: DataFrame, seed: int
) -> DataFrame:
    """Return an independent set of non-frontier nodes ``k`` with their adjacency lists.

    A candidate is selected if fewer paths pass through it than through any neighbouring candidate,
    with ties broken by a hash. High-degree nodes are never candidates, so the lists stay short.
    """
    incident_edges = edges.where("i != j").selectExpr(
        "stack(2, i, j, false, j, i, true) as (k, other, enters)", "v"
    )
    path_count_expr = "double(greatest(count_if(enters), 1)) * greatest(count_if(not enters), 1) as paths"
    candidates = materialize(
        incident_edges.groupBy("k")
        .agg(F.expr(path_count_expr))
        .where(F.col("paths") <= MAX_BYPASSES)
        .join(state.where("fresh").selectExpr("i as k"), "k", "left_anti")
        .selectExpr("k", f"struct(paths, xxhash64({seed}, k) as luck) as rank")
    )
    ranked_edges = lookup_join(
        lookup_join(incident_edges, candidates, "k"),
        candidates.toDF("other", "rival"),
        "other",
        "left",
    )
    adjacency_lists = ranked_edges.groupBy("k").agg(
        F.expr("every(rival is null or rank < rival) as chosen"),
        F.expr("collect_list((other, v)) filter (where enters) as entering"),
        F.expr("collect_list((other, v)) filter (where not enters) as leaving"),
    )
    return adjacency_lists.where("chosen")


def _contract_nodes(edges: DataFrame, contractible_nodes: DataFrame) -> DataFrame:
    """Replace the given nodes' edges with shortcuts. A null weight marks an edge for deletion."""
    in_edges = contractible_nodes.selectExpr(
        "k", "inline(entering) as (i, a)", "leaving"
    )
    shortcuts = in_edges.selectExpr("i", "a", "inline(leaving) as (j, b)").where(
        "i != j"
    )
    out_edges = contractible_nodes.selectExpr("k", "explode(leaving.other) as j")
    changes = (
        shortcuts.selectExpr("i", "j", "a + b as v")
        .union(in_edges.selectExpr("i", "k", "null"))
        .union(out_edges.selectExpr("k", "j", "null"))
    )
    by_edge = edges.select("i", "j", "v").union(changes).groupBy("i", "j")
    return by_edge.agg(F.expr("if(count(v) = count(*), min(v), null) as v")).dropna()
