"""Symmetric positive definite linear systems, with the unknowns held as a table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.graph.edges import degrees, undirected_edges, get_nodes
from cellweave.operators.cells import symmetrize, transpose
from cellweave.plans.lineage import IterationCheckpointer, materialize
from cellweave.plans.pinned import pinned
from cellweave.plans.skew import lookup_join


class ConvergenceStats(NamedTuple):
    """How far an iterate ``x`` is from solving ``M x = b``, with residual ``r = b - M x``."""

    residual_square: float
    rhs_square: float
    descent: float
    """``x . (b + r)``: by how much ``x M x - 2 b x`` has fallen since ``x = 0``."""


def conjugate_gradient(
    system: DataFrame,
    apply: Callable[[DataFrame], DataFrame],
    is_done: Callable[[ConvergenceStats], bool],
    max_iterations: int,
) -> DataFrame:
    """Solve ``(N + diag(shift)) x = b`` for ``(i, x)``, or raise ``RuntimeError``.

    ``system`` holds ``(i, b, shift, diagonal)``, where ``diagonal`` is that of the whole matrix and
    serves as preconditioner. ``apply`` maps a vector ``(i, x)`` to ``N`` times it. In the variant
    of Chronopoulos and Gear all inner products of an iteration are taken together, so an iteration
    is a single job.
    """
    states = IterationCheckpointer()
    fixed = ["i", "b", "shift", "diagonal"]
    state = system.selectExpr(*fixed, "0D as x", "b as r", "0D as p", "0D as s")
    alpha = gamma = None
    for steps_left in range(max_iterations, -1, -1):
        # ``w`` is the matrix times the preconditioned residual, and ``s`` the matrix times ``p``.
        applied = apply(state.selectExpr("i", "r / diagonal as x")).toDF("i", "w")
        joined = state.join(applied.hint("merge"), "i", "left")
        state, seen = states.advance_cheaply(
            joined.withColumn("w", F.expr("coalesce(w, 0) + shift * r / diagonal")),
            steps_left,
            gamma=F.expr("sum(r * r / diagonal)"),
            delta=F.expr("sum(w * r / diagonal)"),
            progress=F.expr("array(sum(r * r), sum(b * b), sum(x * (b + r)))"),
        )
        if not seen["gamma"] or is_done(ConvergenceStats(*seen["progress"])):
            return states.advance(state.select("i", "x"))[0]
        beta = seen["gamma"] / gamma if gamma else 0.0
        gamma = seen["gamma"]
        alpha = gamma / (seen["delta"] - (beta * gamma / alpha if alpha else 0.0))
        direction = f"(r / diagonal + {beta!r}D * p)"
        image = f"(w + {beta!r}D * s)"
        state = state.selectExpr(
            *fixed,
            f"x + {alpha!r}D * {direction} as x",
            f"r - {alpha!r}D * {image} as r",
            f"{direction} as p",
            f"{image} as s",
        )
    raise RuntimeError(
        f"the residual is still too large after {max_iterations} iterations"
    )


def smooth_over_graph(
    cells: DataFrame,
    vector: DataFrame,
    tolerance: float = 1e-4,
    max_iterations: int = 500,
) -> DataFrame:
    """``(node, y)`` with ``(I + L) y = b``, for the graph's Laplacian and a vector ``(i, x)``.

    Missing and null elements of the vector are 0. The residual ends at most ``tolerance`` times as
    long as ``b``; otherwise the call fails.
    """
    edges = materialize(undirected_edges(cells))
    nodes = get_nodes(cells).join(degrees(edges), "i", "left").join(vector, "i", "left")
    system = nodes.selectExpr(
        "i",
        "double(coalesce(x, 0)) as b",
        "coalesce(degree, 0) + 1 as shift",
        "coalesce(degree, 0) + 1 as diagonal",
    )
    system = materialize(system)
    with pinned(symmetrize(edges).withColumn("v", F.lit(-1))) as (neighbours,):
        solution = conjugate_gradient(
            system,
            neighbours.times_vector,
            lambda now: now.residual_square < tolerance**2 * now.rhs_square,
            max_iterations,
        )
    return solution.toDF("node", "y")


def fit_ridge_regression(
    features: DataFrame,
    targets: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-3,
    max_iterations: int = 500,
) -> DataFrame:
    """``(j, support, weight)`` with the least squared error plus ``penalty`` times squared weights.

    Training rows have a cell and a non-null ``target``; ``support`` counts a column's cells there.
    Conjugate gradients run until the loss is provably within ``tolerance`` of its minimum. The
    normal equations are never formed, so an iteration is linear in the number of cells.
    """
    if penalty <= 0:
        raise ValueError(f"penalty must be positive, not {penalty!r}")
    known = targets.where(F.col("target").isNotNull()).selectExpr(
        "i", "double(target) as target"
    )
    training = materialize(
        lookup_join(features.selectExpr("i", "j", "double(v) as v"), known, "i")
    )
    system = materialize(
        training.groupBy(F.col("j").alias("i")).agg(
            F.count("*").alias("support"),
            F.expr("sum(v * target) as b"),
            F.lit(penalty).alias("shift"),
            (F.expr("sum(v * v)") + penalty).alias("diagonal"),
        )
    )
    weights = _solve_normal_equations(
        training, system, penalty, tolerance, max_iterations
    )
    return system.join(weights, "i").selectExpr("i as j", "support", "x as weight")


def _solve_normal_equations(
    training: DataFrame,
    system: DataFrame,
    penalty: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    targets = training.select("i", "target").distinct()
    (initial_loss,) = targets.selectExpr("sum(target * target)").first()

    def is_done(now: ConvergenceStats) -> bool:
        # No eigenvalue is below the penalty, which bounds how much further the loss can fall.
        excess = now.residual_square / penalty
        return excess <= tolerance * (initial_loss - now.descent - excess)

    values = training.drop("target")
    with pinned(values, transpose(values)) as (to_rows, to_columns):

        def normal_product(vector: DataFrame) -> DataFrame:
            return to_columns.times_vector(to_rows.times_vector(vector))

        return conjugate_gradient(system, normal_product, is_done, max_iterations)
