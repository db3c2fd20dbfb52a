"""PageRank and HITS scores computed by power iteration."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.indices import require_positive
from cellweave.operators.cells import positive_cells, transpose
from cellweave.operators.tall import sum_by_index
from cellweave.plans.lineage import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)
from cellweave.plans.pinned import pinned
from cellweave.plans.skew import lookup_join

# Normalize scores after this many products so that even the largest cells cannot overflow a double.
PRODUCTS_PER_RESCALE = 4


def compute_pagerank(
    cells: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return PageRank ``(node, score)`` after a fixed number of iterations.

    Initial scores are uniform and sum to 1. Positive cells are weighted edges. The score of a
    dangling node (one without outgoing edges) is redistributed across all nodes.
    """
    require_positive(iterations=iterations)
    weights = cells.selectExpr(
        "stack(2, i, greatest(double(v), 0), j, 0D) as (i, weight)"
    )
    nodes, node_metrics = materialize_with_metrics(
        weights.groupBy("i").agg(F.sum("weight").alias("weight"))
    )
    transitions = lookup_join(positive_cells(cells), nodes, "i").select(
        "i", "j", (damping * F.col("v") / F.col("weight")).alias("v")
    )
    # Add zeros on the diagonal so that nodes without incoming edges still get a row.
    transition_matrix = transpose(transitions).unionByName(
        nodes.selectExpr("i", "i as j", "0D as v")
    )

    # Probability mass lost to damping or dangling nodes is redistributed uniformly.
    num_nodes = max(node_metrics["rows"], 1)
    scores = nodes.select("i", F.lit(1 / num_nodes).alias("x"))
    checkpointer = IterationCheckpointer()
    with pinned(materialize(transition_matrix)) as (matrix,):
        for remaining_iterations in reversed(range(iterations)):
            propagated = matrix.times_vector(scores)
            propagated, metrics = checkpointer.advance_cheaply(
                propagated, remaining_iterations, total=F.sum("x")
            )
            scores = propagated.selectExpr(
                "i", f"x + {(1 - (metrics['total'] or 0)) / num_nodes!r}D as x"
            )
    return scores.toDF("node", "score")


def compute_hits_scores(
    cells: DataFrame, iterations: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Return L2-normalized hub (row) and authority (column) scores, each as ``(i, score)``.

    Only rows and columns with a positive cell are scored. Authority scores start uniform. Each
    iteration updates hubs from authorities, then authorities from hubs. Scaling preserves a
    vector's direction, so several products share one query plan and one normalization.
    """
    require_positive(iterations=iterations)
    weights = materialize(positive_cells(cells))
    scores = weights.selectExpr("j as i", "1D as x").distinct()
    checkpointer = IterationCheckpointer(keep=2)
    normalized_scores = []
    with pinned(weights, transpose(weights)) as matrices:
        for step, matrix in enumerate(matrices * iterations, start=1):
            scores = sum_by_index(matrix.meet(scores).selectExpr("i", "v * x as x"))
            if step % PRODUCTS_PER_RESCALE == 0 or step >= 2 * iterations - 1:
                scores, metrics = checkpointer.advance(
                    scores, square=F.expr("sum(x * x)")
                )
                scores = scores.withColumn(
                    "x", F.col("x") / math.sqrt(metrics["square"] or 1)
                )
                normalized_scores.append(scores.toDF("i", "score"))
    return normalized_scores[-2], normalized_scores[-1]
