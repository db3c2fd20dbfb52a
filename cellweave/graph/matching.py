"""Approximate maximum-weight bipartite matching of rows to columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.operators.cells import drop_zeros
from cellweave.plans.lineage import IterationCheckpointer, materialize
from cellweave.plans.skew import lookup_join
from cellweave.plans.stacking import union_all


def greedy_weighted_matching(cells: DataFrame) -> DataFrame:
    """Greedily select non-zero cells by magnitude, at most one per row and column.

    Each iteration matches the cells that rank first in both their row and their column, then
    removes those rows and columns. Every unmatched cell shares a row or column with a match at
    least as large, so the total weight is at least half the optimum. Ties are broken by a hash of
    the position, so even a matrix of equal values takes a logarithmic number of iterations.
    """
    checkpointer = IterationCheckpointer()
    candidates, metrics = checkpointer.advance(drop_zeros(cells).select("i", "j", "v"))
    matches = [cells.select("i", "j", "v").limit(0)]
    while metrics["rows"]:
        # Encode column ``j`` as ``~j`` to distinguish it from row ``j``. Rank by negated magnitude,
        # which does not overflow even for the minimum integer.
        ranked_cells = candidates.selectExpr(
            "explode(array(i, ~j)) as line",
            "struct(if(v > 0, -v, v) as rank, xxhash64(i, j) as luck, i, j, v) as cell",
        )
        best_cells = ranked_cells.groupBy("line").agg(F.min("cell").alias("cell"))
        mutual_best = (
            best_cells.groupBy("cell.i", "cell.j", "cell.v").count().where("count = 2")
        )
        matches.append(materialize(mutual_best.drop("count")))
        for index_col in "ij":
            candidates = lookup_join(
                candidates, matches[-1].select(index_col), index_col, "left_anti"
            )
        candidates, metrics = checkpointer.advance(candidates)
    return union_all(matches)
