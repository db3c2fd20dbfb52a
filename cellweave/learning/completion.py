"""Low-rank matrix completion: predict missing cells from the observed ones."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.draws import random_signs
from cellweave.functions.indices import require_positive
from cellweave.functions.vectors import dot
from cellweave.operators.cells import transpose
from cellweave.operators.tall import map_rows
from cellweave.plans.lineage import IterationCheckpointer, materialize_with_metrics
from cellweave.plans.pinned import CachedMatrix, pinned
from cellweave.plans.skew import lookup_join

INITIAL_FACTOR = 0.3


@dataclass(frozen=True)
class CompletionModel:
    """Low-rank model ``mean + scale * (row offset + column offset + row factors . column factors)``.

    ``rows`` and ``columns`` hold ``(i, vals)``, with ``rank`` factors followed by the offset.
    """

    mean: float
    scale: float
    rank: int
    rows: DataFrame
    columns: DataFrame

    def predict(self, positions: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to positions ``(i, j)``. Unseen indices contribute zero."""
        joined = lookup_join(positions, self.rows.toDF("i", "of_row"), "i", "left")
        joined = lookup_join(joined, self.columns.toDF("j", "of_column"), "j", "left")
        offsets = [F.col(side)[self.rank] for side in ("of_row", "of_column")]
        terms = [dot("of_row", "of_column", self.rank), *offsets]
        predicted = self.mean + self.scale * sum(
            F.coalesce(term, F.lit(0.0)) for term in terms
        )
        return joined.select(*positions.columns, predicted.alias("predicted"))


def fit_completion(
    known: DataFrame,
    rank: int = 3,
    iterations: int = 3,
    factor_penalty: float = 5.0,
    offset_penalty: float = 1.5,
    seed: int = 42,
) -> CompletionModel:
    """Fit the model to the ``known`` cells by alternating least squares (ALS).

    The penalties apply to values scaled to unit variance. The normal equations of a row or column
    are sums over its cells, so partial aggregation spreads a skewed key across tasks.
    """
    require_positive(rank=rank, iterations=iterations)
    if min(factor_penalty, offset_penalty) <= 0:
        raise ValueError("penalties must be positive")
    known, metrics = materialize_with_metrics(
        known, mean=F.avg("v"), scale=F.stddev_pop("v")
    )
    mean = metrics["mean"] or 0.0
    scale = metrics["scale"] or 1.0
    scaled_sql = f"(v - {mean!r}D) / {scale!r}D"
    penalty = np.diag([factor_penalty] * rank + [offset_penalty])

    init = F.transform(
        random_signs(rank, seed, "start", "i"), lambda sign: sign * INITIAL_FACTOR
    )
    columns = (
        known.selectExpr("j as i")
        .distinct()
        .withColumn("vals", F.array_append(init, 0.0))
    )
    checkpointer = IterationCheckpointer(keep=2)
    with pinned(known, transpose(known)) as (matrix, transposed):
        for _ in range(iterations):
            rows, _ = checkpointer.advance(
                _best_response(matrix, scaled_sql, columns, penalty)
            )
            columns, _ = checkpointer.advance(
                _best_response(transposed, scaled_sql, rows, penalty)
            )
    return CompletionModel(mean, scale, rank, rows, columns)


def _best_response(
    matrix: CachedMatrix, scaled_sql: str, fixed: DataFrame, penalty: np.ndarray
) -> DataFrame:
    """Fit a per-row ridge regression of ``scaled_sql`` on the ``fixed`` factors and an intercept.

    The normal equations are much larger than their inputs, so the inputs are shuffled instead.
    """
    size = len(penalty)
    factors = [f"vals[{n}] as factor{n}" for n in range(size - 1)]
    joined = matrix.meet_by_row(
        fixed, *factors, f"{scaled_sql} - vals[{size - 1}] as target"
    )
    inputs = [*(f"factor{n}" for n in range(size - 1)), "1D"]
    lower = np.tril_indices(size)
    sums = [f"sum({term} * target)" for term in inputs]
    sums += [f"sum({inputs[a]} * {inputs[b]})" for a, b in zip(*lower)]
    equations = joined.groupBy("i").agg(F.array(*map(F.expr, sums)).alias("vals"))

    def solve(packed: np.ndarray) -> np.ndarray:
        grams = np.zeros((len(packed), size, size))
        grams[:, lower[0], lower[1]] = grams[:, lower[1], lower[0]] = packed[:, size:]
        return np.linalg.solve(grams + penalty, packed[:, :size, None])[:, :, 0]

    return map_rows(equations, solve)
