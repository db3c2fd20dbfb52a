"""Seeded matrix sampling and sketching methods that preserve products in expectation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.draws import random_int, random_signs, random_uniform
from cellweave.functions.indices import require_positive
from cellweave.functions.vectors import elementwise
from cellweave.operators.cells import drop_zeros, transpose
from cellweave.operators.terms import product_terms, sum_of_terms
from cellweave.plans.lineage import materialize, materialize_with_metrics
from cellweave.plans.skew import repartition_with_salt, lookup_join

# Candidate sampling thresholds, as multiples of a baseline that always meets the variance budget.
CANDIDATE_THRESHOLDS = tuple(1.25**step for step in range(24))


def sparsify(cells: DataFrame, threshold: int = 200, seed: int = 42) -> DataFrame:
    """Sample each cell with probability ``|v| / threshold`` and scale it to magnitude ``threshold``.

    Larger cells are kept unchanged, so the expected value of every cell is preserved.
    """
    require_positive(threshold=threshold)
    draw = random_int(threshold, seed, "sparsify", "i", "j")
    value = F.col("v")
    rescaled = F.expr(
        f"if(v > 0, greatest(v, {threshold}), least(v, -{threshold})) as v"
    )
    return cells.where((value > draw) | (value < -draw)).select("i", "j", rescaled)


def project_rows(cells: DataFrame, width: int = 32, seed: int = 42) -> DataFrame:
    """Return ``(i, projected)``, a random projection of each row that roughly preserves distances.

    Rows are multiplied by a random sign matrix. The signs for a column come from the bits of its
    hash, so that matrix is never stored or joined.
    """
    require_positive(width=width)
    with_signs = repartition_with_salt(cells, "i").withColumn(
        "signs", random_signs(width, seed, "projection", "j")
    )
    sums = elementwise(f"sum(v * signs[{{n}}]) / {math.sqrt(width)}D", width)
    return with_signs.groupBy("i").agg(sums.alias("projected"))


def estimate_gram_matrix(
    cells: DataFrame, relative_error: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return an unbiased estimate of the upper triangle of ``transpose(cells) * cells``.

    The diagonal is cheap, so it is computed exactly. The rest uses importance sampling: rows are
    sampled with probability proportional to their squared norm, then reweighted. The sample is the
    smallest whose expected error stays within ``relative_error`` of the diagonal's norm, so its
    size levels off as the row count grows.
    """
    values = drop_zeros(cells).selectExpr("i", "j", "double(v) as v")
    squared_norms, metrics = materialize_with_metrics(
        values.selectExpr("stack(2, true, i, false, j) as (is_row, i)", "v")
        .groupBy("is_row", "i")
        .agg(F.expr("sum(v * v) as mass")),
        mass=F.expr("sum(if(is_row, mass, 0))"),
        diagonal=F.expr("sum(if(is_row, 0, mass * mass))"),
    )
    diagonal = squared_norms.where("not is_row").selectExpr("i", "i as j", "mass as v")
    if not metrics["rows"]:
        return diagonal

    squared_row_norms = squared_norms.where("is_row")
    threshold = _find_max_threshold(
        squared_row_norms, metrics["mass"], relative_error**2 * metrics["diagonal"]
    )
    weights = squared_row_norms.select(
        "i", F.greatest(threshold / F.col("mass"), F.lit(1.0)).alias("weight")
    )
    sampled_rows = weights.where(
        random_uniform(seed, "gram", "i") * F.col("weight") < 1
    )
    sample = materialize(lookup_join(values, sampled_rows, "i"))
    weighted = sample.selectExpr("i", "j", "v * weight as v")
    terms = product_terms(transpose(weighted), sample.drop("weight")).where("i < j")
    return terms.groupBy("i", "j").agg(sum_of_terms()).unionByName(diagonal)


def _find_max_threshold(
    squared_row_norms: DataFrame, total_mass: float, variance_budget: float
) -> float:
    """Return the largest candidate threshold ``t`` that stays within the variance budget.

    A row with squared norm ``m``, sampled with probability ``m / t``, adds a variance below
    ``(t - m) m / 2``.
    """
    candidates = [
        factor * 2 * variance_budget / total_mass for factor in CANDIDATE_THRESHOLDS
    ]
    variances = squared_row_norms.agg(
        *(
            F.expr(f"sum(greatest({candidate!r}D - mass, 0) * mass) / 2")
            for candidate in candidates
        )
    ).first()
    within_budget = (
        c for c, variance in zip(candidates, variances) if variance <= variance_budget
    )
    return max(within_budget, default=candidates[0])
