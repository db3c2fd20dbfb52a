"""Low-rank factorisations. Factors stay distributed; only rank-sized matrices are collected."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.draws import random_uniform
from cellweave.functions.indices import require_positive
from cellweave.functions.vectors import literal_array
from cellweave.operators.cells import positive_cells, transpose
from cellweave.operators.tall import map_rows, triangular_factor
from cellweave.plans.lineage import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)
from cellweave.plans.pinned import pinned
from cellweave.plans.pinned_gram import CachedGram, pinned_gram, rows_fit_bands
from cellweave.plans.sizing import can_broadcast

# Oversampling beyond the requested components. It is cheap and speeds up convergence.
SPARE_DIRECTIONS = 11
# Singular values below this fraction of the largest are floating-point noise.
NUMERICAL_ZERO = 1e-12
# Fusing two products squares the singular values. Above this ratio, eight digits stay accurate.
WEAKEST_WHEN_SQUARED = 1e-4
COORDINATE_SWEEPS = 30

# Singular values, and the right singular vectors as a dense matrix ``(i, vals)``.
Spectrum = tuple[np.ndarray, DataFrame]


def _random_row(index: Column, width: int, seed: int, centre: float) -> Column:
    """Return an array of uniform random values centred on ``centre``."""
    return F.transform(
        literal_array(range(width)),
        lambda n: random_uniform(seed, "start", index, n) + (centre - 0.5),
    )


def _random_columns(
    cells: DataFrame, width: int, seed: int, centre: float
) -> DataFrame:
    """Return a dense uniform random row centred on ``centre`` for every column of ``cells``."""
    random_row = _random_row(F.col("i"), width, seed, centre)
    return cells.selectExpr("j as i").distinct().withColumn("vals", random_row)


def top_singular_vectors(
    cells: DataFrame, count: int = 5, tolerance: float = 0.04, seed: int = 42
) -> DataFrame:
    """Return the top right singular vectors as ``(component, j, sigma, loading)``, numbered from 1.

    Uses randomised subspace iteration: a random basis is multiplied alternately by the matrix and
    its transpose, and orthonormalised after each product. Even without a spectral gap, the error
    decays as one over the number of products. It is therefore estimated as the last relative
    change times that number, and must drop below ``tolerance``. A matrix of rank below ``count``
    gives fewer components.

    For large matrices, pairs of products are fused into one pass to move far less data, unless a
    row is too long for one task or the singular values span too wide a range.
    """
    require_positive(count=count)
    values, metrics = materialize_with_metrics(
        cells, columns=F.approx_count_distinct("j")
    )
    width = count + SPARE_DIRECTIONS
    spectrum = None
    if (
        metrics["rows"]
        and not can_broadcast(values)
        and rows_fit_bands(values, metrics["rows"])
    ):
        with pinned_gram(values, metrics["rows"], metrics["columns"], width) as gram:
            spectrum = _iterate_fused_products(gram, count, width, tolerance, seed)
    sigmas, vectors = spectrum or _iterate_singly(values, count, width, tolerance, seed)

    sigma = literal_array(sigmas)[F.col("pos")]
    return vectors.select("i", F.posexplode("vals")).select(
        F.expr("pos + 1 as component"),
        F.col("i").alias("j"),
        sigma.alias("sigma"),
        F.col("col").alias("loading"),
    )


def _iterate_singly(
    values: DataFrame, count: int, width: int, tolerance: float, seed: int
) -> Spectrum:
    """Run subspace iteration, checkpointing every product. Works for any matrix."""
    basis = _random_columns(values, width, seed, centre=0)
    checkpointer = IterationCheckpointer(keep=2)
    prev_sigmas = np.zeros(width)
    with pinned(values, transpose(values)) as (forward, backward):
        for num_products, matrix in enumerate(
            itertools.cycle([forward, backward]), start=1
        ):
            product, _ = checkpointer.advance(matrix.times_dense(basis, width))
            _, sigmas, directions = np.linalg.svd(triangular_factor(product, width))
            width = int(np.sum(sigmas > NUMERICAL_ZERO * sigmas[0]))
            count = min(count, width)
            error = _estimate_remaining_error(
                prev_sigmas[:count], sigmas[:count], num_products
            )
            if count == 0 or (matrix is forward and error < tolerance):
                return sigmas, _multiply_by_local_matrix(basis, directions[:count].T)
            basis = _multiply_by_local_matrix(
                product, directions[:width].T / sigmas[:width]
            )
            prev_sigmas = sigmas


def _iterate_fused_products(
    gram: CachedGram, count: int, width: int, tolerance: float, seed: int
) -> Spectrum | None:
    """Run subspace iteration with both products fused into one pass.

    Returns None if squaring the singular values would lose a direction to rounding error. The
    small matrix that orthonormalises the first product is applied after the second.
    """
    basis = gram.vectors(lambda index: _random_row(index, width, seed, centre=0))
    prev_sigmas = np.zeros(width)
    for num_products in itertools.count(1, 2):
        product = gram.times(basis)
        inner_products, r_factor = gram.measure(basis, product)
        _, squared_sigmas, directions = np.linalg.svd(inner_products, hermitian=True)
        sigmas = np.sqrt(squared_sigmas)
        if sigmas[-1] <= WEAKEST_WHEN_SQUARED * sigmas[0]:
            return None
        if (
            _estimate_remaining_error(prev_sigmas[:count], sigmas[:count], num_products)
            < tolerance
        ):
            return sigmas, materialize(gram.rows(basis.times(directions[:count].T)))
        whitening = directions.T / sigmas
        _, prev_sigmas, directions = np.linalg.svd(r_factor @ whitening)
        basis = product.times(whitening @ directions.T / prev_sigmas)


def _estimate_remaining_error(
    prev_sigmas: np.ndarray, sigmas: np.ndarray, num_products: int
) -> float:
    relative_change = np.abs(1 - prev_sigmas / sigmas).max(initial=0)
    return relative_change * num_products if num_products > 1 else np.inf


def _multiply_by_local_matrix(dense: DataFrame, local_matrix: np.ndarray) -> DataFrame:
    return map_rows(dense, lambda rows: rows @ local_matrix)


def nonnegative_factorisation(
    cells: DataFrame, rank: int = 5, tolerance: float = 0.01, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Return non-negative dense factors ``(i, vals)`` for rows and columns with a positive cell.

    All other positions are treated as zero. Runs alternating non-negative least squares until the
    relative increase in the explained sum of squares is at most ``tolerance``.
    """
    require_positive(rank=rank)
    values = materialize(positive_cells(cells))
    lower = zip(*np.tril_indices(rank))
    gram_sql = ", ".join(f"coalesce(sum(vals[{a}] * vals[{b}]), 0)" for a, b in lower)
    checkpointer = IterationCheckpointer(keep=2)

    def checkpoint(factor: DataFrame) -> tuple[DataFrame, np.ndarray]:
        checkpointed, metrics = checkpointer.advance(
            factor, gram=F.expr(f"array({gram_sql})")
        )
        gram = np.zeros((rank, rank))
        gram[np.tril_indices(rank)] = metrics["gram"]
        return checkpointed, gram + np.tril(gram, -1).T

    columns, column_gram = checkpoint(_random_columns(values, rank, seed, centre=0.5))
    explained = 0.0
    with pinned(values, transpose(values)) as (matrix, transposed):
        while True:
            targets = matrix.times_dense(columns, rank)
            rows, row_gram = checkpoint(
                _solve_nonnegative_least_squares(targets, column_gram)
            )
            targets = transposed.times_dense(rows, rank)
            columns, column_gram = checkpoint(
                _solve_nonnegative_least_squares(targets, row_gram)
            )
            # At a least squares optimum, the explained sum of squares equals that of the fit.
            prev_explained, explained = explained, float(np.sum(row_gram * column_gram))
            if explained - prev_explained <= tolerance * explained:
                return rows, columns


def _solve_nonnegative_least_squares(targets: DataFrame, gram: np.ndarray) -> DataFrame:
    """For each row ``t``, minimise ``x gram x - 2 t x`` over ``x >= 0`` by coordinate descent."""
    coordinates = list(np.flatnonzero(np.diag(gram) > 0)) * COORDINATE_SWEEPS

    def solve(rows: np.ndarray) -> np.ndarray:
        x = np.zeros_like(rows)
        for n in coordinates:
            x[:, n] = np.maximum(x[:, n] + (rows[:, n] - x @ gram[n]) / gram[n, n], 0)
        return x

    return map_rows(targets, solve)
