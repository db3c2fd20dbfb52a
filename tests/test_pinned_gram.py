"""Tests for computing singular vectors of large matrices with paired (Gram) products."""

import numpy as np
import pytest

from cellweave.learning import factors
from cellweave.plans import pinned_gram
from cellweave.session import settings
from tests.support import (
    LONG_MAX,
    NO_BROADCAST,
    create_matrix_df,
    collect_by_key,
    random_cells,
    shuffled_bytes,
)


def reference_svd(cells_df):
    """Return column indices, singular values and vectors, with each largest loading positive."""
    result = collect_by_key(factors.top_singular_vectors(cells_df), 2)
    components, columns = (sorted(set(keys)) for keys in zip(*result))
    sigmas, vectors = np.array([[result[n, j] for j in columns] for n in components]).T
    signs = np.sign(vectors.max(axis=0) + vectors.min(axis=0))
    return columns, sigmas[0], vectors * signs


def test_paired_products_return_same_vectors_with_less_shuffle(spark):
    cells_df = create_matrix_df(
        spark, random_cells(1, 4000, 1600, 0.005) | {(LONG_MAX, LONG_MAX): 20}
    )
    (columns, sigmas, vectors), baseline_bytes = shuffled_bytes(
        spark, lambda: reference_svd(cells_df)
    )
    with settings(spark, NO_BROADCAST):
        actual, paired_bytes = shuffled_bytes(spark, lambda: reference_svd(cells_df))
    assert actual[0] == columns
    assert actual[1] == pytest.approx(sigmas, rel=1e-10)
    assert actual[2] == pytest.approx(vectors, abs=1e-10)
    assert paired_bytes < baseline_bytes / 2


def test_blocks_with_column_subsets_return_same_vectors(spark, monkeypatch):
    cells_df = create_matrix_df(
        spark, random_cells(2, 150, 200, 0.02) | {(n, n): 30 + 9 * n for n in range(5)}
    )
    columns, sigmas, vectors = reference_svd(cells_df)
    monkeypatch.setattr(
        pinned_gram, "plan_layout", lambda *_: pinned_gram.BlockLayout(16, 6, 5)
    )
    monkeypatch.delattr(factors, "_iterate_singly")
    with settings(spark, NO_BROADCAST):
        actual = reference_svd(cells_df)
    assert actual[0] == columns
    assert actual[1] == pytest.approx(sigmas, rel=1e-10)
    assert actual[2] == pytest.approx(vectors, abs=1e-10)


@pytest.mark.parametrize(
    ("diagonal", "sigmas"),
    [
        ([10**10, 80, 70, 60, 50, *[1] * 20], [10**10, 80, 70, 60, 50]),
        ([3, 2, 0], [3, 2]),
    ],
    ids=["one towering cell", "rank two"],
)
def test_gram_iteration_preserves_rank_and_singular_values(
    spark, no_broadcast, diagonal, sigmas
):
    cells_df = create_matrix_df(spark, {(n, n): v for n, v in enumerate(diagonal)})
    assert reference_svd(cells_df)[1] == pytest.approx(sigmas, rel=1e-4)


def test_rows_fit_bands_detects_oversized_row(spark, monkeypatch):
    monkeypatch.setattr(pinned_gram, "CELLS_PER_BAND", 2000)
    uniform_df = spark.range(20_000).selectExpr("id as i", "id as j", "1L as v")
    assert pinned_gram.rows_fit_bands(uniform_df, 20_000)
    assert not pinned_gram.rows_fit_bands(
        uniform_df.selectExpr("least(i, 12000) as i", "j"), 20_000
    )


@pytest.mark.parametrize("cells", [10**6, 10**8, 10**10, 10**12])
@pytest.mark.parametrize("per_column", [1, 20, 10**5])
def test_layout_uses_all_cores_and_limits_task_size(cells, per_column):
    layout = pinned_gram.plan_layout(cells, cells // per_column, 16, cores=12)
    columns_per_block = min(cells / per_column, cells / layout.blocks)
    assert layout.blocks > 1 and layout.blocks * layout.sharers >= 12
    assert cells / layout.blocks <= pinned_gram.CELLS_PER_BLOCK
    assert columns_per_block * layout.share <= pinned_gram.NUMBERS_PER_TASK
