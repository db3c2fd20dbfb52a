"""Tests for the distribution and determinism of random matrix generation."""

import math
from collections import Counter

import pytest

from cellweave import random_matrix
from cellweave.queries import text
from cellweave.sources import random
from tests.support import collect_cells, collect_by_key


def assert_binomial(observed, trials, prob):
    assert abs(observed - trials * prob) <= 5 * math.sqrt(trials * prob * (1 - prob))


def assert_uniformly_random(matrix, rows, cols, density, values):
    assert all(
        0 <= i < rows and 0 <= j < cols and v in values for (i, j), v in matrix.items()
    )
    assert_binomial(len(matrix), rows * cols, density)
    value_counts = Counter(matrix.values())
    for value in values:
        assert_binomial(value_counts[value], rows * cols, density / len(values))
    quadrant_counts = Counter((i < rows // 2, j < cols // 2) for i, j in matrix)
    for (is_top, is_left), count in quadrant_counts.items():
        area = (rows + 1 - is_top) // 2 * ((cols + 1 - is_left) // 2)
        assert_binomial(count, area, density)

    # Check the row length distribution too: the right mean density does not imply independence.
    mean_length = int(cols * density)
    log_prob_empty = math.log1p(-density)
    prob_short_row = sum(
        math.comb(cols, n) * density**n * math.exp(log_prob_empty * (cols - n))
        for n in range(mean_length + 1)
    )
    row_lengths = Counter(i for i, _ in matrix)
    assert_binomial(
        sum(row_lengths[i] <= mean_length for i in range(rows)), rows, prob_short_row
    )


@pytest.mark.parametrize(
    ("rows", "cols", "density"),
    [
        (3000, 1001, 0.02),
        (2000, 101, 0.2),
        (1000, 60, 0.6),
        (20000, 3, 0.1),
        (5000, 10**15, 5e-15),
    ],
)
def test_cells_are_independent_and_uniform(spark, rows, cols, density):
    matrix = collect_cells(random_matrix(spark, rows, cols, density))
    assert_uniformly_random(matrix, rows, cols, density, range(1, 11))


@pytest.mark.parametrize(("density", "cells"), [(0, 0), (1, 35)])
def test_extreme_densities(spark, density, cells):
    assert len(collect_cells(random_matrix(spark, 5, 7, density))) == cells


def test_output_depends_on_seed_and_name_but_not_partitioning(spark, monkeypatch):
    def generate_cells(**options):
        return collect_cells(random_matrix(spark, 200, 200, 0.05, **options))

    baseline = generate_cells()
    monkeypatch.setattr(random, "DRAWS_PER_TASK", 100)
    assert generate_cells() == baseline
    for other in (generate_cells(seed=43), generate_cells(name="other")):
        assert_binomial(len(baseline.keys() & other.keys()), 200 * 200, 0.05**2)


@pytest.mark.parametrize(
    "arguments", [(0, 5, 0.1), (5, -1, 0.1), (5, 5, 1.1), (5, 5, math.nan)]
)
def test_rejects_invalid_shape_or_density(spark, arguments):
    with pytest.raises(ValueError):
        random_matrix(spark, *arguments)


def test_generated_pairs_scale_with_dataset_size(spark, data):
    ((n,),) = data.rows("SELECT count(*) FROM dense_rows")
    actual = collect_by_key(text.generate_square_pair(spark, data.folder), 3)
    actual |= collect_by_key(text.generate_tagged_pair(spark, data.folder), 3)
    expected = {
        "a": (n, n, 10 / n, range(1, 11)),
        "b": (n, n, 10 / n, range(1, 11)),
        "L": (2 * n, n, 9.9 / n, range(1, 100)),
        "R": (n, math.ceil(n / 2), 9.9 / n, range(1, 100)),
    }
    for name, distribution in expected.items():
        matrix = {
            (i, j): v
            for (matrix_name, i, j), v in actual.items()
            if matrix_name == name
        }
        assert_uniformly_random(matrix, *distribution)
