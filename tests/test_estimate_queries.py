"""Tests that approximate queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from cellweave.operators.multiply import STRATEGIES
from cellweave.queries import algebra, analysis
from tests import brute_force
from tests.support import collect_by_key


def test_product_size_is_within_five_percent(spark, data):
    left = data.matrix("left")
    right = data.matrix("right")
    terms_per_cell = brute_force.product(
        dict.fromkeys(left, 1), dict.fromkeys(right, 1)
    )
    term_counts, cell_counts = Counter(), Counter()
    for (i, _), count in terms_per_cell.items():
        term_counts[i % 16] += count
        cell_counts[i % 16] += 1
    assert collect_by_key(analysis.estimate_product_size(spark, data.folder)) == {
        block: (term_counts[block], pytest.approx(cell_counts[block], rel=0.05))
        for block in term_counts
    }


def test_randomized_verification_finds_exactly_the_changed_rows(spark, data):
    left = data.matrix("left")
    original, replica = (
        brute_force.product(left, data.matrix(name)) for name in ("right", "replica")
    )
    changed_rows = {
        pos[0]
        for pos in original.keys() | replica.keys()
        if original.get(pos, 0) != replica.get(pos, 0)
    }
    assert (
        collect_by_key(analysis.verify_products_randomized(spark, data.folder)).keys()
        == changed_rows
    )


def test_product_norm_is_within_ten_percent(spark, data):
    product = brute_force.product(*map(data.matrix, ("left", "square", "right")))
    ((norm,),) = analysis.estimate_product_norm(spark, data.folder).collect()
    assert norm == pytest.approx(math.hypot(*product.values()), rel=0.1)


def test_quantiles_are_cell_values_within_rank_tolerance(spark, data):
    values = sorted(
        brute_force.product(data.matrix("left"), data.matrix("right")).values()
    )
    quantiles = collect_by_key(analysis.product_value_quantiles(spark, data.folder))
    assert sorted(quantiles) == [1, 10, 25, 50, 75, 90, 99]
    for pct, value in quantiles.items():
        lower_rank = bisect_left(values, value)
        upper_rank = bisect_right(values, value)
        assert lower_rank < upper_rank
        assert 100 * lower_rank / len(values) <= pct + 0.5
        assert 100 * upper_rank / len(values) >= pct - 0.5


def test_sampled_gram_matrix_is_within_ten_percent(spark, data):
    features = data.matrix("features")
    gram_matrix = brute_force.product(brute_force.transpose(features), features)
    exact = {(i, j): v for (i, j), v in gram_matrix.items() if i <= j}
    estimated = collect_by_key(analysis.approximate_gram_matrix(spark, data.folder), 2)
    assert estimated.keys() <= exact.keys()
    error = math.hypot(*(estimated.get(pair, 0) - v for pair, v in exact.items()))
    assert error <= 0.1 * math.hypot(*exact.values())


def test_similar_columns_has_high_recall_and_no_false_positives(spark, data):
    left = data.matrix("left")
    dot_products = brute_force.product(brute_force.transpose(left), left)
    cosines = {
        (i, j): dot / math.sqrt(dot_products[i, i] * dot_products[j, j])
        for (i, j), dot in dot_products.items()
        if i < j and dot > 0
    }
    similar_pairs = {pair for pair, cosine in cosines.items() if cosine >= 0.5 - 1e-9}
    actual = collect_by_key(algebra.approximate_similar_columns(spark, data.folder), 2)
    assert actual == pytest.approx({pair: cosines[pair] for pair in actual})
    assert actual.keys() <= similar_pairs
    assert len(actual) >= 0.95 * len(similar_pairs) > 0


def test_projection_approximately_preserves_norms_and_distances(spark, data):
    rows = brute_force.by_row(data.matrix("left"))
    projected = collect_by_key(analysis.random_projection_rows(spark, data.folder))
    assert projected.keys() == rows.keys()
    assert {len(vector) for vector in projected.values()} == {32}

    def distance(a: dict, b: dict) -> float:
        return math.hypot(*(a.get(j, 0) - b.get(j, 0) for j in a.keys() | b.keys()))

    pairs = list(zip(sorted(rows), sorted(rows)[1:]))
    norms = [(math.hypot(*projected[i]), distance(rows[i], {})) for i in rows]
    distances = [
        (math.dist(projected[i], projected[k]), distance(rows[i], rows[k]))
        for i, k in pairs
    ]
    for measurements in (norms, distances):
        assert (
            np.mean(
                [abs(actual - exact) <= 0.3 * exact for actual, exact in measurements]
            )
            >= 0.9
        )


def test_sparsified_cells_are_rescaled_and_sampled_at_expected_rate(spark, data):
    left = data.matrix("left")
    sampled = collect_by_key(analysis.sparsify_matrix(spark, data.folder), 2)
    assert sampled == {
        pos: np.sign(left[pos]) * max(abs(left[pos]), 200) for pos in sampled
    }
    assert 0 not in sampled.values()
    for cells in (left, {pos: v for pos, v in left.items() if abs(v) < 50}):
        probabilities = np.minimum(np.abs(list(cells.values())) / 200, 1)
        stddev = math.sqrt(np.sum(probabilities * (1 - probabilities)))
        assert (
            abs(len(sampled.keys() & cells.keys()) - probabilities.sum()) <= 5 * stddev
        )


def test_strategy_benchmarks_agree_on_product_and_report_shuffle_metrics(
    spark, supplied
):
    trials = analysis.compare_strategy_run_times(spark, supplied.folder).collect()
    product = brute_force.product(supplied.matrix("left"), supplied.matrix("right"))
    assert {trial.strategy for trial in trials} == set(STRATEGIES)
    assert all(trial.plan == trial.strategy for trial in trials)
    assert (
        len({trial.shuffled_rows for trial in trials if trial.plan == "row_block"}) == 3
    )
    assert {trial.cells for trial in trials} == {len(product)}
    assert len({trial.checksum for trial in trials}) == 1
    assert all(trial.seconds > 0 and trial.shuffled_bytes > 0 for trial in trials)
    grid_runs = sorted(
        (run.blocks, run.shuffled_rows) for run in trials if run.strategy == "grid"
    )
    assert grid_runs[-2][1] < grid_runs[-1][1]
