"""Tests for estimators, solvers and factorisations on worst-case inputs."""

import math

import numpy as np
import pytest

from cellweave import random_matrix
from cellweave.analysis.audit import PRIMES, find_changed_rows, find_mismatched_rows
from cellweave.analysis.estimates import (
    estimate_chain_norm,
    product_size,
    estimate_value_quantiles,
)
from cellweave.analysis.sampling import project_rows, estimate_gram_matrix, sparsify
from cellweave.learning.classifier import classify
from cellweave.learning.completion import fit_completion
from cellweave.learning.factors import top_singular_vectors
from cellweave.learning.solvers import fit_ridge_regression, smooth_over_graph
from cellweave.operators.algebra import gram
from cellweave.operators.scaling import equilibrate
from cellweave.operators.similarity import nearest_columns, similar_columns
from tests import brute_force
from tests.support import (
    LONG_MAX,
    collect_cells,
    create_matrix_df,
    collect_by_key,
    random_cells,
    table,
)


def test_detects_changes_that_sum_to_zero_or_vanish_modulo_a_prime(spark):
    left = {(0, 0): 1, (1, 1): 1, (2, 2): 1, (2, 3): -1, (3, 4): 1, (4, 5): LONG_MAX}
    right = {(0, 0): 1, (0, 1): -1, (1, 0): PRIMES[0], (2, 0): 5, (3, 0): 5, (4, 0): 0}
    right = right | {(5, 0): LONG_MAX}
    replica = {(5, 0): -LONG_MAX}
    changed_rows = find_changed_rows(
        create_matrix_df(spark, left),
        create_matrix_df(spark, right),
        create_matrix_df(spark, replica),
    )
    assert collect_by_key(changed_rows).keys() == {0, 1, 4}


def test_estimates_norm_of_rank_one_product(spark):
    chain = [{(i, 0): 2 for i in range(9)}, {(0, j): 1 for j in range(100)}]
    assert estimate_chain_norm(
        [create_matrix_df(spark, matrix) for matrix in chain]
    ) == pytest.approx(60, rel=0.1)


def test_estimates_product_size_beyond_exact_sketch_capacity(spark):
    right = spark.range(100_000).selectExpr(
        "stack(2, 0L, id, 1L, id + 50000) as (i, j)", "1L as v"
    )
    sizes = collect_by_key(
        product_size(create_matrix_df(spark, {(3, 0): 1, (3, 1): 1}), right)
    )
    assert sizes == {3: (200_000, pytest.approx(150_000, rel=0.05))}


def test_quantiles_of_many_large_values(spark):
    cells = spark.range(300_000).selectExpr(f"{2**60} + 2 * id + 1 as v")
    for pct, value in collect_by_key(estimate_value_quantiles(cells)).items():
        assert value % 2 == 1
        assert (value - 2**60) / 6000 == pytest.approx(pct, abs=0.5)


def test_gram_matrix_of_a_tall_matrix_is_sampled(spark):
    tall_matrix = random_matrix(spark, 60_000, 6, 0.5)
    exact = collect_cells(gram(tall_matrix))
    estimated = collect_cells(estimate_gram_matrix(tall_matrix))
    error = math.hypot(*(estimated[pair] - v for pair, v in exact.items()))
    assert 0 < error <= 0.1 * math.hypot(*exact.values())


def test_long_similar_columns_are_detected_despite_sampling(spark):
    columns = {(1800 * j + i, j): 1 for j in range(3) for i in range(4000)}
    actual = collect_by_key(similar_columns(create_matrix_df(spark, columns)), 2)
    assert actual == pytest.approx({(0, 1): 0.55, (1, 2): 0.55})


def test_dense_row_does_not_generate_all_column_pairs(spark):
    # All columns share row 0. It dominates columns 0 and 1, and raises the similarity of
    # columns 2 and 3 enough to meet the threshold.
    similar_cells = {(0, 0): 9, (1, 0): 1, (0, 1): 3, (2, 1): 4}
    similar_cells |= {(i, 2): 1 for i in (0, 3, 4, 5)} | {
        (i, 3): 1 for i in (0, 3, 6, 7)
    }
    dissimilar_df = spark.range(10, 200_000).selectExpr(
        "stack(2, 0L, id, 1L, id, id, 4L) as (i, j, v)"
    )
    actual = collect_by_key(
        similar_columns(create_matrix_df(spark, similar_cells).union(dissimilar_df)), 2
    )
    assert actual == pytest.approx({(0, 1): 27 / 5 / math.sqrt(82), (2, 3): 0.5})


def test_sampling_and_projection_are_independent_of_partitioning(spark):
    cells = create_matrix_df(spark, random_cells(1, 30, 30) | {(0, 0): -LONG_MAX - 1})
    sampled = collect_cells(sparsify(cells, threshold=4))
    assert sampled == collect_cells(sparsify(cells.repartition(3), threshold=4))
    assert sampled[0, 0] == -LONG_MAX - 1
    assert collect_by_key(project_rows(cells)) == collect_by_key(
        project_rows(cells.repartition(3))
    )


def test_projection_is_linear(spark):
    cells = create_matrix_df(
        spark, {(0, 5): 2, (1, 6): 3, (2, 5): 2, (2, 6): -3, (3, 5): 0}
    )
    rows = collect_by_key(project_rows(cells))
    assert rows[2] == pytest.approx(np.subtract(rows[0], rows[1]))
    assert rows[3] == [0] * 32


@pytest.mark.parametrize(
    ("matrix", "sigmas"),
    [
        ({(0, 0): 0}, []),
        ({(i, j): 1 for i in range(4) for j in range(9)} | {(9, 9): 2}, [6, 2]),
        ({(0, 0): 10**10, **{(n, n): n for n in range(1, 9)}}, [10**10, 8, 7, 6, 5]),
    ],
    ids=["zero", "rank two", "one towering cell"],
)
def test_singular_values_of_degenerate_matrices(spark, matrix, sigmas):
    vectors = top_singular_vectors(create_matrix_df(spark, matrix))
    actual = collect_by_key(vectors.select("component", "sigma").distinct())
    assert actual == pytest.approx(dict(enumerate(sigmas, start=1)), rel=1e-4)


def test_wide_ridge_problems_are_solved_iteratively(spark):
    features = random_cells(2, 40, 8, density=0.5)
    design, rows, cols = brute_force.to_dense(features)
    targets = np.array([i % 7 for i in rows])

    def loss(weights):
        return np.sum((design @ weights - targets) ** 2) + 10 * np.sum(
            np.square(weights)
        )

    labels = table(spark, zip(rows, targets.tolist()), "i bigint, target bigint")
    fitted_weights = collect_by_key(
        fit_ridge_regression(create_matrix_df(spark, features), labels).drop("support")
    )
    optimal_weights = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(cols)), design.T @ targets
    )
    assert loss([fitted_weights[j] for j in cols]) <= 1.001 * loss(optimal_weights)
    precise_weights = collect_by_key(
        fit_ridge_regression(
            create_matrix_df(spark, features), labels, tolerance=1e-20
        ).drop("support")
    )
    assert [precise_weights[j] for j in cols] == pytest.approx(
        optimal_weights, abs=1e-8
    )


def test_solver_raises_when_not_converged(spark):
    path_graph = create_matrix_df(spark, {(n, n + 1): 1 for n in range(20)})
    with pytest.raises(RuntimeError, match="residual is still too large"):
        smooth_over_graph(
            path_graph, table(spark, [(0, 1)], "i bigint, x bigint"), max_iterations=1
        )


def test_completion_learns_interactions_beyond_bias_terms(spark):
    def true_value(i, j):
        return 50 + (20 if (i % 2 == 0) == (j % 3 == 0) else -20)

    observed = random_cells(3, 60, 60, density=0.7)
    training = {pos: true_value(*pos) for pos in observed}
    held_out = {
        (i, j): true_value(i, j)
        for i in range(60)
        for j in range(60)
        if (i, j) not in observed
    }
    model = fit_completion(create_matrix_df(spark, training))
    errors = [
        row.v - row.predicted
        for row in model.predict(create_matrix_df(spark, held_out)).collect()
    ]
    assert np.sqrt(np.mean(np.square(errors))) < 5
    assert (
        model.predict(create_matrix_df(spark, {(99, 99): 0})).first().predicted
        == model.mean
    )


def test_classify_raises_without_labelled_nodes(spark):
    cells = create_matrix_df(spark, {(0, 1): 1})
    with pytest.raises(ValueError, match="no node has a label"):
        classify(cells, cells, table(spark, [(0, None), (5, 1)], "i bigint, label int"))


def test_classify_supports_high_cardinality_labels(spark):
    cells = spark.range(3000).selectExpr("id as i", "id % 1500 as j", "1L as v")
    labels = spark.range(1500).selectExpr("id as i", "int(id - 700) as label")
    assert collect_by_key(classify(cells, cells, labels)) == {
        n: n % 1500 - 700 for n in range(3000)
    }


@pytest.mark.parametrize("common", [{(n, 0): 1 for n in range(50)}, {}])
def test_classify_can_predict_majority_class_without_shared_features(spark, common):
    graph = create_matrix_df(spark, {(n, n): 0 for n in range(52)})
    features = create_matrix_df(spark, common | {(50, 1): 1, (50, 2): 9, (51, 1): 1})
    labels = table(spark, [(n, n // 50) for n in range(51)], "i bigint, label int")
    assert collect_by_key(classify(graph, features, labels))[51] == 0


def test_classify_selects_highest_scoring_class_with_negative_features(
    spark, no_broadcast
):
    edges = {(n, n): 0 for n in range(120)} | random_cells(1, 120, 120, 0.005)
    features = random_cells(2, 120, 40, 0.04)
    labels = [(n, n % 12 if n < 40 else n % 3) for n in range(60)]
    adjacency = np.zeros((120, 120))
    node_features = np.zeros((120, 40))
    one_hot_labels = np.zeros((120, 12))
    for dense, cells in (
        (adjacency, edges),
        (node_features, features),
        (one_hot_labels, dict.fromkeys(labels, 1)),
    ):
        dense[tuple(zip(*cells))] = list(cells.values())
    aggregated_features = node_features + 2 * adjacency @ node_features / np.maximum(
        abs(adjacency).sum(1, keepdims=True), 1
    )
    counts = np.maximum(node_features.T @ one_hot_labels, 0)
    totals = counts.sum(0) + len({j for i, j in features if i < 60})
    scores = np.log(one_hot_labels.sum(0)) + aggregated_features @ np.log(
        (counts + 1) / totals
    )

    labels_df = table(spark, labels, "i bigint, label int")
    predictions = collect_by_key(
        classify(
            create_matrix_df(spark, edges), create_matrix_df(spark, features), labels_df
        )
    )
    assert (
        sum(scores[n, predictions[n]] < scores[n].max() - 1e-5 for n in range(120)) == 0
    )


def test_nearest_columns_avoids_catastrophic_cancellation(spark):
    magnitude = 10**9
    cells = create_matrix_df(
        spark,
        {
            (0, 0): magnitude,
            (1, 0): magnitude + 1,
            (0, 1): magnitude,
            (1, 1): 1 - magnitude,
        },
    )
    assert collect_by_key(nearest_columns(cells).select("j", "neighbor")) == {
        0: 1,
        1: 0,
    }


def test_audit_reports_only_missing_extra_and_modified_rows(spark):
    left = {(n, 0): 1 for n in range(4)}
    right = {(0, 0): 2**60, (0, 1): 7}
    stored = {
        (0, 0): 2**60,
        (0, 1): 7,
        (0, 2): 0,
        (1, 0): 2**60 + 1,
        (1, 1): 6,
        (9, 9): 1,
    }
    stored |= {(3, 0): 2**60, (3, 1): 7}
    mismatched_rows = find_mismatched_rows(
        *(create_matrix_df(spark, matrix) for matrix in (left, right, stored))
    )
    assert collect_by_key(mismatched_rows).keys() == {1, 2, 9}


def test_equilibration_is_symmetric_and_converges_within_tolerance(spark, either_plan):
    base_cells = random_cells(4, 12, 12) | {(0, 1): LONG_MAX, (20, 20): 0}
    matrix = {
        pos: v for (i, j), v in base_cells.items() if i <= j for pos in [(i, j), (j, i)]
    }
    actual = collect_by_key(equilibrate(create_matrix_df(spark, matrix)), 2)
    assert {pos: row[0] for pos, row in actual.items()} == matrix
    assert actual[20, 20] == (0, 1, 1, 0)
    assert all(row[1] == actual[j, i][2] for (i, j), row in actual.items())
    scaled = brute_force.by_row(
        {pos: abs(row[3]) for pos, row in actual.items() if row[0]}
    )
    assert all(0.99 <= max(row.values()) <= 1.01 for row in scaled.values())
    with pytest.raises(RuntimeError, match="not settled"):
        equilibrate(create_matrix_df(spark, matrix), max_iterations=1)
