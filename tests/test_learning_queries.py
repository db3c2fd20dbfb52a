"""Test solvers and factorisations against dense linear algebra, and models on held-out data."""

import math
from collections import Counter

import numpy as np
import pytest

from cellweave.queries import learning
from tests import brute_force
from tests.datasets import write_tables
from tests.support import collect_by_key


def test_linear_system_residual_is_within_tolerance(spark, data):
    neighbours = brute_force.neighbours(data.matrix("square"))
    vector = dict(data.rows("SELECT i, x FROM dense_rows"))
    b = {node: vector.get(node) or 0 for node in neighbours}
    y = collect_by_key(learning.solve_linear_system(spark, data.folder))
    assert y.keys() == neighbours.keys()
    residual = [
        y[i] + sum(y[i] - y[j] for j in neighbours[i]) - b[i] for i in neighbours
    ]
    assert math.hypot(*residual) <= 1e-4 * math.hypot(*b.values())


def test_least_squares_loss_is_within_tolerance(spark, data):
    targets = dict(
        data.rows("SELECT i, target FROM row_labels WHERE target IS NOT NULL")
    )
    training = {
        (i, j): v for (i, j), v in data.matrix("features").items() if i in targets
    }
    design, rows, cols = brute_force.to_dense(training)
    normal_matrix = design.T @ design + 10 * np.eye(len(cols))
    optimal_weights = np.linalg.solve(
        normal_matrix, design.T @ [targets[i] for i in rows]
    )
    support = Counter(j for _, j in training)
    actual = collect_by_key(learning.sparse_least_squares(spark, data.folder))
    assert {j: count for j, (count, _) in actual.items()} == support

    def loss(weights):
        errors = design @ weights - [targets[i] for i in rows]
        return errors @ errors + 10 * np.dot(weights, weights)

    assert loss([actual[j][1] for j in cols]) <= 1.001 * loss(optimal_weights)


def test_truncated_svd_returns_orthonormal_vectors_and_top_singular_values(spark, data):
    matrix, _, cols = brute_force.to_dense(data.matrix("left"))
    actual = collect_by_key(learning.truncated_svd(spark, data.folder), 2)
    assert actual.keys() == {(component, j) for component in range(1, 6) for j in cols}
    vectors = np.array(
        [[actual[component, j][1] for component in range(1, 6)] for j in cols]
    )
    sigmas = [actual[component, cols[0]][0] for component in range(1, 6)]
    assert vectors.T @ vectors == pytest.approx(np.eye(5), abs=1e-8)
    assert sigmas == pytest.approx(np.linalg.norm(matrix @ vectors, axis=0))
    assert sigmas == sorted(sigmas, reverse=True)
    assert sigmas == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:5], rel=0.05
    )


def test_nonnegative_factors_give_near_optimal_reconstruction(spark, data):
    positive_cells = {pos: v for pos, v in data.matrix("features").items() if v > 0}
    matrix, rows, cols = brute_force.to_dense(positive_cells)
    factors = collect_by_key(learning.nonnegative_factors(spark, data.folder), 3)
    assert len(factors) == 5 * (len(rows) + len(cols))
    assert min(factors.values()) >= 0
    left = np.array([[factors["row", i, factor] for factor in range(5)] for i in rows])
    right = np.array(
        [[factors["column", j, factor] for j in cols] for factor in range(5)]
    )
    explained_sum_of_squares = np.sum(matrix**2) - np.sum((matrix - left @ right) ** 2)
    assert explained_sum_of_squares >= 0.85 * np.sum(
        np.linalg.svd(matrix, compute_uv=False)[:5] ** 2
    )


def test_completion_predicts_every_held_out_cell(spark, awkward, no_broadcast):
    predictions = collect_by_key(learning.complete_matrix(spark, awkward.folder), 2)
    held_out = {
        pos: v for pos, v in awkward.matrix("left").items() if sum(pos) % 10 == 0
    }
    assert {pos: v for pos, (v, _) in predictions.items()} == held_out
    assert all(math.isfinite(predicted) for _, predicted in predictions.values())


def test_completion_outperforms_mean_baseline(spark, supplied):
    mean = np.mean([v for pos, v in supplied.matrix("left").items() if sum(pos) % 10])
    predictions = collect_by_key(learning.complete_matrix(spark, supplied.folder), 2)
    y_true, y_pred = np.array(list(predictions.values())).T
    assert np.linalg.norm(y_true - y_pred) <= 0.85 * np.linalg.norm(y_true - mean)


def test_every_node_is_assigned_a_label_from_the_training_set(
    spark, awkward, no_broadcast
):
    predictions = collect_by_key(learning.classify_nodes(spark, awkward.folder))
    training_labels = dict(
        awkward.rows("SELECT i, label FROM row_labels WHERE i % 5 <> 0")
    )
    assert predictions.keys() == brute_force.nodes(awkward.matrix("square"))
    assert all(
        held_out == (node % 5 == 0) for node, (held_out, _) in predictions.items()
    )
    assert {predicted for _, predicted in predictions.values()} <= set(
        training_labels.values()
    ) - {None}


def test_classifier_outperforms_majority_baseline_on_held_out_nodes(spark, supplied):
    predictions = collect_by_key(
        learning.classify_nodes(spark, supplied.folder).drop("held_out")
    )
    labels = supplied.rows("SELECT i, label FROM row_labels WHERE label IS NOT NULL")
    ((majority_label, _),) = Counter(
        label for i, label in labels if i % 5 and i in predictions
    ).most_common(1)
    held_out = {i: label for i, label in labels if i % 5 == 0 and i in predictions}
    accuracy_gains = [
        (predictions[i] == label) - (majority_label == label)
        for i, label in held_out.items()
    ]
    assert np.mean(accuracy_gains) >= 0.4


def test_held_out_values_and_labels_do_not_leak_into_predictions(
    spark, awkward, tmp_path
):
    names = ("square_entries", "row_vectors")
    tables = {name: awkward.rows(f"SELECT * FROM {name}") for name in names}
    left = awkward.matrix("left")
    labels = awkward.rows("SELECT * FROM row_labels")
    tables["left_entries"] = [
        (*pos, v if sum(pos) % 10 else 999) for pos, v in left.items()
    ]
    tables["row_labels"] = [
        (i, label if i % 5 else 77, target) for i, label, target in labels
    ]
    paths = awkward.folder, write_tables(tmp_path, tables).folder
    before, after = (
        collect_by_key(learning.complete_matrix(spark, path).drop("v"), 2)
        for path in paths
    )
    assert after == pytest.approx(before)
    before, after = (
        collect_by_key(learning.classify_nodes(spark, path)) for path in paths
    )
    assert after == before
