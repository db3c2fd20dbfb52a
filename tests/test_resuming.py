"""Tests for failure recovery: completed steps are reused and partial writes are never read."""

import random

import pytest

from cellweave.jobs.incremental import OperandStore, ProductStore
from cellweave.jobs.resumable import multiply_chain, read_tile, square_by_tiles
from cellweave.operators.cells import operand
from cellweave.sources.store import VersionedTable, sum_policy
from cellweave.sources.tables import UPDATE_SCHEMA
from tests import brute_force
from tests.datasets import START_TIME, generate_edge_case_updates
from tests.support import (
    LONG_MAX,
    collect_cells,
    create_matrix_df,
    collect_by_key,
    random_cells,
    stopped_before,
    table,
)


def count_attempts(folder):
    return {
        step.name: len(list(step.iterdir()))
        for step in folder.iterdir()
        if step.is_dir()
    }


def test_versioned_table_merges_deltas_and_ignores_replayed_commits(spark, tmp_path):
    counts = VersionedTable(
        spark, str(tmp_path), "key int, n bigint", sum_policy(["key"], ["n"])
    )
    assert (counts.version(), counts.read().collect()) == (-1, [])
    delta_df = table(spark, [(0, 1)], "key int, n bigint").coalesce(1)
    for version in [*range(18), 17, 3]:
        counts.commit(version, lambda: delta_df)
    assert counts.version() == 17
    assert collect_by_key(counts.read()) == {0: 18}
    assert collect_by_key(counts.read(11)) == {0: 12}
    assert collect_by_key(counts.read(16, after=2)) == {0: 14}
    assert len(counts.read().inputFiles()) == 4


@pytest.mark.parametrize("from_right", [True, False])
@pytest.mark.parametrize("size", [10, 40], ids=["narrow", "wide"])
def test_chain_resumes_from_completed_steps(spark, tmp_path, from_right, size):
    matrices = [random_cells(seed, size, size, density=2 / size) for seed in range(4)]
    chain = [create_matrix_df(spark, matrix) for matrix in matrices]
    with stopped_before("/product-of-3/"):
        multiply_chain(chain, str(tmp_path), from_right)
    resumed_df = multiply_chain(chain, str(tmp_path), from_right)
    assert collect_cells(resumed_df) == brute_force.product(*matrices) != {}
    assert count_attempts(tmp_path) == {
        "product-of-2": 1,
        "product-of-3": 2,
        "product-of-4": 1,
    }
    (intermediate_dir,) = (tmp_path / "product-of-2").iterdir()
    factors = matrices[2:] if from_right else matrices[:2]
    assert collect_cells(
        spark.read.parquet(str(intermediate_dir))
    ) == brute_force.product(*factors)


def test_chain_rejects_checkpoints_from_different_inputs(spark, tmp_path):
    original_df = create_matrix_df(spark, {(0, 0): 1})
    changed_df = create_matrix_df(spark, {(0, 0): 2})
    multiply_chain([original_df, original_df], str(tmp_path))
    with pytest.raises(ValueError, match="other inputs"):
        multiply_chain([original_df, changed_df], str(tmp_path))


def test_only_incomplete_tiles_are_recomputed(spark, tmp_path):
    matrix = random_cells(1, 10, 10) | {(9, 9): 1}
    squared = brute_force.product(matrix, matrix)
    with stopped_before("/tile-1-1/"):
        square_by_tiles(create_matrix_df(spark, matrix), str(tmp_path), side=2)
    top_right = {(i, j): v for (i, j), v in squared.items() if i < 5 <= j}
    assert collect_cells(read_tile(spark, str(tmp_path), 0, 1)) == top_right
    with pytest.raises(FileNotFoundError):
        read_tile(spark, str(tmp_path), 1, 1)

    assert (
        collect_cells(
            square_by_tiles(create_matrix_df(spark, matrix), str(tmp_path), side=2)
        )
        == squared
    )
    assert {step for step, count in count_attempts(tmp_path).items() if count > 1} == {
        "tile-1-1"
    }


# The last update deletes the only term contributing to product cell (30, 30).
INITIAL = {
    tag: random_cells(seed, 9, 9) | {(30, 30): 2} for seed, tag in enumerate("LR")
}
UPDATES = [
    *generate_edge_case_updates(random.Random(1), 200),
    (999, START_TIME, "R", "delete", 30, 30, None),
]


def initialize_store(store, spark):
    store.load(
        create_matrix_df(spark, INITIAL["L"]), create_matrix_df(spark, INITIAL["R"])
    )
    return store


def collect_operands(store):
    return {tag: collect_cells(operand(store.cells(), tag)) for tag in "LR"}


@pytest.mark.parametrize("unfinished", ["/updates/", "/quarantine/", "/cells/"])
def test_interrupted_merge_resumes_and_is_idempotent(spark, tmp_path, unfinished):
    updates_df = table(spark, UPDATES, UPDATE_SCHEMA)
    store = initialize_store(OperandStore(spark, str(tmp_path)), spark)
    with stopped_before(unfinished):
        store.merge(updates_df)
    assert collect_operands(store) == INITIAL

    for _ in range(2):
        store = initialize_store(OperandStore(spark, str(tmp_path)), spark)
        store.merge(updates_df)
        assert store.version() == 1
    assert collect_operands(store) == brute_force.replay_updates(INITIAL, UPDATES)
    invalid_updates = set(UPDATES) - set(brute_force.valid_updates(UPDATES))
    assert collect_by_key(store.quarantined()).keys() == {
        update[0] for update in invalid_updates
    }


def test_refresh_handles_overlapping_batches_and_late_updates(spark, tmp_path):
    product = ProductStore(spark, str(tmp_path))
    initialize_store(product.operands, spark)
    product.refresh()
    product.operands.merge(table(spark, UPDATES[:90], UPDATE_SCHEMA))
    with stopped_before("/product/"):
        product.refresh()
    for batch in (UPDATES[60:170], UPDATES[150:], UPDATES):
        product.operands.merge(table(spark, batch, UPDATE_SCHEMA))
        product.refresh()

    old = brute_force.product(*INITIAL.values())
    new = brute_force.product(*brute_force.replay_updates(INITIAL, UPDATES).values())
    assert old.keys() - new.keys()
    assert product.version() == 3
    assert collect_cells(product.cells()) == new
    old_and_new = {key: (old.get(key), new.get(key)) for key in old.keys() | new.keys()}
    assert collect_by_key(product.changes(), 2) == {
        key: (a, b) for key, (a, b) in old_and_new.items() if a != b
    }


def test_merge_raises_on_overflow(spark, tmp_path):
    store = OperandStore(spark, str(tmp_path))
    store.load(create_matrix_df(spark, {(0, 0): LONG_MAX}), create_matrix_df(spark, {}))
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        store.merge(table(spark, [(1, START_TIME, "L", "add", 0, 0, 1)], UPDATE_SCHEMA))


def test_refresh_raises_only_if_final_product_overflows(spark, tmp_path):
    large_value = 4 * 10**9
    product = ProductStore(spark, str(tmp_path))

    def merge_and_refresh(*updates):
        product.operands.merge(table(spark, updates, UPDATE_SCHEMA))
        product.refresh()

    product.operands.load(
        create_matrix_df(spark, {(0, 0): large_value}),
        create_matrix_df(spark, {(0, 0): 1}),
    )
    product.refresh()
    merge_and_refresh(
        (1, START_TIME, "L", "set", 0, 0, 2),
        (2, START_TIME, "R", "set", 0, 0, large_value),
    )
    assert product.changes().collect() == [(0, 0, large_value, 2 * large_value)]
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        merge_and_refresh((3, START_TIME, "L", "set", 0, 0, large_value))
