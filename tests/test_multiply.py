"""Tests for matrix multiplication results and physical plans under each strategy."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext

from cellweave import (
    STRATEGIES,
    multiply,
    multiply_entries,
    plan_product,
    to_cells,
)
from cellweave.operators.algebra import (
    min_plus,
    panel_products,
    power,
    row_dot_products,
)
from cellweave.operators.blocks import block_terms, plan_blocks, row_layout
from tests import brute_force
from tests.support import (
    LONG_MAX,
    collect_cells,
    executed_plan,
    create_matrix_df,
    collect_by_key,
    max_partition_fraction,
    random_cells,
    count_shuffles_after_last_join,
    table,
)

parametrize_strategies = pytest.mark.parametrize("strategy", ["auto", *STRATEGIES])

# Each case is (left entries, right entries, hand-computed product).
CASES = {
    "two terms, an unmatched entry and a sum that cancels": (
        [(0, 0, 2), (0, 2, 3), (1, 1, 4), (3, 0, 1), (3, 3, -1)],
        [(0, 1, 5), (0, 3, 6), (2, 1, 7), (3, 3, 6)],
        {(0, 1): 31, (0, 3): 12, (3, 1): 5, (3, 3): 0},
    ),
    "an empty operand": ([], [(0, 0, 1)], {}),
    "no shared inner index": ([(0, 0, 1)], [(1, 0, 1)], {}),
    "a stored zero and repeats": (
        [(0, 0, 0), (1, 0, 2), (1, 0, 3)],
        [(0, 0, 5), (0, 0, 5)],
        {(0, 0): 0, (1, 0): 50},
    ),
    "beyond the reach of doubles": (
        [(LONG_MAX, LONG_MAX, 2**53 + 1)],
        [(LONG_MAX, 2**53 + 1, 1)],
        {(LONG_MAX, 2**53 + 1): 2**53 + 1},
    ),
}


@parametrize_strategies
@pytest.mark.parametrize("case", CASES)
def test_hand_computed_products(spark, strategy, case):
    left, right, expected = CASES[case]
    product = multiply(
        to_cells(table(spark, left)), to_cells(table(spark, right)), strategy
    )
    assert collect_cells(product) == expected
    assert product.dtypes == [("i", "bigint"), ("j", "bigint"), ("v", "bigint")]


@parametrize_strategies
@pytest.mark.parametrize("blocks", [1, 9])
def test_skewed_rows_columns_and_inner_indices(spark, either_plan, strategy, blocks):
    skewed_cells = {(0, n): 1 for n in range(150)} | {(n, 0): -2 for n in range(60)}
    left = random_cells(1, 23, 17) | skewed_cells
    right = random_cells(2, 17, 11) | skewed_cells
    product = multiply(
        create_matrix_df(spark, left), create_matrix_df(spark, right), strategy, blocks
    )
    assert collect_cells(product) == brute_force.product(left, right)


@parametrize_strategies
@pytest.mark.parametrize(
    "right", [{(0, 0): 2}, {(0, 0): 1, (1, 0): 1}], ids=["term", "sum"]
)
def test_overflow_fails_the_job(spark, strategy, right):
    left = create_matrix_df(spark, {(0, 0): LONG_MAX, (0, 1): 1})
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        multiply(left, create_matrix_df(spark, right), strategy).collect()


@pytest.mark.parametrize(
    ("strategy", "blocks"), [("fastest", 16), ("grid", 8), ("row_block", 0)]
)
def test_invalid_strategy_or_block_count_is_rejected(spark, strategy, blocks):
    with pytest.raises(ValueError):
        multiply(
            create_matrix_df(spark, {}), create_matrix_df(spark, {}), strategy, blocks
        )


field = st.sampled_from([0, 1, 2, 3, 0, 1, 2, 3, -1, None])
entry_lists = st.lists(st.tuples(field, field, field), min_size=4, max_size=25)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(left=entry_lists, right=entry_lists, strategy=st.sampled_from(STRATEGIES))
def test_arbitrary_entries(spark, left, right, strategy):
    product = multiply(
        to_cells(table(spark, left)), to_cells(table(spark, right)), strategy
    )
    assert collect_cells(product) == brute_force.product(
        *map(brute_force.cells, (left, right))
    )


@pytest.mark.parametrize("strategy", ["row_block", "row_block_pruned", "grid"])
def test_balanced_blocks_avoid_shuffle_after_join(spark, either_plan, strategy):
    operand = create_matrix_df(spark, random_cells(3, 64, 64))
    plan = executed_plan(multiply(operand, operand, strategy))
    assert count_shuffles_after_last_join(plan) == 0


@pytest.fixture
def large_cluster(monkeypatch, no_broadcast):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 128)


@pytest.mark.parametrize("strategy", STRATEGIES[1:])
def test_blocks_are_split_for_large_cluster_without_shuffle_after_join(
    spark, large_cluster, strategy
):
    left = random_cells(1, 160, 6, density=0.9)
    right = random_cells(2, 6, 120, density=0.9)
    product, plan, num_splits = plan_product(
        create_matrix_df(spark, left), create_matrix_df(spark, right), strategy
    )
    assert plan == strategy and num_splits >= 128
    assert count_shuffles_after_last_join(executed_plan(product)) == 0
    assert collect_by_key(product, 2) == brute_force.product(left, right)


@pytest.mark.parametrize("strategy", STRATEGIES[1:])
def test_falls_back_to_outer_product_when_replication_exceeds_term_count(
    spark, large_cluster, strategy
):
    operand = create_matrix_df(spark, {(n, n): 1 for n in range(500)})
    product, plan, _ = plan_product(operand, operand, strategy)
    assert plan == "outer_product"
    assert "Generate" not in executed_plan(product)
    assert plan_product(operand, operand, strategy, insist=True).plan == strategy


@pytest.mark.parametrize("pruned", [False, True])
def test_blocks_are_balanced_by_term_count(spark, no_broadcast, pruned):
    diagonal = {(n, n): 1 for n in range(1, 3000)}
    left = create_matrix_df(spark, diagonal | {(16 * n, 0): 1 for n in range(180)})
    right = create_matrix_df(spark, diagonal | {(0, n): 1 for n in range(1000)})
    layout = row_layout(16, pruned)
    assert (
        max_partition_fraction(
            block_terms(left, right, layout, plan_blocks(left, right, layout))
        )
        <= 0.25
    )


def test_broadcast_is_opt_in_and_respects_size_threshold(spark, request):
    operand = create_matrix_df(spark, random_cells(3, 64, 64))
    assert plan_product(operand, operand, "row_block").plan == "row_block"
    assert (
        plan_product(operand, operand, "row_block", broadcast=True).plan == "broadcast"
    )
    request.getfixturevalue("no_broadcast")
    assert (
        plan_product(operand, operand, "row_block", broadcast=True).plan == "row_block"
    )


def test_heavily_duplicated_position_is_aggregated_before_shuffle(spark, no_broadcast):
    left = spark.range(30_000).selectExpr(
        "0L as i", "if(id % 3 = 0, 0, id) as j", "1L as v"
    )
    product = multiply_entries(
        left, spark.range(30_000).selectExpr("id i", "0L j", "2L v")
    )
    assert executed_plan(product).count("Exchange ") == 4
    assert collect_cells(product) == {(0, 0): 60_000}


def test_min_plus_is_exact_at_bigint_limits_and_avoids_sort_aggregate(spark):
    left = create_matrix_df(
        spark, {(0, 5): -LONG_MAX, (0, LONG_MAX): -LONG_MAX, (1, 5): LONG_MAX}
    )
    right = create_matrix_df(
        spark, {(5, 0): 0, (LONG_MAX, 0): -1, (5, 1): 0, (LONG_MAX, 1): 0}
    )
    product = min_plus(left, right)
    assert "SortAggregate" not in executed_plan(product)
    assert collect_by_key(product, 2) == {
        (0, 0): (-LONG_MAX - 1, LONG_MAX),
        (0, 1): (-LONG_MAX, 5),
        (1, 0): (LONG_MAX, 5),
        (1, 1): (LONG_MAX, 5),
    }


def test_skewed_block_is_split(spark, no_broadcast):
    operand = create_matrix_df(spark, {(16 * n, 16 * n): 1 for n in range(200)})
    plan = executed_plan(multiply(operand, operand, "row_block_pruned"))
    assert count_shuffles_after_last_join(plan) == 1


@parametrize_strategies
def test_large_operands_stay_distributed_and_in_the_jvm(spark, no_broadcast, strategy):
    operand = create_matrix_df(spark, random_cells(4, 20, 20))
    plan = executed_plan(multiply(operand, operand, strategy))
    for operator in ("Broadcast", "Cartesian", "Python", "SinglePartition"):
        assert operator not in plan


@pytest.mark.parametrize("exponent", [1, 2, 5])
def test_powers(spark, exponent):
    matrix = random_cells(5, 10, 10)
    expected = brute_force.product(*[matrix] * exponent)
    assert collect_cells(power(create_matrix_df(spark, matrix), exponent)) == expected


def test_final_panel_running_total_equals_product(spark):
    left = random_cells(6, 9, 11)
    right = random_cells(7, 11, 5)
    partial_products = panel_products(
        create_matrix_df(spark, left), create_matrix_df(spark, right), panels=3
    ).orderBy("panel")
    final_totals = {(row.i, row.j): row.running_v for row in partial_products.collect()}
    assert final_totals == brute_force.product(left, right)


def test_row_dot_products_accepts_positions_missing_from_matrix(spark):
    cells = create_matrix_df(spark, {(0, 0): 2, (0, 1): 3, (1, 1): 5, (2, 2): 7})
    row_pairs = create_matrix_df(
        spark, dict.fromkeys([(0, 1), (1, 0), (0, 2), (9, 0)], 0)
    )
    actual = collect_by_key(row_dot_products(cells, row_pairs), 2)
    assert actual == {(0, 1): (15, 1), (1, 0): (15, 1), (0, 2): (0, 0), (9, 0): (0, 0)}
