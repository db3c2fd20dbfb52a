"""Tests for batch multiplication of independent matrix pairs."""

import random

from cellweave.jobs.pair_batch import run_pair_batch
from cellweave.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import LONG_MAX, collect_by_key, table

LONG_MIN = -LONG_MAX - 1


def run(spark, tmp_path, shapes, entries):
    shapes = table(spark, shapes, SCHEMAS["pair_shapes"])
    entries = table(spark, entries, SCHEMAS["pair_entries"])
    return collect_by_key(run_pair_batch(shapes, entries, f"{tmp_path}/refused"), 3)


def test_invalid_pairs_are_quarantined_with_reason(spark, tmp_path):
    shapes = [(1, 1, 1, 1), (2, 1, 0, 1), (4, 1, 1, 1), (5, 1, 1, 1), (6, 1, 1, 1)]
    entries = [(pair_id, tag, 0, 0, 3) for pair_id in range(1, 6) for tag in "LR"]
    entries += [(4, "X", 0, 0, 1), (5, "R", 0, 1, 1)]
    assert run(spark, tmp_path, shapes, entries) == {(1, 0, 0): 9}
    assert collect_by_key(spark.read.parquet(f"{tmp_path}/refused")) == {
        2: "no valid shape",
        3: "no valid shape",
        4: "malformed entry",
        5: "entry outside the shape",
    }


def test_value_is_null_only_if_final_sum_overflows(spark, tmp_path, either_plan):
    # Each pair is one row times one column, given as (inner index, value) entries.
    pairs = [
        ([(0, LONG_MAX)], [(0, 1)]),
        ([(0, LONG_MIN)], [(0, 1)]),
        ([(0, LONG_MIN)], [(0, -1)]),
        ([(0, LONG_MAX), (1, 1)], [(0, 1), (1, 1)]),
        ([(0, LONG_MAX)] * 5, [(0, 0)]),
        (
            [(0, LONG_MAX)] * 9 + [(1, -LONG_MAX)] * 9 + [(1, 1)],
            [(0, LONG_MAX), (1, LONG_MAX)],
        ),
    ]
    rng = random.Random(3)
    for _ in range(150):
        a, b = (
            rng.randint(-(2**bits), 2**bits)
            for bits in rng.choices([20, 32, 45, 62], k=2)
        )
        nearly_minus_a = rng.randint(-4, 4) - a
        nearly_b = rng.randint(-4, 4) + b
        pairs.append(([(0, a), (1, nearly_minus_a)], [(0, b), (1, nearly_b)]))

    entries, expected = [], {}
    for pair_id, (row, column) in enumerate(pairs):
        left, right = [(0, k, v) for k, v in row], [(k, 0, v) for k, v in column]
        entries += [(pair_id, "L", *entry) for entry in left]
        entries += [(pair_id, "R", *entry) for entry in right]
        exact = brute_force.product(brute_force.cells(left), brute_force.cells(right))[
            0, 0
        ]
        expected[pair_id, 0, 0] = exact if LONG_MIN <= exact <= LONG_MAX else None
    shapes = [(pair_id, 1, 2, 1) for pair_id in range(len(pairs))]
    assert run(spark, tmp_path, shapes, entries) == expected
