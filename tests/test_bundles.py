"""Tests that bundled repartitioning preserves rows and partitions them by key."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellweave.plans import bundles
from cellweave.plans.bundles import TASK, repartition_bundled
from cellweave.session import settings
from tests.support import LONG_MAX, executed_plan, collect_by_key, shuffled_bytes, table

BOUNDARY_VALUES = [
    sign * 2**bits + offset
    for bits in range(63)
    for sign in (1, -1)
    for offset in (-1, 0)
]
NUMBERS = [*BOUNDARY_VALUES, LONG_MAX, -LONG_MAX - 1, None]


@pytest.fixture(autouse=True)
def small_bundles(spark, monkeypatch):
    monkeypatch.setattr(bundles, "ROWS_PER_BUNDLE", 3)
    monkeypatch.setattr(bundles, "BYTES_HELD", 1000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        yield


def test_preserves_types_values_and_duplicates(spark):
    rows = [(x, n - 128, n / 7, Decimal(n), str(n)) for n, x in enumerate(NUMBERS)] * 2
    rows.append((None,) * 5)
    input_df = table(
        spark, rows, "x bigint, n smallint, f double, d decimal(19, 0), s string"
    )
    result_df = repartition_bundled(input_df, 3, ["x"]).drop(TASK)
    assert result_df.dtypes == input_df.dtypes
    assert Counter(map(tuple, result_df.collect())) == Counter(rows)


def test_explodes_listed_array_columns(spark):
    arrays = [NUMBERS[n : n + 1 + n % 5] for n in range(len(NUMBERS))]
    rows = [
        (n, xs, [n + index / 8 for index in range(len(xs))])
        for n, xs in enumerate(arrays)
    ]
    input_df = table(spark, rows, "n int, x array<bigint>, f array<double>")
    result_df = repartition_bundled(input_df, 3, ["n"], listed=["x", "f"]).drop(TASK)
    expected = [(n, *pair) for n, xs, fs in rows for pair in zip(xs, fs)]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_colocates_equal_int_and_bigint_keys_without_extra_shuffle(spark, no_broadcast):
    bigint_df = repartition_bundled(spark.range(-20, 20), 5, ["id"])
    int_df = repartition_bundled(
        spark.range(-20, 20).selectExpr("int(id) as id"), 5, ["id"]
    )
    assert (
        collect_by_key(bigint_df)
        == collect_by_key(int_df)
        == collect_by_key(bigint_df.select("id", F.spark_partition_id()))
    )
    assert executed_plan(bigint_df.groupBy("id", TASK).count()).count("Exchange") == 1


def test_deduplicates_arrays_only_when_all_array_columns_match(spark):
    arrays = [([1], [0.0]), ([1], [-0.0]), ([None], [0.0]), ([1, 1], [0.0, 0.0])]
    arrays += [([1, 2], [0.0, 0.0]), ([1, 2], [0.0, None]), ([2], [float("nan")])]
    rows = [(n, *arrays[n // 2 % len(arrays)]) for n in range(100)]
    input_df = table(spark, rows, "n int, x array<bigint>, f array<double>").coalesce(1)
    result_df = repartition_bundled(input_df, 1, ["n"], listed=["x", "f"]).drop(TASK)
    expected = [(n, *pair) for n, xs, fs in rows for pair in zip(xs, fs)]
    assert Counter(repr(tuple(row)) for row in result_df.collect()) == Counter(
        map(repr, expected)
    )


def test_shuffles_shared_array_once_per_bundle(spark):
    shared_array_expr = "transform(sequence(1, 40000), n -> hash(n)) as x"

    def measure_shuffle_bytes(num_rows):
        input_df = spark.range(num_rows, numPartitions=1).selectExpr(
            "0 as key", shared_array_expr
        )
        return shuffled_bytes(
            spark,
            repartition_bundled(input_df, 2, ["key"], ["x"]).agg(F.sum("x")).collect,
        )[1]

    assert measure_shuffle_bytes(3) < 1.1 * measure_shuffle_bytes(1)
