"""Tests for the matrix model, its layouts and comparison."""

import pytest

from cellweave import (
    drop_zeros,
    from_row_vectors,
    grid_tiles,
    shape_of,
    to_cells,
    to_row_vectors,
)
from cellweave.jobs.split import write_grid_tiles, write_row_blocks
from cellweave.session import ANSI_MODE, settings
from tests.support import (
    LONG_MAX,
    collect_cells,
    executed_plan,
    create_matrix_df,
    collect_by_key,
    random_cells,
    table,
)


def test_sums_duplicate_entries_and_drops_invalid_entries(spark):
    entries = [
        (0, 0, 2),
        (0, 0, 2),
        (1, 1, 3),
        (1, 1, -3),
        (None, 0, 1),
        (0, -1, 1),
        (2, 2, None),
    ]
    assert collect_cells(to_cells(table(spark, entries))) == {(0, 0): 4, (1, 1): 0}


@pytest.mark.parametrize("entry", [(-1, 0, 1), (0, None, 1), (0, 0, None)])
def test_strict_mode_fails_on_an_invalid_entry(spark, entry):
    with pytest.raises(Exception, match="null field or a negative index"):
        to_cells(table(spark, [(0, 0, 1), entry]), strict=True).collect()


def test_declared_shape_is_enforced(spark):
    entries = table(spark, [(3, 4, 1), (None, 9, 1)])
    assert collect_cells(to_cells(entries, shape=(4, 5))) == {(3, 4): 1}
    with pytest.raises(Exception, match=r"entry \(3,4,1\) lies outside shape \(4, 4\)"):
        to_cells(entries, shape=(4, 4)).collect()


def test_casts_integers_to_bigint_and_rejects_doubles(spark):
    cells = to_cells(table(spark, [(1, 2, 3)], "i int, j smallint, v int"))
    assert [dtype for _, dtype in cells.dtypes] == ["bigint"] * 3
    with pytest.raises(TypeError, match="column v must hold integers"):
        to_cells(table(spark, [(1, 2, 0.5)], "i int, j int, v double"))


def test_overflow_fails_even_with_ansi_mode_disabled(spark):
    with settings(spark, {ANSI_MODE: False}), pytest.raises(
        Exception, match="ARITHMETIC_OVERFLOW"
    ):
        to_cells(table(spark, [(0, 0, LONG_MAX), (0, 0, 1)])).collect()


def test_validity_filter_is_pushed_down_to_parquet_scan(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(
            to_cells(spark.read.parquet(f"{awkward.folder}/left_entries.parquet"))
        )
    assert "GreaterThanOrEqual(i,0), GreaterThanOrEqual(j,0)" in plan


def test_shape(spark):
    assert shape_of(create_matrix_df(spark, {(2, 0): 1, (0, 6): 0})) == (3, 7)
    assert shape_of(create_matrix_df(spark, {})) == (0, 0)


def test_tile_boundaries_are_exact_for_the_largest_indices(spark):
    cells = create_matrix_df(
        spark, dict.fromkeys([(2**62 - 1, 0), (2**62, 1), (LONG_MAX, 2)], 1)
    )
    tiles = collect_by_key(grid_tiles(cells).select("i", "tile_row", "tile_col"))
    assert tiles == {2**62 - 1: (1, 0), 2**62: (2, 1), LONG_MAX: (3, 2)}


@pytest.mark.parametrize("segment_width", [None, 4])
def test_row_vectors_round_trip(spark, segment_width):
    matrix = random_cells(1, 6, 30, density=0.7)
    row_vectors = to_row_vectors(create_matrix_df(spark, matrix), segment_width)
    assert collect_cells(from_row_vectors(row_vectors)) == matrix
    assert max(len(row.cols) for row in row_vectors.collect()) <= (segment_width or 30)


def test_block_and_tile_partitions_are_independently_readable(spark, tmp_path):
    matrix = random_cells(2, 8, 12, density=1)
    write_row_blocks(create_matrix_df(spark, matrix), f"{tmp_path}/blocks", blocks=3)
    write_grid_tiles(create_matrix_df(spark, matrix), f"{tmp_path}/tiles", side=2)
    block = collect_cells(spark.read.parquet(f"{tmp_path}/blocks/block=1"))
    tile = collect_cells(spark.read.parquet(f"{tmp_path}/tiles/tile_row=1/tile_col=0"))
    assert block == {(i, j): v for (i, j), v in matrix.items() if i % 3 == 1}
    assert tile == {(i, j): v for (i, j), v in matrix.items() if i >= 4 and j < 6}
