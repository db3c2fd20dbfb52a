"""Resumable multiplication jobs. Rerunning a job on the same folder skips completed steps.

These jobs take raw entries. A single scan, without a shuffle, computes a fingerprint that ties the
folder to its inputs.
"""

import hashlib
import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cellweave.operators.cells import is_valid_entry, shape_of, to_cells
from cellweave.operators.layout import grid_tiles
from cellweave.operators.multiply import multiply
from cellweave.plans.stacking import union_with_label
from cellweave.sources.files import glob_paths, touch
from cellweave.sources.store import StepStore
from cellweave.sources.tables import ENTRY_SCHEMA

# Compute tiles concurrently so that one tile's straggler tasks do not leave the cluster idle.
CONCURRENT_TILES = 8


def _open_step_store(
    operands: Sequence[DataFrame], settings: str, folder: str
) -> StepStore:
    """Open the store in ``folder``; raise ``ValueError`` if its operands or settings differ."""
    spark = operands[0].sparkSession
    entries = union_with_label(
        {n: df.select("i", "j", "v") for n, df in enumerate(operands)}, "operand"
    )
    hashes = entries.where(is_valid_entry()).selectExpr(
        "xxhash64(operand, i, j, v) as h"
    )
    checksums = hashes.selectExpr("count(h)", "bit_xor(h)", "sum(h % 1000000)").first()
    digest = hashlib.sha256(repr((settings, *checksums)).encode()).hexdigest()[:32]
    marker_paths = glob_paths(spark, f"{folder}/_inputs-*")
    if not marker_paths:
        touch(spark, f"{folder}/_inputs-{digest}")
    elif not marker_paths[0].endswith(digest):
        raise ValueError(f"{folder} holds results for other inputs; use a new folder")
    return StepStore(spark, folder)


def multiply_chain(
    matrices: Sequence[DataFrame], folder: str, from_right: bool = True
) -> DataFrame:
    """Multiply two or more matrices, storing the final and intermediate products in ``folder``.

    Start ``from_right`` if the last matrix has few columns, or from the left if the first has few
    rows, so that every intermediate product keeps that small dimension. Each product is stored as
    cells under ``product-of-<number of factors>``.
    """
    if len(matrices) < 2:
        raise ValueError("a chain needs at least two matrices")
    spark = matrices[0].sparkSession
    step_store = _open_step_store(
        matrices,
        f"cells of a chain of {len(matrices)}, from_right={from_right}",
        folder,
    )

    product, *factors = map(to_cells, reversed(matrices) if from_right else matrices)
    for num_factors, factor in enumerate(factors, start=2):
        operands = (factor, product) if from_right else (product, factor)
        product_path = step_store.once(
            f"product-of-{num_factors}", partial(multiply, *operands)
        )
        product = spark.read.schema(ENTRY_SCHEMA).parquet(product_path)
    return product


def square_by_tiles(entries: DataFrame, folder: str, side: int = 4) -> DataFrame:
    """Square a matrix, storing a ``side`` by ``side`` grid of tiles, each a distributed product.

    The operand is first written partitioned by tile, so each output tile reads one row strip and
    one column strip instead of the whole matrix.
    """
    spark = entries.sparkSession
    step_store = _open_step_store([entries], f"square on a grid of side {side}", folder)
    cells = to_cells(entries)
    shape = (max(shape_of(cells)),) * 2
    operand_path = step_store.once(
        "operand",
        partial(grid_tiles, cells, side, shape),
        partition_by=["tile_row", "tile_col"],
    )
    tiled_cells = spark.read.schema(
        f"{ENTRY_SCHEMA}, tile_row int, tile_col int"
    ).parquet(operand_path)

    def write_tile(row: int, col: int) -> str:
        strips = tiled_cells.where(f"tile_row = {row}"), tiled_cells.where(
            f"tile_col = {col}"
        )
        return step_store.once(f"tile-{row}-{col}", partial(multiply, *strips))

    with ThreadPoolExecutor(CONCURRENT_TILES) as pool:
        # Wrap each call separately because each thread needs its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_tile), row, col)
            for row, col in itertools.product(range(side), repeat=2)
        ]
    product = spark.read.schema(ENTRY_SCHEMA).parquet(
        *(future.result() for future in futures)
    )
    return grid_tiles(product, side, shape)


def read_tile(spark: SparkSession, folder: str, row: int, col: int) -> DataFrame:
    """Read the cells of a completed tile written by ``square_by_tiles``."""
    tile_path = StepStore(spark, folder).finished().get(f"tile-{row}-{col}")
    if tile_path is None:
        raise FileNotFoundError(f"tile ({row}, {col}) in {folder} is not finished")
    return spark.read.schema(ENTRY_SCHEMA).parquet(tile_path)
