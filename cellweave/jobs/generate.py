"""Generate random matrices as text input for the multiplication job."""

from pyspark.sql import DataFrame, SparkSession

from cellweave.jobs.text import export_pair
from cellweave.operators.cells import drop_zeros
from cellweave.sources.random import random_matrix
from cellweave.sources.text import write_text_file

# Ranges from which cell values are sampled for square and tagged operands.
SQUARE_VALUES = range(1, 11)
TAGGED_VALUES = range(100)


def generate_square_matrices(
    spark: SparkSession, size: int, density: float, seed: int = 42
) -> dict[str, DataFrame]:
    """Return two independent random ``size`` by ``size`` matrices, keyed ``a`` and ``b``."""
    return {
        name: random_matrix(spark, size, size, density, SQUARE_VALUES, seed, name)
        for name in "ab"
    }


def write_square_pair(
    spark: SparkSession, size: int, density: float, output: str, seed: int = 42
) -> None:
    """Write random square matrices as one file each in ``<output>/a`` and ``<output>/b``.

    Files from a previous run are overwritten.
    """
    for name, cells in generate_square_matrices(spark, size, density, seed).items():
        write_text_file(cells, f"{output}/{name}")


def write_tagged_pair(
    spark: SparkSession,
    rows: int,
    inner: int,
    cols: int,
    fill: float,
    output: str,
    seed: int = 42,
) -> None:
    """Write a ``rows`` by ``inner`` and an ``inner`` by ``cols`` matrix as new tagged folders.

    A fraction ``fill`` of the positions gets a random value from 0 to 99. Zeros are not written.
    """
    left = random_matrix(spark, rows, inner, fill, TAGGED_VALUES, seed, "left")
    right = random_matrix(spark, inner, cols, fill, TAGGED_VALUES, seed, "right")
    export_pair(drop_zeros(left), drop_zeros(right), output)
