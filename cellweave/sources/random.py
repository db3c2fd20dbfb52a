"""Seeded random sparse matrices. Cost scales with the sampled cells, not ``rows * cols``."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.functions.draws import random_int, random_uniform
from cellweave.functions.indices import require_positive
from cellweave.functions.vectors import literal_array

# At or above this density, a Bernoulli trial per position costs no more than Poisson sampling.
DENSE = 0.25
DARTS_PER_STRETCH = 8
# With a mean of eight, the Poisson tail probability past this count is far below double precision.
POISSON_TABLE_SIZE = 56
DRAWS_PER_TASK = 4_000_000


def random_matrix(
    spark: SparkSession,
    rows: int,
    cols: int,
    density: float,
    values: range = range(1, 11),
    seed: int = 42,
    name: str = "",
) -> DataFrame:
    """Generate a matrix of independently sampled cells with values uniform over ``values``.

    The result is deterministic for the given arguments. Matrices with a different ``name`` or
    ``seed`` are independent of each other.
    """
    require_positive(rows=rows, cols=cols, values=len(values))
    if not 0 <= density <= 1:
        raise ValueError(f"density must lie between 0 and 1, not {density!r}")
    if density >= DENSE:
        positions = _coordinate_grid(spark, rows, cols, draws_each=1)
        positions = positions.where(
            random_uniform(seed, f"{name}/present", "i", "j") < density
        )
    else:
        positions = _sample_poisson_positions(spark, rows, cols, density, seed, name)
    value_index = random_int(len(values), seed, f"{name}/value", "i", "j")
    return positions.withColumn("v", values.start + values.step * value_index)


def _coordinate_grid(
    spark: SparkSession, rows: int, cols: int, draws_each: int
) -> DataFrame:
    """Return every ``(i, j)`` of a ``rows`` by ``cols`` grid, in partitions of bounded size."""
    partitions_by_size = rows * cols * draws_each // DRAWS_PER_TASK
    num_partitions = max(spark.sparkContext.defaultParallelism, partitions_by_size)
    positions = spark.range(0, rows * cols, 1, num_partitions)
    return positions.selectExpr(f"id div {cols} as i", f"id % {cols} as j")


def _sample_poisson_positions(
    spark: SparkSession, rows: int, cols: int, density: float, seed: int, name: str
) -> DataFrame:
    """Sample cell positions with a Poisson process.

    At a rate of ``-ln(1 - density)`` samples per position, each position is drawn at least once
    with probability ``density``, independently of all others. Rows are split into segments with a
    small expected sample count, so each segment draws its count, samples its offsets and
    deduplicates them within one record, without a shuffle.
    """
    rate = -math.log1p(-density)
    width = cols if rate * cols <= DARTS_PER_STRETCH else int(DARTS_PER_STRETCH / rate)
    mean = rate * width
    pmf = (
        math.exp(-mean) * mean**n / math.factorial(n) for n in range(POISSON_TABLE_SIZE)
    )
    cdf = literal_array(accumulate(pmf))

    segments = _coordinate_grid(spark, rows, -(-cols // width), DARTS_PER_STRETCH).toDF(
        "i", "stretch"
    )
    uniform_draw = random_uniform(seed, f"{name}/darts", "i", "stretch")
    samples = F.filter(cdf, lambda cumulative_prob: cumulative_prob <= uniform_draw)
    offsets = F.transform(
        samples,
        lambda _, index: random_int(
            width, seed, f"{name}/offset", "i", "stretch", index
        ),
    )
    sampled = segments.withColumn("offset", F.explode(F.array_distinct(offsets)))
    positions = sampled.select(
        "i", (F.col("stretch") * width + F.col("offset")).alias("j")
    )
    return positions.where(F.col("j") < cols)
