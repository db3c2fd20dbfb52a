"""Estimates of a matrix product's size, norm and value distribution."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.draws import random_signs
from cellweave.functions.indices import cyclic_partition
from cellweave.functions.vectors import elementwise, weighted_sums
from cellweave.operators.cells import transpose
from cellweave.operators.dense import times_dense
from cellweave.operators.tall import triangular_factor
from cellweave.plans.lineage import IterationCheckpointer, materialize
from cellweave.plans.skew import lookup_join

# 2**14 registers give a standard error of 0.8%. A sketch of a short row takes 4 bytes per cell.
DISTINCT_SKETCH_BITS = 14
# At this size the rank error of a quantile sketch stays below 0.1 percentage points.
QUANTILE_SKETCH_SIZE = 4096
# With this many directions computed exactly, the probes meet the target error on any matrix.
NUM_PROBE_VECTORS = 32
NUM_DOMINANT_DIRECTIONS = 12
NORM_STANDARD_ERROR = 0.02


def product_size(left: DataFrame, right: DataFrame, blocks: int = 16) -> DataFrame:
    """Return the product's exact ``terms`` and estimated ``cells`` counts per cyclic row block.

    The column set of a product row is the union of those of some rows of ``right``. Each of these
    is reduced to a HyperLogLog sketch, so cost scales with the cells of ``left``, not the terms.
    """
    sketches = right.groupBy("i").agg(
        F.count("*").alias("length"),
        F.hll_sketch_agg("j", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    row_sizes = (
        lookup_join(left, sketches.withColumnRenamed("i", "j"), "j")
        .groupBy("i")
        .agg(
            F.sum("length").alias("terms"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cells"),
        )
    )
    return row_sizes.groupBy(cyclic_partition("i", blocks).alias("block")).agg(
        F.sum("terms").alias("terms"), F.sum(F.least("cells", "terms")).alias("cells")
    )


def estimate_value_quantiles(
    cells: DataFrame, percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of cell values as ``(pct, v)``; no rows for an empty matrix.

    A KLL sketch stores the values as integers. ``percentile_approx`` would cast them to doubles,
    losing precision above 2**53 and returning values that are not in the data.
    """
    sketch_df = cells.agg(
        F.kll_sketch_agg_bigint("v", QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.count("*").alias("cells"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    arrays_df = sketch_df.select(
        F.lit(list(percentiles)).alias("pct"),
        F.when(F.col("cells") > 0, quantiles).alias("v"),
    )
    return arrays_df.select(F.inline(F.arrays_zip("pct", "v")))


def estimate_chain_norm(chain: Sequence[DataFrame], seed: int = 42) -> float:
    """Estimate the Frobenius norm of the chain product, with a standard error of at most about 2%.

    Multiplying the product by a random sign vector gives a vector whose expected squared length is
    the squared norm (Hutchinson's estimator), and takes one matrix-vector product per factor. The
    variance is high only if a few directions dominate the norm. The probes' images then span those
    directions, so a second pass computes that part exactly and probes only the residual (Hutch++).
    """
    with_probes = chain[-1].withColumn(
        "vals", random_signs(NUM_PROBE_VECTORS, seed, "norm", "j")
    )
    images = _apply_chain(chain, with_probes, NUM_PROBE_VECTORS)
    squared_norms_expr = elementwise(
        "coalesce(sum(vals[{n}] * vals[{n}]), 0)", NUM_PROBE_VECTORS
    )
    squared_norms = np.array(images.agg(squared_norms_expr).first()[0])
    # Taking the square root halves the relative error.
    if (
        squared_norms.std(ddof=1) / math.sqrt(NUM_PROBE_VECTORS)
        <= 2 * NORM_STANDARD_ERROR * squared_norms.mean()
    ):
        return math.sqrt(squared_norms.mean())

    transposed_chain = [transpose(factor) for factor in reversed(chain)]
    probes = random_signs(NUM_PROBE_VECTORS, seed, "remainder", "i")
    inputs = materialize(
        images.withColumn(
            "vals", F.concat(F.slice("vals", 1, NUM_DOMINANT_DIRECTIONS), probes)
        )
    )
    width = NUM_DOMINANT_DIRECTIONS + NUM_PROBE_VECTORS
    outputs = _apply_chain(
        transposed_chain,
        lookup_join(transposed_chain[-1], inputs.toDF("j", "vals"), "j"),
        width,
    )

    # The triangular factors preserve column norms and angles, and the remaining steps are linear.
    r_in = triangular_factor(inputs, width)
    r_out = triangular_factor(materialize(outputs), width)
    dominant = r_out[:, :NUM_DOMINANT_DIRECTIONS] @ np.linalg.pinv(
        r_in[:, :NUM_DOMINANT_DIRECTIONS], 1e-10
    )
    residual = (
        r_out[:, NUM_DOMINANT_DIRECTIONS:]
        - dominant @ r_in[:, NUM_DOMINANT_DIRECTIONS:]
    )
    return math.sqrt(np.sum(dominant**2) + np.sum(residual**2) / NUM_PROBE_VECTORS)


def _apply_chain(
    chain: Sequence[DataFrame], joined_last_factor: DataFrame, width: int
) -> DataFrame:
    """Multiply the chain by a dense matrix whose ``vals`` are already joined to the last factor."""
    product = joined_last_factor.groupBy("i").agg(weighted_sums(width))
    checkpointer = IterationCheckpointer()
    for factor in reversed(chain[:-1]):
        product = times_dense(factor, checkpointer.advance(product)[0], width)
    return product
