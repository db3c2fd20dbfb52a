"""NumPy operations on Arrow batches of a tall dense matrix ``(i, vals)``, run on the executors.

The UDFs are closures that depend only on NumPy and Arrow, so executors do not need this package.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many triangular factors, merge them in an extra stage before collecting to the driver.
MAX_COLLECTED_FACTORS = 256
# Each task pre-aggregates this many rows at a time and emits one record per block of 2**12 indices.
SUM_BATCH_SIZE = 2**21
BLOCK_BITS = 12


def map_rows(
    dense_df: DataFrame, func: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Transform ``vals`` with ``func``, which maps a 2-D array to one with the same row count."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = func(batch["vals"].flatten().to_numpy().reshape(len(batch), -1))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * rows.shape[1]
            vals = pa.ListArray.from_arrays(offsets, rows.ravel())
            yield pa.record_batch({"i": batch["i"], "vals": vals})

    return dense_df.select("i", "vals").mapInArrow(
        transform_batches, "i bigint, vals array<double>"
    )


def sum_by_index(df: DataFrame) -> DataFrame:
    """Sum the doubles in ``(i, x)`` by index, shuffling little more than 8 bytes per partial sum.

    Each task pre-aggregates its rows to avoid skew and packs neighbouring indices into one record.
    """
    batch_size = SUM_BATCH_SIZE
    block_bits = BLOCK_BITS

    def aggregate_and_pack(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        indices, inverse = np.unique(table["i"].to_numpy(), return_inverse=True)
        blocks, starts = np.unique(indices >> block_bits, return_index=True)
        bounds = np.append(starts, len(indices)).astype(np.int32)
        offsets = pa.ListArray.from_arrays(
            bounds, (indices % 2**block_bits).astype(np.int16)
        )
        sums = pa.ListArray.from_arrays(
            bounds, np.bincount(inverse, table["x"].to_numpy())
        )
        return pa.record_batch({"block": blocks, "offsets": offsets, "sums": sums})

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield aggregate_and_pack(buffer)
                buffer = []
        if buffer:
            yield aggregate_and_pack(buffer)

    schema = "block bigint, offsets array<smallint>, sums array<double>"
    packed_df = df.selectExpr("bigint(i) as i", "double(x) as x").mapInArrow(
        compute_partial_sums, schema
    )
    shuffled_df = packed_df.repartition("block").selectExpr(
        "*", "posexplode(offsets) as (place, low)"
    )
    summed_df = shuffled_df.groupBy("block", "low").agg(F.expr("sum(sums[place]) as x"))
    index = F.expr(f"shiftleft(block, {block_bits}) + low").cast(
        df.schema["i"].dataType
    )
    return summed_df.select(index.alias("i"), "x")


def triangular_factor(dense_df: DataFrame, width: int) -> np.ndarray:
    """Return the QR factor ``R`` of a materialized matrix. Both have the same singular values.

    Uses tall-skinny QR (TSQR): each task reduces its rows to a triangular factor, and the factors
    are merged the same way. Unlike forming a Gram matrix, this does not square the condition
    number, so small singular values are preserved alongside a very large one.
    """

    def reduce_to_r_factor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((width, width))
        for batch in batches:
            rows = batch["vals"].flatten().to_numpy().reshape(-1, width)
            r_factor = np.linalg.qr(np.vstack([r_factor, rows]), mode="r")
        yield pa.record_batch({"vals": [r_factor.ravel()]})

    factors_df = dense_df.select("vals").mapInArrow(
        reduce_to_r_factor, "vals array<double>"
    )
    if len(dense_df.inputFiles()) > MAX_COLLECTED_FACTORS:
        factors_df = factors_df.repartition(MAX_COLLECTED_FACTORS).mapInArrow(
            reduce_to_r_factor, "vals array<double>"
        )
    stacked = np.array([[0.0] * width**2, *(row.vals for row in factors_df.collect())])
    return np.linalg.qr(stacked.reshape(-1, width), mode="r")
