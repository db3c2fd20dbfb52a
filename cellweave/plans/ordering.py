"""Row numbers, prefix sums and top-N per group without a single-partition sort.

A global ordering requires unique sort keys. Rows are range-partitioned and materialized, so the
sampled boundaries cannot change between passes. Partition offsets are derived from their subtotals.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweave.functions.indices import require_positive
from cellweave.functions.vectors import literal_array
from cellweave.plans.lineage import materialize
from cellweave.plans.sizing import task_count

# ``monotonically_increasing_id`` stores the row offset within a partition in its lower 33 bits.
ROW_OFFSET_MASK = 2**33 - 1

Order = Sequence[Column | str]


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers as ``output_col``. Also return the row count."""
    num_partitions = task_count(df)
    row_offset = F.monotonically_increasing_id().bitwiseAND(ROW_OFFSET_MASK)
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), output_col: row_offset})
    )
    offsets = _partition_offsets(partitioned_df, F.lit(1))
    numbered_df = partitioned_df.withColumn(
        output_col, literal_array(offsets)[F.col("_range")] + F.col(output_col)
    )
    return numbered_df.drop("_range"), offsets[-1]


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Order, value: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add the sum of ``value`` over all preceding rows as ``output_col``. Also return the total."""
    num_partitions = task_count(df)
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offsets = _partition_offsets(partitioned_df, value)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed_df = partitioned_df.repartitionById(len(offsets), "_range").withColumn(
        output_col,
        literal_array(offsets)[F.col("_range")]
        + F.sum(value).over(running_window)
        - value,
    )
    return summed_df.drop("_range"), offsets[-1]


def _partition_offsets(partitioned_df: DataFrame, value: Column) -> list[int]:
    """Return the sum of ``value`` before each partition actually created, followed by the total."""
    subtotals = dict(partitioned_df.groupBy("_range").agg(F.sum(value)).collect())
    partition_ids = range(max(subtotals, default=0) + 1)
    return list(
        accumulate(
            (subtotals.get(partition_id, 0) for partition_id in partition_ids),
            initial=0,
        )
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: Order, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked from 1 in column ``place``.

    Spark applies a limit on ``row_number`` in every task before the shuffle (for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    require_positive(count=count)
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= count)
