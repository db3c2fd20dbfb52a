"""Size estimates for choosing between broadcast and shuffle joins and for setting task counts."""

import math
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Cells take several times more space in a hash table or a sort than they do in Parquet.
STORED_BYTES_PER_TASK = 8 * 2**20
# Minimum row size assumed when checking the broadcast threshold, regardless of compression.
MIN_BYTES_PER_ROW = 4
# Row-based shuffle data compresses less well than columnar Parquet.
SHUFFLED_PER_STORED_BYTE = 3
MAX_PARTITIONS = 2**15


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without executing the plan.

    The estimate starts from file sizes and assumes that filters and aggregates remove no rows and
    that a join's size is the product of its inputs. It ignores compression and ``explode``.
    """
    return _plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the plan's source tables."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def is_estimated_broadcastable(rows: DataFrame) -> bool:
    """Whether the estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= _broadcast_threshold(rows)


def can_broadcast(rows: DataFrame) -> bool:
    """Check whether both the estimated size and the row count are small enough to broadcast.

    The estimate alone is unreliable, as a regular matrix compresses extremely well. The default
    limit is 2.6 million rows, and each array element counts as an additional row.
    """
    if not is_estimated_broadcastable(rows):
        return False
    max_rows = _broadcast_threshold(rows) // MIN_BYTES_PER_ROW
    if array_cols := [name for name, dtype in rows.dtypes if dtype.startswith("array")]:
        size_sql = " + ".join(f"greatest(size(`{name}`), 0)" for name in array_cols)
        return (
            rows.selectExpr(f"coalesce(sum(1L + {size_sql}), 0)").first()[0] <= max_rows
        )
    return _row_bound_from_footers(rows) <= max_rows or rows.count() <= max_rows


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _row_bound_from_footers(rows: DataFrame) -> float:
    """Return an upper bound on the row count from Parquet footers.

    The bound is infinite unless the plan only projects, filters or aggregates one Parquet table.
    """
    files = rows.inputFiles()
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter", "Aggregate"):
        plan = plan.child()
    if (
        plan.children().isEmpty()
        and files
        and all(file.endswith(".parquet") for file in files)
    ):
        return (
            rows.sparkSession.read.schema("_none int")
            .parquet(*map(unquote, files))
            .count()
        )
    return math.inf


def task_count(*inputs: DataFrame, growth: int = 1) -> int:
    """Return the task count for a stage that outputs about ``growth`` rows per input row.

    Uses at least one task per core. Large inputs get more, capped at the session's shuffle
    partition count or ``growth`` tasks per core, whichever is greater.
    """
    spark = inputs[0].sparkSession
    cores = spark.sparkContext.defaultParallelism
    waves = 1 + growth * sum(map(input_bytes, inputs)) // (
        STORED_BYTES_PER_TASK * cores
    )
    return min(waves * cores, max(spark._jconf.numShufflePartitions(), growth * cores))


def small_task_settings(rows: DataFrame) -> dict[str, int]:
    """Return Spark settings that keep tasks small by adding shuffle partitions as input grows."""
    partitions_by_size = (
        SHUFFLED_PER_STORED_BYTE * input_bytes(rows) // STORED_BYTES_PER_TASK
    )
    # Ignore the estimate for non-file sources, where Spark defaults to the maximum size.
    target_partitions = (
        min(partitions_by_size, MAX_PARTITIONS) if rows.inputFiles() else 0
    )
    num_partitions = max(
        target_partitions, rows.sparkSession._jconf.numShufflePartitions()
    )
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": STORED_BYTES_PER_TASK,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
    }
