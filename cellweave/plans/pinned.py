"""A cached, pre-partitioned matrix for repeated matrix-vector multiplication."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.vectors import weighted_sums
from cellweave.plans.sizing import input_bytes, task_count
from cellweave.plans.skew import Salting, salt_hot_keys
from cellweave.session import bind_to_isolated_session, own_session

# Below this size per core, running a task on every core in every iteration is not worth the cost.
MIN_BYTES_PER_TASK = 32 * 2**10

LOOP_SETTINGS = {
    # Partitioning is fixed, so re-planning after every shuffle only adds overhead.
    "spark.sql.adaptive.enabled": False,
    # Lets identical steps in a chain share one generated class, which is compiled once.
    "spark.sql.codegen.useIdInClassName": False,
    # Constraint propagation through a long chain of joins is slow and has no benefit here.
    "spark.sql.constraintPropagation.enabled": False,
}


class CachedMatrix:
    """Cached cells partitioned by column, so iterations shuffle only the vector and partial sums.

    Skewed columns are detected once and salted across several partitions. The cache retains its
    lineage, so a lost partition is recomputed from the cells. Create instances with ``pinned``.
    """

    def __init__(self, cells: DataFrame, num_partitions: int) -> None:
        self._source = cells
        self._tasks = num_partitions
        self._salting = salt_hot_keys(cells, ["j"], num_partitions)
        self._keys = ["j", *self._salting.columns]
        partitioned_df = self._salting.split(cells).repartition(
            num_partitions, *self._keys
        )
        self._cells = partitioned_df.sortWithinPartitions(*self._keys)
        bind_to_isolated_session(self._cells).persist()

    def release(self) -> None:
        """Unpersist the cached cells."""
        self._cells.unpersist()

    def meet(self, vector: DataFrame) -> DataFrame:
        """Join each cell ``(i, j, ...)`` to the row of ``vector`` at index ``j``."""
        replicated_df = self._salting.replicate(vector.withColumnRenamed("i", "j"))
        replicated_df = replicated_df.repartition(self._tasks, *self._keys).hint(
            "merge"
        )
        return self._cells.join(replicated_df, self._keys)

    def meet_by_row(self, vector: DataFrame, *exprs: str) -> DataFrame:
        """Select ``i`` and SQL ``exprs`` from ``meet`` and repartition by ``i``, salting hot keys.

        For sums that are much wider than their inputs, this shuffles less than partial aggregation.
        """
        partition_keys = ["i", *self._row_salting.columns]
        joined_df = self._row_salting.split(self.meet(vector)).selectExpr(
            *exprs, *partition_keys
        )
        return joined_df.repartition(self._tasks, *partition_keys).drop(
            *self._row_salting.columns
        )

    @cached_property
    def _row_salting(self) -> Salting:
        return salt_hot_keys(self._source, ["i"], self._tasks)

    def times_vector(self, vector: DataFrame) -> DataFrame:
        """Multiply by a vector ``(i, x)``. The result has the same columns."""
        return self.meet(vector).groupBy("i").agg(F.expr("sum(v * x) as x"))

    def times_dense(self, dense_df: DataFrame, width: int) -> DataFrame:
        """Multiply by a dense matrix ``(i, vals)``. The result has the same columns."""
        return self.meet(dense_df).groupBy("i").agg(weighted_sums(width))


@contextmanager
def pinned(*matrices: DataFrame) -> Iterator[list[CachedMatrix]]:
    """Cache matrices for a loop. Materialize any derived results before exiting the context.

    Materialization inside the context uses an isolated session with as many shuffle partitions as
    the matrices have and no adaptive coalescing. Each product's output is then already partitioned
    for the next, so a chain of products runs as one job with one shuffle per product.
    """
    num_partitions = min(
        task_count(matrices[0]), 2 + input_bytes(matrices[0]) // MIN_BYTES_PER_TASK
    )
    settings = {"spark.sql.shuffle.partitions": num_partitions, **LOOP_SETTINGS}
    with own_session(matrices[0].sparkSession, settings), ExitStack() as cleanup:
        cached_matrices = []
        for cells in matrices:
            cached_matrices.append(CachedMatrix(cells, num_partitions))
            cleanup.callback(cached_matrices[-1].release)
        yield cached_matrices
