"""Truncate lineage with checkpoints that survive executor loss.

Intermediate results are written as Parquet under the shared directory set by
``spark.checkpoint.dir``. Unlike ``DataFrame.checkpoint``, this also gives the planner accurate size
statistics, so later broadcast decisions use the actual size instead of a growing estimate.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar, copy_context
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellweave.plans.sizing import small_task_settings
from cellweave.session import bind_to_isolated_session, own_session
from cellweave.sources.files import resolve_hadoop_path

CHECKPOINT_INTERVAL = 4

# A materialized DataFrame and its aggregate metrics, keyed by name.
ResultWithMetrics = tuple[DataFrame, dict[str, Any]]

_INTERMEDIATE_TABLES: ContextVar[list["Scratch"]] = ContextVar("on_the_way")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellweave-"))
    return sc.getCheckpointDir()


class Scratch:
    """A temporary directory in the shared checkpoint location.

    It is deleted on leaving a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.folder = f"{get_checkpoint_dir(spark)}/cellweave-{uuid.uuid4().hex}"
        self._files, self._path = resolve_hadoop_path(spark, self.folder)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the only table in this directory and read it back."""
        return self._write(bind_to_isolated_session(rows))

    def store_measured(self, rows: DataFrame, **metrics: Column) -> ResultWithMetrics:
        """Write ``rows`` like ``store``, computing global aggregate metrics in the same pass."""
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        stored_df = self._write(
            bind_to_isolated_session(rows).observe(
                observation, F.count("*").alias("rows"), *metric_cols
            )
        )
        return stored_df, observation.get

    def _write(self, rows: DataFrame) -> DataFrame:
        _INTERMEDIATE_TABLES.get([]).append(self)
        # Indices and scores have high cardinality, so dictionary encoding only adds overhead.
        rows.write.option("parquet.enable.dictionary", False).parquet(
            self.folder, mode="append"
        )
        return self._spark.read.schema(rows.schema).parquet(self.folder)

    def remove(self) -> None:
        """Delete the directory early. Call this only once nothing reads from it."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame that reads the stored result."""
    return Scratch(rows.sparkSession).store(rows)


def materialize_with_metrics(rows: DataFrame, **metrics: Column) -> ResultWithMetrics:
    """Materialize ``rows`` and also return the named metrics, plus the row count as ``"rows"``."""
    return Scratch(rows.sparkSession).store_measured(rows, **metrics)


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialize in small tasks, for aggregations whose state far exceeds their shuffle size."""
    with own_session(rows.sparkSession, small_task_settings(rows)):
        return materialize(rows)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete all intermediate tables that it wrote."""
    scratch_dirs: list[Scratch] = []
    context = copy_context()
    context.run(_INTERMEDIATE_TABLES.set, scratch_dirs)
    try:
        return materialize(context.run(build))
    finally:
        for scratch in scratch_dirs:
            scratch.remove()


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining the last ``keep`` checkpoints."""

    def __init__(self, keep: int = 1) -> None:
        self._keep = keep
        self._kept: list[Scratch] = []
        self._cached: list[DataFrame] = []

    def advance(self, state: DataFrame, **metrics: Column) -> ResultWithMetrics:
        """Checkpoint the next state and compute its metrics, like ``materialize_with_metrics``."""
        self._kept.append(Scratch(state.sparkSession))
        result = self._kept[-1].store_measured(state, **metrics)
        while self._cached:
            self._cached.pop().unpersist()
        if len(self._kept) > self._keep:
            self._kept.pop(0).remove()
        return result

    def advance_cheaply(
        self, state: DataFrame, remaining_steps: int, **metrics: Column
    ) -> ResultWithMetrics:
        """Checkpoint the state periodically and on the last step; otherwise only cache it.

        A cached state retains its partitioning and its lineage back to the last checkpoint.
        """
        if remaining_steps % CHECKPOINT_INTERVAL == 0:
            return self.advance(state, **metrics)
        self._cached.append(bind_to_isolated_session(state).persist())
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return state, self._cached[-1].agg(*metric_cols).collect()[0].asDict()

    def finish(self, state: DataFrame) -> DataFrame:
        """Return the final state, checkpointing it first if it is only cached."""
        return self.advance(state)[0] if self._cached else state
