"""Parquet storage for resumable jobs, on both file systems and object stores.

Nothing is overwritten, renamed or deleted. Every write goes to a new attempt folder and is
committed only once its marker file exists, so partial output is never read. A store supports one
writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.plans.sizing import can_broadcast, is_estimated_broadcastable, task_count
from cellweave.session import bind_to_isolated_session
from cellweave.sources.files import glob_paths, touch

FINISHED_MARKER = "_FINISHED"
VERSIONS_PER_FOLD = 8
# Maximum number of keys in a scan's IN filter; larger key sets use a min/max range filter.
LISTED_KEYS = 1024
# A merge holds several aggregates per key, so it uses this multiple of a plain sum's task count.
FOLD_GROWTH = 2


class StepStore:
    """Named step outputs under one folder, laid out as ``<folder>/<name>/<attempt>``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._finished: dict[str, str] = {}

    def finished(self) -> dict[str, str]:
        """Return the Parquet path of every finished step, keyed by step name."""
        # Finished steps are immutable, so cache their paths to avoid one file listing per step.
        names = map(basename, glob_paths(self._spark, f"{self._folder}/[!._]*"))
        paths = {
            name: self._finished.get(name) or self._finished_attempt(name)
            for name in names
        }
        self._finished = {name: path for name, path in paths.items() if path}
        return self._finished

    def _finished_attempt(self, name: str) -> str | None:
        markers = glob_paths(self._spark, f"{self._folder}/{name}/*/{FINISHED_MARKER}")
        return dirname(markers[0]) if markers else None

    def once(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> str:
        """Return the output path of step ``name``, building and writing it first if unfinished."""
        if attempt_path := self._finished_attempt(name):
            return attempt_path
        attempt_path = f"{self._folder}/{name}/{uuid.uuid4().hex}"
        bind_to_isolated_session(build()).write.partitionBy(*partition_by).parquet(
            attempt_path
        )
        touch(self._spark, f"{attempt_path}/{FINISHED_MARKER}")
        return attempt_path


class MergePolicy(NamedTuple):
    """Aggregations that merge rows with the same key. Without keys, the table is append-only."""

    keys: Sequence[str] = ()
    aggregates: Sequence[str] = ()

    def __call__(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self.keys).agg(*map(F.expr, self.aggregates))
            if self.keys
            else rows
        )


APPENDING = MergePolicy()


def sum_policy(keys: Sequence[str], sum_columns: Sequence[str]) -> MergePolicy:
    """Return a merge policy that sums the deltas in ``sum_columns`` for each key."""
    return MergePolicy(keys, [f"sum({name}) as {name}" for name in sum_columns])


def upsert_policy(keys: Sequence[str], values: Sequence[str]) -> MergePolicy:
    """Return a merge policy that keeps the latest row per key, based on its ``version`` column."""
    return MergePolicy(
        keys, [f"max_by({name}, version) as {name}" for name in [*values, "version"]]
    )


class VersionedTable:
    """A merge-on-read table stored as segments of versioned changes.

    Commit cost scales with the changes rather than the table size. Commits are idempotent, so
    replaying a batch is safe. Every 8 versions are also compacted into one segment, as are every
    64 and so on, so a read opens a logarithmic number of segments. Files are sorted on the
    ``sorted_by`` columns so that a ``batch_key_filter`` predicate skips most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fold: MergePolicy,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._steps = StepStore(spark, folder)
        self._schema = schema
        self._fold = fold
        self._sorted_by = sorted_by

    def version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return max((last for _, last in self._pieces()), default=-1)

    def commit(self, version: int, build_changes: Callable[[], DataFrame]) -> None:
        """Write ``build_changes()``, one row per key, unless the table has reached ``version``."""
        if version <= self.version():
            return
        self._store(version, version, build_changes)
        span = VERSIONS_PER_FOLD
        while version > 0 and version % span == 0:
            self._store(
                version - span + 1, version, partial(self.read, after=version - span)
            )
            span *= VERSIONS_PER_FOLD

    def read(self, version: int | None = None, after: int = -1) -> DataFrame:
        """Read the table at ``version`` (default: latest), or its net changes since ``after``."""
        segments = self._pieces()
        paths = []
        for first, last in sorted(segments, key=lambda bounds: (bounds[0], -bounds[1])):
            if first > after and (version is None or last <= version):
                paths.append(segments[first, last])
                after = last
        if not paths:
            return self._scan([]).limit(0)
        if len(paths) == 1 or not self._fold.keys:
            return self._scan(paths)
        return self._folded(paths)

    def _folded(self, paths: Sequence[str]) -> DataFrame:
        base = self._scan(paths[:1])
        deltas = self._scan(paths[1:])
        changed_keys = deltas.select(*self._fold.keys)
        if is_estimated_broadcastable(base):
            return self._fold(self._scan(paths))
        if not can_broadcast(changed_keys):
            # Keys are unique within a segment, so there is no skew. Partial aggregation before the
            # shuffle would only hold each task's entire input in memory.
            rows = self._scan(paths)
            num_partitions = task_count(rows, growth=FOLD_GROWTH)
            return self._fold(rows.repartition(num_partitions, *self._fold.keys))
        # Broadcast the few changed keys to avoid shuffling the rest of the large base segment.
        unchanged_rows, changed_rows = (
            base.join(F.broadcast(changed_keys), changed_keys.columns, how)
            for how in ("anti", "semi")
        )
        return unchanged_rows.unionByName(self._fold(changed_rows.unionByName(deltas)))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _pieces(self) -> dict[tuple[int, ...], str]:
        finished_steps = self._steps.finished()
        return {
            tuple(map(int, name.split("-"))): path
            for name, path in finished_steps.items()
        }

    def _store(self, first: int, last: int, build: Callable[[], DataFrame]) -> None:
        def build_segment() -> DataFrame:
            rows = build().to(self._scan([]).schema)
            return (
                rows.sortWithinPartitions(*self._sorted_by) if self._sorted_by else rows
            )

        self._steps.once(f"{first:010d}-{last:010d}", build_segment)


def batch_key_filter(batch: DataFrame, key: str, column: str | None = None) -> Column:
    """Build a scan predicate matching ``column`` against the batch's ``key`` values.

    It may match extra rows: nulls always pass, and large key sets fall back to a range filter.
    """
    filter_column = F.col(column or key)
    keys = [row[0] for row in batch.select(key).distinct().take(LISTED_KEYS + 1)]
    if len(keys) > LISTED_KEYS:
        return (
            filter_column.between(*batch.agg(F.min(key), F.max(key)).first())
            | filter_column.isNull()
        )
    return (
        filter_column.isin([value for value in keys if value is not None])
        | filter_column.isNull()
    )
