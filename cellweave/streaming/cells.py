"""Streaming ingestion of text files and change feeds into cell tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellweave.jobs.incremental import OperandStore
from cellweave.sources.store import APPENDING, VersionedTable, sum_policy
from cellweave.sources.tables import ENTRY_SCHEMA
from cellweave.sources.text import accepted_lines, parse_lines, rejected_lines
from cellweave.streaming.runner import start_merge_stream


class LineIngest:
    """Aggregates a stream of text lines into one matrix per source ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._add_up = sum_policy(["folder", "i", "j"], ["v", "entries"])
        self._cells = VersionedTable(
            spark,
            f"{folder}/cells",
            f"folder string, {ENTRY_SCHEMA}, entries bigint",
            self._add_up,
        )
        self._quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            "folder string, line string, reason string",
            APPENDING,
        )

    def follow(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of ``(folder, line)`` rows."""
        return start_merge_stream(
            parse_lines(lines), self._folder, self._merge, interval
        )

    def _merge(self, parsed: DataFrame, batch_id: int) -> None:
        entries = accepted_lines(parsed).withColumn("entries", F.lit(1))
        self._quarantine.commit(batch_id, lambda: rejected_lines(parsed))
        self._cells.commit(batch_id, lambda: self._add_up(entries))

    def cells(self) -> DataFrame:
        """Return ``(folder, i, j, v, entries)``, where ``entries`` counts a cell's input lines."""
        return self._cells.read()

    def quarantined(self) -> DataFrame:
        """Return the rejected lines, each with a ``reason``."""
        return self._quarantine.read()


class StreamingOperands(OperandStore):
    """An ``OperandStore`` maintained from a stream of updates.

    Each cell's updates are kept in the operand store instead of a list in Spark's state store, so
    updates can arrive arbitrarily late and a hot cell does not overload a single task.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._folder = folder

    def follow(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start merging a stream of updates."""
        return start_merge_stream(
            updates, self._folder, lambda batch, _: self.merge(batch), interval
        )
