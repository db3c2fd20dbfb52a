"""Hourly update metrics for each operand and row block."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellweave.functions.indices import cyclic_partition
from cellweave.operators.updates import CELL_KEY_COLUMNS, rejection_reason
from cellweave.sources.store import VersionedTable, sum_policy
from cellweave.streaming.runner import start_merge_stream

HOURLY_SCHEMA = "hour_start timestamp, tag string, block int, updates bigint, deletes bigint, cells bigint"
GROUP_KEYS = ["hour_start", "tag", "block"]


class BlockActivity:
    """Counts updates, deletes and distinct changed cells per UTC hour, matrix and cyclic row block.

    There is no watermark, so late data is counted in its event-time hour regardless of age. A cell
    is counted on its first occurrence in an hour, which makes all three metrics additive and
    partitions the state by cell instead of by block.
    """

    def __init__(self, spark: SparkSession, folder: str, blocks: int = 16) -> None:
        self._folder = folder
        self._blocks = blocks
        self._add_up = sum_policy(GROUP_KEYS, ["updates", "deletes", "cells"])
        self._hours = VersionedTable(
            spark, f"{folder}/hours", HOURLY_SCHEMA, self._add_up
        )

    def follow(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start aggregating a stream of updates into hourly counts."""
        # ``date_trunc`` uses the session time zone, whose UTC offset may not be whole hours.
        hour = F.expr(
            "timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), 3600))"
        )
        valid_updates = updates.where(rejection_reason().isNull()).withColumns(
            {"hour_start": hour, "block": cyclic_partition("i", self._blocks)}
        )
        new_updates = valid_updates.dropDuplicates(["update_id"]).selectExpr(
            *GROUP_KEYS, "1 as updates", "int(op = 'delete') as deletes", "0 as cells"
        )
        new_cells = valid_updates.dropDuplicates(
            ["hour_start", *CELL_KEY_COLUMNS]
        ).selectExpr(*GROUP_KEYS, "0 as updates", "0 as deletes", "1 as cells")
        counts = new_updates.unionByName(new_cells)
        return start_merge_stream(counts, self._folder, self._merge, interval)

    def _merge(self, counts: DataFrame, batch_id: int) -> None:
        self._hours.commit(batch_id, lambda: self._add_up(counts))

    def hours(self) -> DataFrame:
        """Return the current hourly counts."""
        return self._hours.read()
