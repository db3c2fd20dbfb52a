"""A ``foreachBatch`` runner that merges a stream into stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellweave.plans.lineage import Scratch
from cellweave.session import enforce_overflow_checks, use_rocksdb_state_store


def start_merge_stream(
    stream: DataFrame,
    folder: str,
    merge: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``merge(batch, batch_id)`` for each micro-batch; it must be idempotent under replay.

    With an ``interval`` such as ``"1 minute"`` the query runs until it is stopped; without one it
    ends after processing all available data. Each batch is materialized before it is merged. This
    runs stateful operators exactly once and to completion, and gives ``merge`` a table of known
    size in the caller's session.
    """
    spark = stream.sparkSession
    enforce_overflow_checks(spark)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            merge(scratch.store(batch), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    with use_rocksdb_state_store(spark):
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
