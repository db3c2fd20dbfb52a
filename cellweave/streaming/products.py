"""Matrix products maintained incrementally from a stream of ``add`` updates.

A product is linear in each operand, so each batch yields a delta matrix that is added to the stored
product. Updates are deduplicated by ``update_id``. They need no timestamp and may be redelivered
arbitrarily late, so the ids are retained on disk indefinitely. Deltas use a wide decimal type,
since one batch may cancel out the previous one; cell values only need to fit in 64 bits when read.
Operands are stored sorted by inner index, and a batch reads only the indices it references.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellweave.operators.cells import cast_to_long, operand, sum_cells, cast_to_decimal
from cellweave.operators.multiply import multiply
from cellweave.operators.updates import CELL_KEY_COLUMNS, filter_add_updates
from cellweave.sources.store import VersionedTable, batch_key_filter, sum_policy
from cellweave.sources.tables import ENTRY_SCHEMA, INCREMENT_SCHEMA
from cellweave.streaming.runner import start_merge_stream

CELL_SUM_POLICY = sum_policy(["i", "j"], ["v"])


class FixedRightProduct:
    """Maintains ``L * right``, where ``L`` is streamed and ``right`` is static.

    ``right`` is snapshotted on first use and every later run reuses that snapshot, so the product
    never mixes two different right operands.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._right = VersionedTable(
            spark, f"{folder}/right", ENTRY_SCHEMA, CELL_SUM_POLICY, ["i"]
        )
        self._product = VersionedTable(
            spark, f"{folder}/product", INCREMENT_SCHEMA, CELL_SUM_POLICY
        )

    def follow(
        self, updates: DataFrame, right: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start merging the additions to ``L`` from a stream of updates."""
        self._right.commit(0, lambda: right)
        entries = filter_add_updates(updates, "L").dropDuplicates(["update_id"])
        return start_merge_stream(entries, self._folder, self._merge, interval)

    def _merge(self, entries: DataFrame, batch_id: int) -> None:
        right = self._right.read().where(batch_key_filter(entries, "j", "i"))
        self._product.commit(
            batch_id, lambda: multiply(sum_cells(cast_to_decimal(entries)), right)
        )

    def cells(self) -> DataFrame:
        """Return the current product."""
        return cast_to_long(self._product.read())


class TwoSidedProduct:
    """Maintains ``L * R``, where both operands are streamed.

    The accumulated operands are stored as tables instead of stream-stream join state, which would
    put every entry of a hot inner index in one task.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._add_up = sum_policy([*CELL_KEY_COLUMNS, "inner"], ["v"])
        self._operands = VersionedTable(
            spark,
            f"{folder}/operands",
            f"tag string, inner bigint, {INCREMENT_SCHEMA}",
            self._add_up,
            sorted_by=["tag", "inner"],
        )
        self._product = VersionedTable(
            spark, f"{folder}/product", INCREMENT_SCHEMA, CELL_SUM_POLICY
        )

    def follow(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start merging the additions to ``L`` and ``R`` from a stream of updates."""
        entries = filter_add_updates(updates, "L", "R").dropDuplicates(["update_id"])
        return start_merge_stream(entries, self._folder, self._merge, interval)

    def _merge(self, entries: DataFrame, batch_id: int) -> None:
        indexed = cast_to_decimal(entries).selectExpr(
            "*", "if(tag = 'L', j, i) as inner"
        )
        self._operands.commit(batch_id, lambda: self._add_up(indexed))
        self._product.commit(batch_id, lambda: self._increments(batch_id))

    def _increments(self, batch_id: int) -> DataFrame:
        """Compute ``delta L * current R + previous L * delta R``, counting each pair only once."""
        delta = self._operands.read(batch_id, after=batch_id - 1)
        key_filter = batch_key_filter(delta, "inner")
        previous, current = (
            self._operands.read(version).where(key_filter)
            for version in (batch_id - 1, batch_id)
        )
        left_term = multiply(operand(delta, "L"), operand(current, "R"))
        right_term = multiply(operand(previous, "L"), operand(delta, "R"))
        return sum_cells(left_term.unionByName(right_term))

    def cells(self) -> DataFrame:
        """Return the current product."""
        return cast_to_long(self._product.read())
