"""Queries that process the change feed in one batch or as a stream that stops once caught up.

Rerunning a query with the same ``output`` resumes from the state stored there.
"""

from pyspark.sql import DataFrame, SparkSession

from cellweave.jobs.incremental import OperandStore, ProductStore
from cellweave.queries.inputs import (
    LEFT_TIMES_RIGHT,
    matrices,
    matrix,
    resolve_output_folder,
    product_sql,
    cells_cte_sql,
)
from cellweave.sources.tables import read_table, stream_table
from cellweave.streaming.activity import BlockActivity
from cellweave.streaming.cells import StreamingOperands
from cellweave.streaming.products import FixedRightProduct, TwoSidedProduct

_USABLE = """(
    SELECT DISTINCT * FROM entry_updates
    WHERE tag IN ('L', 'R') AND op IN ('add', 'set', 'delete') AND ts IS NOT NULL
      AND i >= 0 AND j >= 0 AND (v IS NOT NULL OR op = 'delete'))"""


def _replay_sql(updates: str) -> str:
    """Build a subquery that aggregates the updates not superseded by a later set or delete."""
    return f"""(
    SELECT tag, i, j, sum(v)::BIGINT AS v, arg_max(update_id, (ts, update_id)) AS last_update_id
    FROM (SELECT * FROM {updates} QUALIFY 0 = count(*) FILTER (op <> 'add') OVER (
              PARTITION BY tag, i, j ORDER BY ts, update_id
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
    WHERE op <> 'delete' GROUP BY tag, i, j)"""


def _added_sql(tag: str) -> str:
    return f"""(
    SELECT DISTINCT update_id, i, j, v FROM entry_updates
    WHERE tag = '{tag}' AND op = 'add' AND i >= 0 AND j >= 0 AND v IS NOT NULL)"""


_WITH_MERGED = f"""{cells_cte_sql("left", "right")},
history AS (
    SELECT update_id, ts, tag, op, i, j, v FROM {_USABLE}
    UNION ALL SELECT NULL, '-infinity'::TIMESTAMPTZ, 'L', 'set', * FROM left_cells
    UNION ALL SELECT NULL, '-infinity'::TIMESTAMPTZ, 'R', 'set', * FROM right_cells),
merged AS {_replay_sql("history")}"""


def merge_entry_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return both operands after applying every add, set and delete in the change feed."""
    store = OperandStore(spark, resolve_output_folder(spark, output))
    store.load(*matrices(spark, data_dir, "left", "right"))
    store.merge(read_table(spark, data_dir, "entry_updates"))
    return store.cells().drop("last_update_id")


MERGE_ENTRY_UPDATES_SQL = f"{_WITH_MERGED} SELECT tag, i, j, v FROM merged"


def refresh_stored_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize ``left * right``, refresh it from the change feed and return changed cells."""
    product = ProductStore(spark, resolve_output_folder(spark, output))
    product.operands.load(*matrices(spark, data_dir, "left", "right"))
    product.refresh()
    product.operands.merge(read_table(spark, data_dir, "entry_updates"))
    product.refresh()
    return product.changes()


REFRESH_STORED_PRODUCT_SQL = f"""{_WITH_MERGED},
new_left AS (SELECT * FROM merged WHERE tag = 'L'),
new_right AS (SELECT * FROM merged WHERE tag = 'R')
SELECT i, j, x.v AS old_v, y.v AS new_v
FROM {LEFT_TIMES_RIGHT} x FULL JOIN {product_sql("new_left", "new_right")} y USING (i, j)
WHERE x.v IS DISTINCT FROM y.v"""


def stream_cell_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each cell's current value and last update id, starting from empty matrices."""
    store = StreamingOperands(spark, resolve_output_folder(spark, output))
    store.follow(stream_table(spark, data_dir, "entry_updates")).awaitTermination()
    return store.cells()


STREAM_CELL_STATE_SQL = f"SELECT * FROM {_replay_sql(_USABLE)}"


def stream_product_fixed_right(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Multiply the streamed additions to ``L`` by the static right operand."""
    product = FixedRightProduct(spark, resolve_output_folder(spark, output))
    updates = stream_table(spark, data_dir, "entry_updates")
    product.follow(updates, matrix(spark, data_dir, "right")).awaitTermination()
    return product.cells()


STREAM_PRODUCT_FIXED_RIGHT_SQL = f"""{cells_cte_sql("right")}
SELECT * FROM {product_sql(_added_sql("L"), "right_cells")}"""


def stream_product_both_sides(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Multiply the streamed additions to ``L`` by the streamed additions to ``R``."""
    product = TwoSidedProduct(spark, resolve_output_folder(spark, output))
    product.follow(stream_table(spark, data_dir, "entry_updates")).awaitTermination()
    return product.cells()


STREAM_PRODUCT_BOTH_SIDES_SQL = (
    f"SELECT * FROM {product_sql(_added_sql('L'), _added_sql('R'))}"
)


def stream_hourly_block_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count updates, deletes and distinct changed cells per hour, operand and row block."""
    activity = BlockActivity(spark, resolve_output_folder(spark, output))
    activity.follow(stream_table(spark, data_dir, "entry_updates")).awaitTermination()
    return activity.hours()


STREAM_HOURLY_BLOCK_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start, tag, (i % 16)::INT AS block,
       count(*) AS updates, count(*) FILTER (op = 'delete') AS deletes,
       count(DISTINCT (i, j)) AS cells
FROM {_USABLE} GROUP BY ALL"""
