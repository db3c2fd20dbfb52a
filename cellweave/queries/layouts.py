"""Layout conversions and block partitioning for the stored matrices."""

from pyspark.sql import DataFrame, SparkSession

from cellweave.jobs.split import write_grid_tiles, write_row_blocks
from cellweave.operators import cells
from cellweave.operators.layout import (
    column_support,
    replicate_required_rows,
    renumber,
    row_blocks,
    to_row_vectors,
)
from cellweave.queries.inputs import (
    matrices,
    matrix,
    resolve_output_folder,
    cells_cte_sql,
)


def entries_to_row_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the left operand to one sparse vector per row."""
    return to_row_vectors(matrix(spark, data_dir, "left"))


ENTRIES_TO_ROW_VECTORS_SQL = f"""{cells_cte_sql("left")}
SELECT i, list(j ORDER BY j) AS cols, list(v ORDER BY j) AS vals FROM left_cells GROUP BY i"""


def row_vectors_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feature matrix from row vectors to cells."""
    return matrix(spark, data_dir, "features")


ROW_VECTORS_TO_ENTRIES_SQL = f"{cells_cte_sql('features')} SELECT * FROM features_cells"


def split_row_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the left operand as 16 cyclic row blocks and read it back."""
    return write_row_blocks(
        matrix(spark, data_dir, "left"), resolve_output_folder(spark, output)
    )


SPLIT_ROW_BLOCKS_SQL = (
    f"{cells_cte_sql('left')} SELECT (i % 16)::INT AS block, * FROM left_cells"
)


def block_column_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct column indices in each of the left operand's 16 row blocks."""
    return column_support(row_blocks(matrix(spark, data_dir, "left")))


_SUPPORT = "SELECT DISTINCT (i % 16)::INT AS block, j FROM left_cells"
BLOCK_COLUMN_SUPPORT_SQL = f"{cells_cte_sql('left')} {_SUPPORT}"


def rows_needed_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the right operand required by each row block of the left operand."""
    left, right = matrices(spark, data_dir, "left", "right")
    return replicate_required_rows(right, left)


ROWS_NEEDED_PER_BLOCK_SQL = f"""{cells_cte_sql("left", "right")}
SELECT block, b.* FROM right_cells b JOIN ({_SUPPORT}) support ON b.i = support.j"""


def split_grid_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the left operand as a 4 by 4 grid of contiguous tiles and read it back."""
    return write_grid_tiles(
        matrix(spark, data_dir, "left"), resolve_output_folder(spark, output)
    )


SPLIT_GRID_TILES_SQL = f"""{cells_cte_sql("left")}
SELECT (4 * i // (1 + max(i) OVER ()))::INT AS tile_row,
       (4 * j // (1 + max(j) OVER ()))::INT AS tile_col, *
FROM left_cells"""


def drop_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop explicit zeros and cells whose entries sum to zero from the right operand."""
    return cells.drop_zeros(matrix(spark, data_dir, "right"))


DROP_ZEROS_SQL = f"{cells_cte_sql('right')} SELECT * FROM right_cells WHERE v <> 0"


def compact_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add consecutive row and column indices and row-major positions to the left operand."""
    return renumber(matrix(spark, data_dir, "left"))


COMPACT_INDICES_SQL = f"""{cells_cte_sql("left")}
SELECT *, dense_rank() OVER (ORDER BY i) - 1 AS new_i, dense_rank() OVER (ORDER BY j) - 1 AS new_j,
       row_number() OVER (ORDER BY i, j) - 1 AS pos
FROM left_cells"""
