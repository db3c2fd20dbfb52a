"""Write matrices partitioned by block or tile so that each can be read independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cellweave.operators.layout import grid_tiles, row_blocks


def write_row_blocks(cells: DataFrame, output: str, blocks: int = 16) -> DataFrame:
    """Write cyclic row blocks as ``<output>/block=<n>``, and return the stored table."""
    return _write_partitioned(row_blocks(cells, blocks), output, ["block"])


def write_grid_tiles(cells: DataFrame, output: str, side: int = 4) -> DataFrame:
    """Write tiles as ``<output>/tile_row=<r>/tile_col=<c>``, and return the stored table."""
    return _write_partitioned(grid_tiles(cells, side), output, ["tile_row", "tile_col"])


def _write_partitioned(
    cells: DataFrame, output: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Write partitioned Parquet and read it back.

    Each task writes its own rows of every output partition, so a large one does not cause task skew.
    """
    cells.write.partitionBy(*partition_cols).parquet(output)
    return (
        cells.sparkSession.read.schema(cells.schema)
        .parquet(output)
        .select(*cells.columns)
    )
