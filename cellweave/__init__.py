"""Exact sparse integer matrix algebra on Spark DataFrames."""

from cellweave.operators.cells import Shape, drop_zeros, shape_of, to_cells, transpose
from cellweave.operators.layout import (
    from_row_vectors,
    grid_tiles,
    row_blocks,
    to_row_vectors,
)
from cellweave.operators.multiply import (
    STRATEGIES,
    multiply,
    multiply_entries,
    plan_product,
)
from cellweave.sources.random import random_matrix
from cellweave.sources.text import read_text, write_text, write_text_file

__all__ = [
    "STRATEGIES",
    "Shape",
    "drop_zeros",
    "from_row_vectors",
    "grid_tiles",
    "multiply",
    "multiply_entries",
    "plan_product",
    "random_matrix",
    "read_text",
    "row_blocks",
    "shape_of",
    "to_cells",
    "to_row_vectors",
    "transpose",
    "write_text",
    "write_text_file",
]
