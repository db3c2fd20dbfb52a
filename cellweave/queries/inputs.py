"""Spark readers and reference SQL builders for the matrices in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cellweave.operators.cells import to_cells
from cellweave.operators.dense import filter_complete_rows
from cellweave.operators.layout import explode_row_vectors
from cellweave.plans.lineage import Scratch
from cellweave.sources.tables import read_table

DENSE_WIDTH = 8
CHAIN = ("left", "square", "features", "weights")

# Maps each matrix name to its source table.
ENTRY_TABLES = {
    "left": "left_entries",
    "right": "right_entries",
    "replica": "right_replica",
    "square": "square_entries",
    "weights": "weight_entries",
    "audit_left": "audit_left",
    "audit_right": "audit_right",
    "audit_product": "audit_product",
}


def read_entries(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw entries of a matrix in ``ENTRY_TABLES``, or explode the ``features`` rows."""
    if name == "features":
        return explode_row_vectors(read_table(spark, data_dir, "row_vectors"))
    return read_table(spark, data_dir, ENTRY_TABLES[name])


def matrix(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named matrix as a DataFrame of cells."""
    return to_cells(read_entries(spark, data_dir, name))


def matrices(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each named matrix as a DataFrame of cells."""
    return [matrix(spark, data_dir, name) for name in names]


def read_dense_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dense matrix as ``(i, vals)``, dropping incomplete rows."""
    return filter_complete_rows(read_table(spark, data_dir, "dense_rows"), DENSE_WIDTH)


def read_dense_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dense vector as ``(i, x)``."""
    return read_table(spark, data_dir, "dense_rows").select("i", "x")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a new shared scratch path scoped to the application."""
    return output or f"{Scratch(spark).folder}/output"


def _cells_sql(name: str, source: str) -> str:
    return f"""{name}_cells AS (
    SELECT i, j, sum(v)::BIGINT AS v FROM {source}
    WHERE i >= 0 AND j >= 0 AND v IS NOT NULL GROUP BY i, j)"""


def cells_cte_sql(*names: str) -> str:
    """Build a ``WITH`` clause that defines a ``<name>_cells`` CTE for each matrix."""
    features_sql = (
        "(SELECT i, e.j, e.v FROM (SELECT i, unnest(entries) AS e FROM row_vectors))"
    )
    sources = {**ENTRY_TABLES, "features": features_sql}
    return "WITH RECURSIVE " + ",\n".join(
        _cells_sql(name, sources[name]) for name in names
    )


def product_sql(left: str, right: str) -> str:
    """Build a subquery for the matrix product of two cell relations."""
    return f"""(
    SELECT a.i, b.j, sum(a.v * b.v)::BIGINT AS v
    FROM {left} a JOIN {right} b ON a.j = b.i GROUP BY a.i, b.j)"""


def transpose_sql(relation: str) -> str:
    """Build a subquery for the transpose of a cell relation."""
    return f"(SELECT j AS i, i AS j, v FROM {relation})"


LEFT_TIMES_RIGHT = product_sql("left_cells", "right_cells")
SQUARE_TIMES_RIGHT = product_sql("square_cells", "right_cells")
