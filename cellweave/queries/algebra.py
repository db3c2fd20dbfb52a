"""Matrix product variants and related operations on the stored matrices."""

from pyspark.sql import DataFrame, SparkSession

from cellweave.operators.algebra import (
    gram,
    top_k_per_row,
    min_plus,
    multiply_add,
    power,
    galerkin_product,
    row_dot_products,
    with_transpose,
)
from cellweave.operators.dense import (
    dense_to_cells,
    sampled_dense_product,
    times_dense,
    times_vector,
)
from cellweave.operators.multiply import multiply
from cellweave.operators.scaling import equilibrate
from cellweave.operators.similarity import nearest_columns, similar_columns
from cellweave.plans.lineage import materialize
from cellweave.queries.inputs import (
    DENSE_WIDTH,
    LEFT_TIMES_RIGHT,
    SQUARE_TIMES_RIGHT,
    read_dense_matrix,
    read_dense_vector,
    matrices,
    matrix,
    product_sql,
    transpose_sql,
    cells_cte_sql,
)

_DENSE = f"""(
    SELECT i, vals FROM dense_rows
    WHERE len(vals) = {DENSE_WIDTH} AND list_count(vals) = {DENSE_WIDTH})"""


def multiply_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``2 * square * right - 3 * replica``."""
    return multiply_add(
        *matrices(spark, data_dir, "square", "right", "replica"), alpha=2, beta=-3
    )


MULTIPLY_ACCUMULATE_SQL = f"""{cells_cte_sql("square", "right", "replica")}
SELECT i, j, 2 * coalesce(p.v, 0) - 3 * coalesce(c.v, 0) AS v
FROM {SQUARE_TIMES_RIGHT} p FULL JOIN replica_cells c USING (i, j)"""


def matrix_power(spark: SparkSession, data_dir: str, exponent: int = 3) -> DataFrame:
    """Raise the square matrix to ``exponent``, giving weighted counts of walks of that length."""
    return power(matrix(spark, data_dir, "square"), exponent)


MATRIX_POWER_SQL = f"""{cells_cte_sql("square")}
SELECT * FROM {product_sql("square_cells", product_sql("square_cells", "square_cells"))}"""


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dot products and shared row counts for co-occurring columns of the left operand."""
    return gram(matrix(spark, data_dir, "left"))


GRAM_MATRIX_SQL = f"""{cells_cte_sql("left")}
SELECT a.j AS i, b.j, sum(a.v * b.v)::BIGINT AS v, count(*) AS shared_rows
FROM left_cells a JOIN left_cells b ON a.i = b.i AND a.j <= b.j GROUP BY a.j, b.j"""


def masked_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the square matrix by its transpose, masked by its own sparsity pattern."""
    square = materialize(matrix(spark, data_dir, "square"))
    return row_dot_products(square, wanted=square)


MASKED_PRODUCT_SQL = f"""{cells_cte_sql("square")}
SELECT m.i, m.j, coalesce(sum(a.v * b.v), 0)::BIGINT AS v, count(b.v) AS terms
FROM square_cells m JOIN square_cells a ON a.i = m.i
LEFT JOIN square_cells b ON b.i = m.j AND b.j = a.j GROUP BY m.i, m.j"""


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the left operand by the dense vector."""
    return times_vector(
        matrix(spark, data_dir, "left"), read_dense_vector(spark, data_dir)
    )


MATRIX_VECTOR_PRODUCT_SQL = f"""{cells_cte_sql("left")}
SELECT a.i, sum(v * coalesce(x, 0))::BIGINT AS y
FROM left_cells a LEFT JOIN dense_rows d ON a.j = d.i GROUP BY a.i"""


def sparse_dense_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the left operand by the dense matrix and return the result as cells."""
    left = matrix(spark, data_dir, "left")
    dense = read_dense_matrix(spark, data_dir)
    return dense_to_cells(times_dense(left, dense, DENSE_WIDTH))


_DENSE_CELLS = (
    f"(SELECT i, unnest(range({DENSE_WIDTH})) AS j, unnest(vals) AS v FROM {_DENSE})"
)
SPARSE_DENSE_PRODUCT_SQL = f"""{cells_cte_sql("left")}
SELECT * FROM {product_sql("left_cells", _DENSE_CELLS)}"""


def dense_product_at_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the dense matrix by its transpose, masked and weighted by the square matrix."""
    square = matrix(spark, data_dir, "square")
    dense = read_dense_matrix(spark, data_dir)
    return sampled_dense_product(square, dense, DENSE_WIDTH)


DENSE_PRODUCT_AT_CELLS_SQL = f"""{cells_cte_sql("square")}
SELECT i, j, dot, v * dot AS v FROM (
    SELECT s.*, list_sum([x[1] * x[2] FOR x IN list_zip(a.vals, b.vals)])::BIGINT AS dot
    FROM square_cells s JOIN {_DENSE} a ON a.i = s.i JOIN {_DENSE} b ON b.i = s.j)"""


def coarsen_triple_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the square matrix onto the columns of the right operand (Galerkin product)."""
    return galerkin_product(*matrices(spark, data_dir, "square", "right"))


COARSEN_TRIPLE_PRODUCT_SQL = f"""{cells_cte_sql("square", "right")}
SELECT * FROM {product_sql(transpose_sql("right_cells"), SQUARE_TIMES_RIGHT)}"""


def min_plus_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost two-hop paths through the square matrix and then the right operand."""
    return min_plus(*matrices(spark, data_dir, "square", "right"))


MIN_PLUS_PRODUCT_SQL = f"""{cells_cte_sql("square", "right")}
SELECT a.i, b.j, a.v + b.v AS cost, a.j AS via FROM square_cells a JOIN right_cells b ON a.j = b.i
QUALIFY row_number() OVER (PARTITION BY a.i, b.j ORDER BY cost, via) = 1"""


def combine_with_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add, subtract and multiply the square matrix and its transpose element-wise."""
    return with_transpose(matrix(spark, data_dir, "square"))


COMBINE_WITH_TRANSPOSE_SQL = f"""{cells_cte_sql("square")}
SELECT i, j, x + y AS sum_v, x - y AS diff_v, x * y AS product_v
FROM (SELECT i, j, coalesce(a.v, 0) AS x, coalesce(b.v, 0) AS y
      FROM square_cells a FULL JOIN {transpose_sql("square_cells")} b USING (i, j))"""


def product_top_k_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest cells in each row of ``left * right``."""
    return top_k_per_row(multiply(*matrices(spark, data_dir, "left", "right")), count=5)


PRODUCT_TOP_K_PER_ROW_SQL = f"""{cells_cte_sql("left", "right")}
SELECT i, (row_number() OVER (PARTITION BY i ORDER BY v DESC, j))::INT AS place, j, v
FROM {LEFT_TIMES_RIGHT} QUALIFY place <= 5"""


def column_cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each column of the left operand by cosine similarity."""
    return nearest_columns(matrix(spark, data_dir, "left"), count=5)


COLUMN_COSINE_NEIGHBORS_SQL = f"""{cells_cte_sql("left")},
dots AS {product_sql(transpose_sql("left_cells"), "left_cells")},
lengths AS (SELECT i, sqrt(v) AS length FROM dots WHERE i = j),
cosines AS (
    SELECT d.i AS j, d.j AS neighbor, d.v / (a.length * b.length) AS cosine
    FROM dots d JOIN lengths a ON a.i = d.i JOIN lengths b ON b.i = d.j
    WHERE d.i <> d.j AND d.v > 0)
SELECT j,
       (row_number() OVER (PARTITION BY j ORDER BY round(cosine, 9) DESC, neighbor))::INT AS place,
       neighbor, cosine
FROM cosines QUALIFY place <= 5"""


def equilibrate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the left operand so that the largest cell of every row and column is near 1."""
    return equilibrate(matrix(spark, data_dir, "left"))


def approximate_similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all column pairs of the left operand with cosine similarity of at least 0.5."""
    return similar_columns(matrix(spark, data_dir, "left"), threshold=0.5)
