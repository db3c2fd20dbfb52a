"""Profiles, workloads, audits and estimates of the stored matrices and their products."""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.analysis.audit import (
    compute_expected_checksums,
    find_changed_rows,
    find_mismatched_rows,
)
from cellweave.analysis.estimates import (
    estimate_chain_norm,
    product_size,
    estimate_value_quantiles,
)
from cellweave.analysis.profile import profile_entries
from cellweave.analysis.sampling import project_rows, estimate_gram_matrix, sparsify
from cellweave.analysis.timing import benchmark_strategies
from cellweave.analysis.workload import (
    compute_subchain_size_bounds,
    compute_balanced_row_ranges,
    compute_replication_cost,
    compute_tile_load,
    compute_inner_index_load,
)
from cellweave.operators.cells import valid_entries
from cellweave.operators.multiply import multiply
from cellweave.plans.stacking import union_with_label
from cellweave.queries.inputs import (
    CHAIN,
    read_entries,
    matrices,
    matrix,
    product_sql,
    cells_cte_sql,
)
from cellweave.sources.tables import read_table

AUDITED = ("audit_left", "audit_right", "audit_product")
PROFILED_TABLES = ("left_entries", "right_entries", "square_entries")

_WITH_TERMS = f"""{cells_cte_sql("left", "right")},
terms AS (SELECT a.i, b.j, a.v * b.v AS v FROM left_cells a JOIN right_cells b ON a.j = b.i)"""


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, density, data quality and skew of the three large matrices."""
    profiles = {
        name: profile_entries(read_table(spark, data_dir, name))
        for name in PROFILED_TABLES
    }
    return union_with_label(profiles, "matrix")


MATRIX_PROFILE_SQL = " UNION ALL ".join(f"""(
WITH cells AS (
    SELECT i, j, sum(v) AS v, count(*) AS copies,
           count(*) OVER (PARTITION BY i) AS in_row, count(*) OVER (PARTITION BY j) AS in_col
    FROM {table} WHERE i >= 0 AND j >= 0 AND v IS NOT NULL GROUP BY i, j)
SELECT '{table}' AS matrix, (SELECT count(*) FROM {table}) AS entries,
       (SELECT count(*) FROM {table}) - coalesce(sum(copies), 0)::BIGINT AS invalid,
       count(*) AS cells, count(*) FILTER (copies > 1) AS repeated_cells,
       count(*) FILTER (v = 0) AS zero_cells,
       coalesce(max(i) + 1, 0) AS n_rows, coalesce(max(j) + 1, 0) AS n_cols,
       count(*) / ((max(i) + 1)::DOUBLE * (max(j) + 1)) AS density,
       coalesce(max(in_row), 0) AS longest_row, coalesce(max(in_col), 0) AS longest_col
FROM cells)""" for table in PROFILED_TABLES)


def product_work_by_inner_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load per inner index of ``left * right``, accumulated in descending order."""
    return compute_inner_index_load(*matrices(spark, data_dir, "left", "right"))


PRODUCT_WORK_BY_INNER_INDEX_SQL = f"""{cells_cte_sql("left", "right")},
work AS (
    SELECT k, coalesce(a.n, 0) AS left_cells, coalesce(b.n, 0) AS right_cells,
           coalesce(a.n * b.n, 0) AS terms
    FROM (SELECT j AS k, count(*) AS n FROM left_cells GROUP BY j) a
    FULL JOIN (SELECT i AS k, count(*) AS n FROM right_cells GROUP BY i) b USING (k))
SELECT *, (sum(terms) OVER (ORDER BY terms DESC, k))::BIGINT AS running_terms FROM work"""


def grid_tile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input cells and product terms of ``left * right`` per tile of a 4 by 4 grid."""
    return compute_tile_load(*matrices(spark, data_dir, "left", "right"))


GRID_TILE_LOAD_SQL = f"""{cells_cte_sql("left", "right")},
a AS (SELECT j AS k, 4 * i // (1 + max(i) OVER ()) AS r FROM left_cells),
b AS (SELECT i AS k, 4 * j // (1 + max(j) OVER ()) AS c FROM right_cells),
tiles AS (SELECT (n // 4)::INT AS tile_row, (n % 4)::INT AS tile_col FROM range(16) t(n))
SELECT *, (SELECT count(*) FROM a WHERE r = tile_row) AS left_cells,
       (SELECT count(*) FROM b WHERE c = tile_col) AS right_cells,
       (SELECT count(*) FROM a JOIN b USING (k) WHERE r = tile_row AND c = tile_col) AS terms
FROM tiles"""


def layout_replication_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replicated operand cells for each block layout, at 4 to 256 blocks."""
    return compute_replication_cost(*matrices(spark, data_dir, "left", "right"))


LAYOUT_REPLICATION_COST_SQL = f"""{cells_cte_sql("left", "right")},
sizes AS (
    SELECT unnest([4, 16, 64, 256]) AS blocks,
           (SELECT count(*) FROM left_cells) AS a, (SELECT count(*) FROM right_cells) AS b)
SELECT 'row_block' AS layout, blocks, a AS left_copies, blocks * b AS right_copies FROM sizes
UNION ALL SELECT 'grid', blocks, sqrt(blocks)::INT * a, sqrt(blocks)::INT * b FROM sizes
UNION ALL SELECT 'row_block_pruned', blocks, a, (
    SELECT count(DISTINCT (x.i % blocks, y.i, y.j))
    FROM left_cells x JOIN right_cells y ON x.j = y.i)
FROM sizes"""


def balanced_row_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16 contiguous row ranges of the left operand with similar multiplication load."""
    return compute_balanced_row_ranges(*matrices(spark, data_dir, "left", "right"))


BALANCED_ROW_RANGES_SQL = f"""{_WITH_TERMS},
work AS (SELECT i, count(*) AS n FROM terms GROUP BY i),
placed AS (SELECT *, 16 * (sum(n) OVER (ORDER BY i) - n) // sum(n) OVER () AS block FROM work)
SELECT block::INT AS block, min(i) AS first_row, max(i) AS last_row, count(*) AS row_count,
       sum(n)::BIGINT AS terms
FROM placed GROUP BY block"""


def chain_span_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an upper size bound for each subchain of ``left * square * features * weights``."""
    return compute_subchain_size_bounds(matrices(spark, data_dir, *CHAIN))


_PATTERNS = [f"(SELECT i, j, 1 AS v FROM {name}_cells)" for name in CHAIN]
CHAIN_SPAN_SIZES_SQL = cells_cte_sql(*CHAIN) + " UNION ALL".join(
    f"""
SELECT {first} AS first, {last} AS last, coalesce(sum(n), 0)::BIGINT AS walks,
       coalesce(sum(least(n, (SELECT 1 + max(j) FROM {CHAIN[last]}_cells))), 0)::BIGINT AS max_cells
FROM (SELECT sum(v) AS n FROM {reduce(product_sql, _PATTERNS[first : last + 1])} GROUP BY i)"""
    for first, last in combinations(range(len(CHAIN)), 2)
)


def product_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected row and column sums of ``left * right``."""
    return compute_expected_checksums(*matrices(spark, data_dir, "left", "right"))


PRODUCT_CHECKSUMS_SQL = f"""{_WITH_TERMS}
SELECT 'row' AS axis, i AS idx, count(*) AS terms, sum(v)::BIGINT AS total FROM terms GROUP BY i
UNION ALL SELECT 'column', j, count(*), sum(v)::BIGINT FROM terms GROUP BY j"""


def audit_stored_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incorrect rows in a stored product without recomputing it."""
    return find_mismatched_rows(
        *(valid_entries(read_entries(spark, data_dir, name)) for name in AUDITED)
    )


AUDIT_STORED_PRODUCT_SQL = f"""{cells_cte_sql(*AUDITED)}
SELECT DISTINCT i FROM {product_sql("audit_left_cells", "audit_right_cells")} expected
FULL JOIN audit_product_cells found USING (i, j)
WHERE coalesce(expected.v, 0) <> coalesce(found.v, 0)"""


def compare_strategy_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark run time and data movement for ``left * right`` by strategy and block count."""
    return benchmark_strategies(*matrices(spark, data_dir, "left", "right"))


def estimate_product_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms and estimate output cells for each of the 16 row blocks of ``left * right``."""
    return product_size(*matrices(spark, data_dir, "left", "right"))


def verify_products_randomized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product rows that change when the replica replaces the right operand."""
    return find_changed_rows(*matrices(spark, data_dir, "left", "right", "replica"))


def estimate_product_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Frobenius norm of ``left * square * right`` without computing the product."""
    norm = estimate_chain_norm(matrices(spark, data_dir, "left", "square", "right"))
    return spark.range(1, numPartitions=1).select(F.lit(norm).alias("norm"))


def product_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of the values in ``left * right`` to pick a pruning threshold."""
    return estimate_value_quantiles(
        multiply(*matrices(spark, data_dir, "left", "right"))
    )


def approximate_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Gram matrix of the features from a weighted sample of their rows."""
    return estimate_gram_matrix(matrix(spark, data_dir, "features"))


def random_projection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the rows of the left operand to 32 dimensions by random projection."""
    return project_rows(matrix(spark, data_dir, "left"))


def sparsify_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsify the left operand by unbiased sampling, leaving no cell with magnitude below 200."""
    return sparsify(matrix(spark, data_dir, "left"))
