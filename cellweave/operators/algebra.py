"""Matrix product variants: multiply-add, powers, and masked, panel-wise and min-plus products."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.indices import LONG_MAX, range_partition, require_positive
from cellweave.operators.cells import get_shapes, sum_cells, transpose
from cellweave.operators.multiply import multiply
from cellweave.operators.rowwise import terms_by_row
from cellweave.operators.terms import product_terms, sum_of_terms
from cellweave.plans.lineage import IterationCheckpointer, materialize
from cellweave.plans.ordering import top_per_group
from cellweave.plans.sizing import can_broadcast
from cellweave.plans.skew import lookup_join


def multiply_add(
    left: DataFrame, right: DataFrame, addend: DataFrame, alpha: int = 1, beta: int = 1
) -> DataFrame:
    """Compute ``alpha * left * right + beta * addend``, keeping cells present in either term."""
    product = multiply(left, right).select("i", "j", (F.col("v") * alpha).alias("v"))
    return sum_cells(product.union(addend.select("i", "j", F.col("v") * beta)))


def power(cells: DataFrame, exponent: int) -> DataFrame:
    """Raise a square matrix to the power ``exponent``.

    Powers quickly become dense, so each step multiplies by the sparse input. Repeated squaring
    would take fewer steps but produce far more terms. The intermediate result is the right operand,
    where long rows are packed efficiently.
    """
    require_positive(exponent=exponent)
    checkpointer = IterationCheckpointer()
    result = cells
    for step in range(1, exponent):
        if step > 1:
            result, _ = checkpointer.advance(result)
        result = multiply(cells, result)
    return result


def galerkin_product(matrix: DataFrame, basis: DataFrame) -> DataFrame:
    """Compute the multigrid coarse operator ``transpose(basis) * matrix * basis`` of a square matrix."""
    return multiply(transpose(basis), materialize(multiply(matrix, basis)))


def gram(cells: DataFrame) -> DataFrame:
    """Return the upper triangle of ``transpose(cells) * cells``, with ``shared_rows`` per column pair."""
    terms = product_terms(transpose(cells), cells).where("i <= j")
    return terms.groupBy("i", "j").agg(
        sum_of_terms(), F.count("*").alias("shared_rows")
    )


def min_plus(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the minimum-cost two-hop paths ``(i, j, cost, via)``; ties go to the lowest ``via``."""
    # Pack the cost and intermediate index into one decimal; min over a struct would sort all terms.
    packed = f"min(cast(a + b as decimal(19, 0)) * {LONG_MAX + 1} + k)"
    via = F.expr(f"bigint(pmod({packed}, {LONG_MAX + 1})) as via")
    return (
        product_terms(left, right)
        .groupBy("i", "j")
        .agg(F.expr("min(a + b) as cost"), via)
    )


def top_k_per_row(cells: DataFrame, count: int) -> DataFrame:
    """Return each row's ``count`` largest cells as ``(i, place, j, v)``; ties go to the lowest ``j``."""
    return top_per_group(cells, "i", [F.desc("v"), "j"], count).select(
        "i", "place", "j", "v"
    )


def with_transpose(cells: DataFrame) -> DataFrame:
    """Compute the element-wise sum, difference and product of a matrix and its transpose."""
    # (i, j) and (j, i) share a grouping key, so each cell is shuffled only once.
    group_keys = [F.least("i", "j").alias("low"), F.greatest("i", "j").alias("high")]
    pairs = cells.groupBy(*group_keys).agg(
        F.expr("sum(if(i <= j, v, 0)) as above"),
        F.expr("sum(if(i >= j, v, 0)) as below"),
    )
    unpivoted = pairs.selectExpr(
        "stack(2, true, low, high, above, below, low < high, high, low, below, above)"
        " as (wanted, i, j, own, mirror)"
    )
    return unpivoted.where("wanted").selectExpr(
        "i",
        "j",
        "own + mirror as sum_v",
        "own - mirror as diff_v",
        "own * mirror as product_v",
    )


def panel_products(left: DataFrame, right: DataFrame, panels: int = 4) -> DataFrame:
    """Multiply by contiguous inner-dimension panels, returning ``(panel, i, j, v, running_v)``.

    ``running_v`` is a cell's cumulative sum over panels, ending at its value in the full product.
    Each panel is summed in its own column, which takes one aggregation and no sort.
    """
    require_positive(panels=panels)
    left_shape, right_shape = get_shapes(left, right)
    inner_size = max(left_shape.cols, right_shape.rows)
    terms = terms_by_row(
        left.withColumn("panel", range_partition("j", inner_size, panels)), right
    )
    sums = terms.per_cell(
        *(
            F.expr(f"sum(a * b) filter (where panel = {n}) as v{n}")
            for n in range(panels)
        )
    ).together()
    running_sums = list(
        accumulate((f"coalesce(v{n}, 0)" for n in range(panels)), "{} + {}".format)
    )
    stack_args = ", ".join(f"{n}, v{n}, {running_sums[n]}" for n in range(panels))
    unpivoted = sums.selectExpr(
        "i", "j", f"stack({panels}, {stack_args}) as (panel, v, running_v)"
    )
    return unpivoted.where("v is not null").select("panel", "i", "j", "v", "running_v")


def row_dot_products(cells: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compute ``cells * transpose(cells)`` masked to the distinct positions in ``wanted``.

    Returns ``(i, j, v, terms)``. The full product is quadratic in the length of a hot column.
    Instead, each requested pair scans its shorter row and looks up those columns in the longer one,
    so hot columns and rows do not cause a join explosion. Pairs with no shared column get zeros.
    """
    wanted = wanted.select("i", "j")
    row_lengths = cells.groupBy("i").count()
    pairs = lookup_join(wanted, row_lengths.toDF("i", "i_length"), "i")
    pairs = lookup_join(pairs, row_lengths.toDF("j", "j_length"), "j")
    oriented_pairs = materialize(
        pairs.selectExpr("i", "j", "i_length < j_length as swapped").selectExpr(
            "if(swapped, j, i) as i", "if(swapped, i, j) as j", "swapped"
        )
    )
    # In each probe, ``i`` is the longer row, ``k`` the shorter row and ``j`` a column of row ``k``.
    probes = product_terms(oriented_pairs, cells)
    if not can_broadcast(cells):
        # A shuffled lookup join reads its input twice; avoid recomputing the many-to-many join.
        probes = materialize(probes)
    matches = lookup_join(
        probes, cells.withColumnRenamed("v", "a"), ["i", "j"]
    ).selectExpr(
        "if(swapped, k, i) as i", "if(swapped, i, k) as j", "a * b as v", "1L as terms"
    )
    padded = matches.unionByName(wanted.selectExpr("i", "j", "0L as v", "0L as terms"))
    return padded.groupBy("i", "j").agg(
        F.sum("v").alias("v"), F.sum("terms").alias("terms")
    )
