"""Cosine similarity between the columns of a matrix. Only columns that share a row are compared."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.operators.algebra import row_dot_products
from cellweave.operators.cells import (
    symmetrize,
    drop_zeros,
    sum_cells,
    transpose,
    cast_to_decimal,
)
from cellweave.operators.rowwise import terms_by_row
from cellweave.operators.terms import product_terms, sum_of_terms
from cellweave.plans.lineage import materialize, materialize_with_metrics
from cellweave.plans.ordering import top_per_group
from cellweave.plans.skew import lookup_join

# Cosines equal to nine decimal places are ties, so floating-point error cannot reorder neighbors.
TIE_SCALE = 1e9
# Rows with more cells than this are joined only for columns that those rows could make similar.
LONG_ROW_THRESHOLD = 128
# No partial dot product exceeds the largest squared norm, so 64 bits suffice up to this limit.
MAX_INT64_SQUARE = 2**62


def nearest_columns(cells: DataFrame, count: int = 5) -> DataFrame:
    """Return each column's exact nearest neighbors as ``(j, place, neighbor, cosine)``.

    Only positive cosines qualify. For a large sparse matrix, each column's pairs are summed and
    ranked in one task, so only the top pairs are shuffled; otherwise each pair is summed once and
    emitted for both columns. Norms are attached to the cells to avoid joining the much larger pairs
    table. Dot products are summed as exact integers, so cancellation cannot corrupt their sign.
    """
    nonzero = drop_zeros(cells).select("i", "j", "v")
    squared_norms = nonzero.groupBy("j").agg(F.expr("sum(double(v) * v) as square"))
    with_norms, metrics = materialize_with_metrics(
        lookup_join(nonzero, squared_norms, "j"), largest=F.max("square")
    )
    if (metrics["largest"] or 0) > MAX_INT64_SQUARE or dict(nonzero.dtypes)[
        "v"
    ] != "bigint":
        with_norms = cast_to_decimal(with_norms)
    terms = terms_by_row(
        transpose(with_norms).withColumnRenamed("square", "own_square"), with_norms
    )
    upper_triangle_only = terms.whole is None
    pairs = (
        terms.each(
            lambda part: part.where("i < j" if upper_triangle_only else "i != j")
        )
        .per_cell(
            F.expr(
                "double(sum(a * b)) / max(sqrt(own_square) * sqrt(square)) as cosine"
            )
        )
        .together()
        .where("cosine > 0")
        .withColumn("closeness", F.floor(F.col("cosine") * TIE_SCALE + 0.5))
    )
    candidates = symmetrize(pairs) if upper_triangle_only else pairs
    nearest = top_per_group(candidates, "i", [F.desc("closeness"), "j"], count)
    return nearest.selectExpr("i as j", "place", "j as neighbor", "cosine")


def similar_columns(cells: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return all pairs ``(i, j, cosine)`` with ``i < j`` and a cosine of at least ``threshold``.

    Long rows generate most of the terms, so a norm bound prunes pairs that cannot reach the
    threshold, and full dot products are computed only for the remaining candidates. There are no
    false negatives, and pairs below the threshold are dropped in the task that aggregates them.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    cutoff = threshold * (1 - 1 / TIE_SCALE)
    normalized = _normalize_columns(cells)
    candidates, metrics = materialize_with_metrics(
        _find_candidate_pairs(normalized, cutoff), open=F.max("unseen")
    )
    dot_products = candidates.select("i", "j", "v")
    if metrics["open"]:
        long_row_cells = transpose(normalized.where("long").select("i", "j", "v"))
        long_row_products = row_dot_products(
            long_row_cells, candidates.where("unseen > 0")
        ).drop("terms")
        dot_products = sum_cells(dot_products.unionByName(long_row_products))
    similar_pairs = dot_products.where(F.col("v") >= cutoff)
    return similar_pairs.selectExpr(
        "least(i, j) as i", "greatest(i, j) as j", "v as cosine"
    )


def _normalize_columns(cells: DataFrame) -> DataFrame:
    """Scale columns to unit L2 norm and add ``reach``, the norm restricted to long rows."""
    nonzero = materialize(drop_zeros(cells).selectExpr("i", "j", "double(v) as v"))
    long_rows = (
        nonzero.groupBy("i")
        .agg((F.count("*") > LONG_ROW_THRESHOLD).alias("long"))
        .where("long")
    )
    nonzero = lookup_join(nonzero, materialize(long_rows), "i", "left")
    column_norms = nonzero.groupBy("j").agg(
        F.expr("sqrt(sum(v * v)) as length"),
        F.expr("sqrt(sum(if(long, v * v, 0)) / sum(v * v)) as reach"),
    )
    with_norms = lookup_join(nonzero, materialize(column_norms), "j")
    return materialize(
        with_norms.selectExpr("i", "j", "v / length as v", "long", "reach")
    )


def _find_candidate_pairs(normalized: DataFrame, cutoff: float) -> DataFrame:
    """Find column pairs whose dot product, known to within ``v +/- unseen``, may reach ``cutoff``.

    Long rows contribute at most the product of the two columns' ``reach``. They are joined only for
    columns where that alone could meet the cutoff; other pairs use the bound instead. This avoids
    an all-pairs comparison even when a row has a cell in every column.
    """
    min_left_norm = math.sqrt(cutoff)
    min_right_norm = cutoff
    left = normalized.where(f"long is null or reach >= {min_left_norm}D").drop("long")
    right = normalized.where(f"long is null or reach >= {min_right_norm}D").drop("long")
    terms = product_terms(
        transpose(left).withColumnRenamed("reach", "first_reach"), right
    )
    residual_bound = f"if(first_reach >= {min_left_norm}D and reach >= {min_right_norm}D, 0, first_reach * reach)"
    return (
        terms.where("first_reach > reach or (first_reach = reach and i < j)")
        .groupBy("i", "j")
        .agg(sum_of_terms(), F.expr(f"max({residual_bound}) as unseen"))
        .where(F.expr("v + unseen") >= cutoff)
    )
