"""Batched multiplication of independent matrix pairs, keyed by ``pair_id``.

``shapes`` declares ``left_rows``, ``inner_size`` and ``right_cols`` once per pair. ``entries``
holds ``(pair_id, tag, i, j, v)`` with tag ``L`` or ``R``. ``pair_id`` is a join key and does not
confine a pair to one task, so a huge pair among small ones is distributed like any other product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.operators.cells import is_valid_entry, operand
from cellweave.operators.terms import product_terms, sum_of_terms
from cellweave.plans.lineage import materialize
from cellweave.plans.skew import lookup_join

VALID_SHAPE_EXPR = (
    "coalesce(left_rows > 0 and inner_size > 0 and right_cols > 0, false)"
)

# A pair is multiplied in plain 64-bit arithmetic if no partial sum can reach this magnitude.
INT64_SAFE_LIMIT = float(2**62)
# Larger values are split into two digits in this base. A product of two such digits leaves 12 of a
# decimal's 38 digits of precision as headroom for summing terms.
DIGIT_BASE = 10**13


def _is_well_formed() -> Column:
    return F.coalesce(F.col("tag").isin("L", "R"), F.lit(False)) & is_valid_entry()


def validate_pairs(shapes: DataFrame, entries: DataFrame) -> DataFrame:
    """Report each pair's entry and error counts, and whether it ``passed`` validation.

    ``malformed`` counts entries with a null field, a negative index or an unknown tag. Of the rest,
    ``out_of_shape`` counts out-of-bounds entries and ``repeated`` counts duplicates (allowed).
    """
    # Null out the keys of malformed entries so they form one group per pair.
    position_cols = [
        F.when(_is_well_formed(), F.col(name)).alias(name) for name in ("tag", "i", "j")
    ]
    position_counts = entries.groupBy("pair_id", *position_cols).agg(
        F.count("*").alias("copies")
    )
    out_of_bounds = "if(tag = 'L', i >= left_rows or j >= inner_size, i >= inner_size or j >= right_cols)"
    counts = (
        lookup_join(position_counts, shapes.where(VALID_SHAPE_EXPR), "pair_id", "left")
        .groupBy("pair_id")
        .agg(
            F.expr("sum(copies) as entries"),
            F.expr("sum(copies) filter (where tag is null) as malformed"),
            F.expr(f"sum(copies) filter (where {out_of_bounds}) as out_of_shape"),
            F.expr("sum(copies - 1) filter (where tag is not null) as repeated"),
        )
    )
    report = counts.join(shapes, "pair_id", "full_outer").selectExpr(
        "pair_id",
        f"{VALID_SHAPE_EXPR} as shape_ok",
        *(f"coalesce({name}, 0) as {name}" for name in counts.columns[1:]),
    )
    return report.withColumn(
        "passed", F.expr("shape_ok and malformed = 0 and out_of_shape = 0")
    )


def screen_pairs(shapes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each pair's rejection ``reason`` (null if valid) and 64-bit overflow risk (``wide``).

    Both depend only on per-pair statistics, so entries are aggregated before any shuffle or join.
    """
    pair_stats = entries.groupBy("pair_id").agg(
        F.bool_and(_is_well_formed()).alias("well_formed"),
        F.expr("max(i) filter (where tag = 'L') as last_row"),
        F.expr("max(if(tag = 'L', j, i)) as last_inner"),
        F.expr("max(j) filter (where tag = 'R') as last_col"),
        F.expr("1 + sum(if(tag = 'L', abs(double(v)), 0)) as left_mass"),
        F.expr("1 + sum(if(tag = 'R', abs(double(v)), 0)) as right_mass"),
    )
    out_of_bounds = (
        "last_row >= left_rows or last_inner >= inner_size or last_col >= right_cols"
    )
    reason = (
        F.when(~F.expr(VALID_SHAPE_EXPR), "no valid shape")
        .when(~F.col("well_formed"), "malformed entry")
        .when(F.expr(out_of_bounds), "entry outside the shape")
    )
    may_overflow = F.col("left_mass") * F.col("right_mass") >= INT64_SAFE_LIMIT
    return pair_stats.join(shapes, "pair_id", "full_outer").select(
        "pair_id", reason.alias("reason"), may_overflow.alias("wide")
    )


def multiply_pairs(screening_results: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the products ``(pair_id, i, j, v)`` of the pairs accepted by ``screen_pairs``.

    Sums are exact regardless of intermediate magnitude. ``v`` is null where the final value
    overflows 64 bits, so one overflowing cell does not fail the other pairs.
    """
    accepted = screening_results.where(F.col("reason").isNull()).select(
        "pair_id", "wide"
    )
    sums = entries.groupBy("pair_id", "tag", "i", "j").agg(
        F.sum(F.col("v").cast("decimal(28, 0)")).alias("v")
    )
    cells = materialize(lookup_join(sums, accepted, "pair_id"))
    int64_df = _pair_terms(
        cells.where("not wide").withColumn("v", F.col("v").cast("bigint"))
    )
    int64_df = int64_df.groupBy("pair_id", "i", "j").agg(sum_of_terms())
    return int64_df.unionByName(_multiply_high_precision(cells.where("wide")))


def _pair_terms(cells: DataFrame) -> DataFrame:
    left, right = (
        operand(cells.select("pair_id", "tag", "i", "j", "v"), tag) for tag in "LR"
    )
    return product_terms(left, right, by=["pair_id"])


def _multiply_high_precision(cells: DataFrame) -> DataFrame:
    """Use long multiplication: sum per digit, propagate carries, and return null on overflow."""

    def low_digit(expr: str) -> str:
        return f"cast({expr} % {DIGIT_BASE} as decimal(14, 0))"

    def high_digit(expr: str) -> str:
        return f"cast(({expr} - {low_digit(expr)}) / {DIGIT_BASE} as decimal(25, 0))"

    digits = cells.withColumn(
        "v", F.expr(f"struct({high_digit('v')} as high, {low_digit('v')} as low)")
    )
    digit_sums = (
        _pair_terms(digits)
        .groupBy("pair_id", "i", "j")
        .agg(
            F.expr("try_sum(a.low * b.low) as units"),
            F.expr("try_sum(a.high * b.low + a.low * b.high) as middle"),
            F.expr("try_sum(a.high * b.high) as top"),
        )
        .withColumn("middle", F.expr(f"middle + {high_digit('units')}"))
        .withColumn("top", F.expr(f"top + {high_digit('middle')}"))
    )
    total = f"(top * {DIGIT_BASE} + {low_digit('middle')}) * {DIGIT_BASE} + {low_digit('units')}"
    return digit_sums.selectExpr(
        "pair_id",
        "i",
        "j",
        f"if(abs(top) <= 1, try_cast({total} as bigint), null) as v",
    )
