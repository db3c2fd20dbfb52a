"""Matrix equilibration: scale every row and column to a maximum absolute value near one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.operators.cells import symmetrize
from cellweave.plans.lineage import IterationCheckpointer, materialize
from cellweave.plans.pinned import pinned
from cellweave.plans.skew import lookup_join

# Relative increases this small are treated as floating-point rounding error.
ROUNDING = 1e-15


def equilibrate(
    cells: DataFrame, tolerance: float = 0.005, max_iterations: int = 39
) -> DataFrame:
    """Add ``row_scale``, ``col_scale`` and ``scaled_v = row_scale * v * col_scale``.

    Uses Ruiz's method: all rows and columns are simultaneously divided by the square root of their
    infinity norm, halving its distance from one on a log scale. Rows and columns are treated alike,
    so symmetry is preserved. All-zero rows and columns get a factor of 1. Raises ``RuntimeError``
    unless every other row and column norm converges to within ``tolerance`` of 1.
    """
    cells = materialize(cells.select("i", "j", "v"))
    scales = _compute_scale_factors(cells, tolerance, max_iterations)
    scaled = lookup_join(
        cells, scales.where("i >= 0").toDF("i", "row_scale"), "i", "left"
    )
    scaled = lookup_join(
        scaled, scales.where("i < 0").selectExpr("~i j", "x col_scale"), "j", "left"
    )
    return scaled.fillna(1.0, ["row_scale", "col_scale"]).selectExpr(
        "i", "j", "v", "row_scale", "col_scale", "row_scale * v * col_scale as scaled_v"
    )


def _compute_scale_factors(
    cells: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Compute row and column factors ``(i, x)``, encoding column ``j`` as negative index ``~j``.

    ``peak`` is a row's maximum magnitude with only column factors applied, and vice versa. After
    the first iteration no scaled cell exceeds 1, so factors and peaks never decrease, and later
    iterations need only the cells that could still increase a peak.
    """
    magnitudes = cells.where("v != 0").selectExpr("i", "~j as j", "abs(double(v)) as v")
    error = F.expr("coalesce(max(abs(x * peak - 1)), 0)")
    checkpointer = IterationCheckpointer()
    initial_state = (
        symmetrize(magnitudes)
        .groupBy("i")
        .agg(F.expr("1D as x"), F.max("v").alias("peak"))
    )
    state, metrics = checkpointer.advance(initial_state, error=error)
    if metrics["error"] > tolerance and max_iterations > 0:
        # The unscaled peaks are whole numbers, which take fewer shuffle bytes than the factors.
        joined = lookup_join(
            symmetrize(magnitudes), state.selectExpr("i as j", "peak"), "j"
        )
        candidates = joined.selectExpr("i", "v", "1 / sqrt(peak) as x")
        scales = _update_scale_factors(state).withColumn("peak", F.lit(0.0))
        state, metrics = checkpointer.advance(
            _update_peaks(scales, candidates), error=error
        )
    if metrics["error"] > tolerance and max_iterations > 1:
        with pinned(
            symmetrize(materialize(_filter_peak_candidates(magnitudes, state)))
        ) as (matrix,):
            for steps_left in reversed(range(max_iterations - 1)):
                scales = _update_scale_factors(state)
                next_state = _update_peaks(scales, matrix.meet(scales.select("i", "x")))
                state, metrics = checkpointer.advance_cheaply(
                    next_state, steps_left, error=error
                )
                if metrics["error"] <= tolerance:
                    return checkpointer.advance(state.select("i", "x"))[0]
    if metrics["error"] > tolerance:
        raise RuntimeError(
            f"the scaling has not settled after {max_iterations} iterations"
        )
    return state.select("i", "x")


def _update_scale_factors(state: DataFrame) -> DataFrame:
    return state.withColumn("x", F.expr("x / sqrt(x * peak)"))


def _update_peaks(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Update the peaks from candidates ``(i, v, x)``, where ``x`` is the other axis's factor."""
    candidate_peaks = candidates.groupBy("i").agg(F.expr("max(v * x) as offer"))
    joined = state.join(candidate_peaks.hint("merge"), "i", "left")
    return joined.selectExpr("i", "x", "greatest(peak, offer) as peak")


def _filter_peak_candidates(magnitudes: DataFrame, state: DataFrame) -> DataFrame:
    """Keep the cells that could increase a peak, given that no factor ever exceeds ``1 / peak``."""
    joined = lookup_join(
        magnitudes, state.where("i < 0").selectExpr("i as j", "peak as col_peak"), "j"
    )
    joined = lookup_join(
        joined, state.where("i >= 0").selectExpr("i", "peak as row_peak"), "i"
    )
    return joined.where(
        F.col("v") > F.expr("row_peak * col_peak") * (1 + ROUNDING)
    ).select(*"ijv")
