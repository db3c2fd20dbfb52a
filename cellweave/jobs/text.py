"""Jobs that read or write matrices as text folders."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.operators.cells import sum_cells
from cellweave.operators.multiply import validate_strategy, multiply
from cellweave.plans.lineage import Scratch
from cellweave.plans.stacking import union_with_label
from cellweave.session import enforce_overflow_checks
from cellweave.sources.files import require_paths_absent, staged
from cellweave.sources.text import (
    accepted_lines,
    parse_lines,
    read_lines,
    rejected_lines,
    write_text,
)

logger = logging.getLogger(__name__)

DEFAULT_SIZE = 6000


def multiply_folders(
    spark: SparkSession,
    left_folder: str,
    right_folder: str,
    output: str,
    strategy: str = "grid",
    blocks: int = 16,
    strict: bool = False,
    quarantine: str | None = None,
    shape: tuple[int, int, int] | None = None,
) -> int:
    """Multiply two text matrices into the new text folder ``output``. Return the rejected row count.

    ``shape`` optionally declares the row, inner and column dimensions. Out-of-bounds cells and
    malformed lines go to the Parquet folder ``quarantine`` (default: ``<output>-rejected``) with
    their operand and reason. If ``strict``, a ``ValueError`` identifying one is raised instead. Both
    folders are published only after all work succeeds, so a failed run does not block a retry. The
    text is parsed once, however often the strategy reads its operands.
    """
    validate_strategy(strategy, blocks)
    enforce_overflow_checks(spark)
    quarantine = quarantine or f"{output.rstrip('/')}-rejected"
    require_paths_absent(spark, output, quarantine)
    folders = {"left": left_folder, "right": right_folder}
    lines = union_with_label(
        {side: read_lines(spark, folder) for side, folder in folders.items()}, "operand"
    )

    with Scratch(spark) as scratch:
        parsed, rejected_count = _parse_and_store(lines, scratch)
        if rejected_count and strict:
            invalid_row = rejected_lines(parsed).first()
            raise ValueError(
                f"cannot read {invalid_row.line!r} of the {invalid_row.operand} operand: {invalid_row.reason}"
            )
        entries, rejected = accepted_lines(parsed), rejected_lines(parsed)
        if shape is not None:
            entries, out_of_bounds = _split_out_of_bounds(entries, shape, strict)
            rejected = rejected.unionByName(out_of_bounds, allowMissingColumns=True)
            rejected_count += out_of_bounds.count()
        left, right = (
            sum_cells(entries.where(F.col("operand") == side)) for side in folders
        )
        with staged(spark, output) as staged_output:
            write_text(multiply(left, right, strategy, blocks), staged_output)
            if rejected_count:
                with staged(spark, quarantine) as staged_quarantine:
                    rejected.write.parquet(staged_quarantine)
                logger.warning(
                    "%d lines or cells were rejected; see %s",
                    rejected_count,
                    quarantine,
                )
    return rejected_count


def multiply_square_folders(
    spark: SparkSession,
    left_folder: str,
    right_folder: str,
    output: str,
    size: int = DEFAULT_SIZE,
    strict: bool = False,
) -> int:
    """Run ``multiply_folders`` on two matrices declared to be ``size`` by ``size``."""
    shape = (size, size, size)
    return multiply_folders(
        spark, left_folder, right_folder, output, strict=strict, shape=shape
    )


def _split_out_of_bounds(
    entries: DataFrame, shape: tuple[int, int, int], strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the entries within ``shape``, and the out-of-bounds cells with a ``reason``."""
    rows, inner, cols = shape
    is_in_bounds = F.expr(
        f"if(operand = 'left', i < {rows} and j < {inner}, i < {inner} and j < {cols})"
    )
    out_of_bounds = (
        entries.where(~is_in_bounds)
        .groupBy("operand", "i", "j")
        .agg(F.sum("v").alias("v"))
    )
    reason = f"lies outside the declared shape {tuple(shape)}"
    if strict and (invalid_row := out_of_bounds.first()):
        raise ValueError(
            f"cell ({invalid_row.i},{invalid_row.j}) of the {invalid_row.operand} operand {reason}"
        )
    return entries.where(is_in_bounds), out_of_bounds.withColumn(
        "reason", F.lit(reason)
    )


def _parse_and_store(lines: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Parse and store lines; return them with the rejected count. Only rejects keep raw text."""
    parsed = parse_lines(lines).withColumn(
        "line", F.expr("if(reason is null, null, line)")
    )
    parsed, metrics = scratch.store_measured(parsed, rejected=F.count("reason"))
    return parsed, metrics["rejected"]


def import_lines(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Load lines ``(folder, line, ...)`` into typed tables. Return the two tables as stored.

    ``<output>/entries`` holds the accepted entries, partitioned by ``folder``. Rejected lines go
    to ``<output>/rejected`` with their reason.
    """
    spark = lines.sparkSession
    require_paths_absent(spark, f"{output}/entries", f"{output}/rejected")
    with Scratch(spark) as scratch:
        parsed, _ = _parse_and_store(lines, scratch)
        entries = accepted_lines(parsed)
        rejected = rejected_lines(parsed)
        entries.write.partitionBy("folder").parquet(f"{output}/entries")
        rejected.write.parquet(f"{output}/rejected")
    return (
        # Spark reads an empty partition value back as null, so restore the empty string.
        spark.read.schema(entries.schema)
        .parquet(f"{output}/entries")
        .fillna("", ["folder"]),
        spark.read.schema(rejected.schema).parquet(f"{output}/rejected"),
    )


def export_pair(left: DataFrame, right: DataFrame, output: str) -> None:
    """Write two operands as new tagged text folders ``<output>/left`` and ``<output>/right``."""
    require_paths_absent(left.sparkSession, f"{output}/left", f"{output}/right")
    write_text(left, f"{output}/left", tag="L")
    write_text(right, f"{output}/right", tag="R")
