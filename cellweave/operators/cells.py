"""The matrix model.

An *entry* is a stored row ``(i, j, v)``: row index, column index and value, with indices from 0.
A *cell* is the sum of the entries at one position. It exists even when that sum is zero, and a
position without a cell means zero. ``to_cells`` is the way in: all other operators take cells and
return cells, so they compose.
"""

from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cellweave.plans.stacking import union_with_label
from cellweave.session import enforce_overflow_checks

_SOURCE_ENTRIES: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()


class Shape(NamedTuple):
    """The number of rows and columns of a matrix."""

    rows: int
    cols: int


def is_valid_entry() -> Column:
    """True for an entry without null fields or negative indices, false otherwise."""
    return F.expr(
        "i is not null and j is not null and v is not null and i >= 0 and j >= 0"
    )


def to_cells(
    entries: DataFrame, strict: bool = False, shape: tuple[int, int] | None = None
) -> DataFrame:
    """Add up the entries at each position.

    Entries with a null field or a negative index are ignored, or fail the job if ``strict``. With a
    declared ``shape``, an entry beyond it always fails the job. Repeats are added before the
    shuffle, so a position that is stored millions of times costs one row per task.
    """
    valid = valid_entries(entries, strict, shape)
    cells = sum_cells(valid)
    _SOURCE_ENTRIES[cells] = valid
    return cells


def get_source_entries(cells: DataFrame) -> DataFrame | None:
    """The valid entries of an uncached table that comes straight from ``to_cells``, or else None.

    An operator that shuffles the matrix anyway can add them up on arrival, which saves a shuffle.
    """
    return None if cells.is_cached else _SOURCE_ENTRIES.get(cells)


def select_cell_columns(cells: DataFrame) -> DataFrame:
    """Only ``(i, j, v)``. A table of just these is returned as it is, for ``entries_behind``."""
    return cells if cells.columns == ["i", "j", "v"] else cells.select("i", "j", "v")


def valid_entries(
    entries: DataFrame, strict: bool = False, shape: tuple[int, int] | None = None
) -> DataFrame:
    """The entries that ``to_cells`` adds up, as 64-bit integers."""
    enforce_overflow_checks(entries.sparkSession)
    for name in "ijv":
        if not isinstance(entries.schema[name].dataType, IntegralType):
            raise TypeError(
                f"column {name} must hold integers, not {dict(entries.dtypes)[name]}"
            )

    keep = is_valid_entry()
    if shape is not None:
        outside = (F.col("i") >= shape[0]) | (F.col("j") >= shape[1])
        keep = F.when(
            keep & outside, _raise_entry_error(f"lies outside shape {tuple(shape)}")
        ).otherwise(keep)
    if strict:
        keep = F.when(keep, True).otherwise(
            _raise_entry_error("has a null field or a negative index")
        )
    typed = entries.selectExpr("bigint(i) as i", "bigint(j) as j", "bigint(v) as v")
    return typed.where(keep)


def _raise_entry_error(problem: str) -> Column:
    return F.raise_error(F.format_string(f"entry (%s,%s,%s) {problem}", "i", "j", "v"))


def sum_cells(entries: DataFrame) -> DataFrame:
    """Cells from entries that are known to be valid."""
    return entries.groupBy("i", "j").agg(F.sum("v").alias("v"))


def shape_of(cells: DataFrame) -> Shape:
    """The smallest shape that holds every cell; ``(0, 0)`` if there is none. Runs a job."""
    return get_shapes(cells)[0]


def get_shapes(*matrices: DataFrame) -> list[Shape]:
    """The shapes of several matrices, from one job that only scans their indices."""
    corners = [cells.selectExpr("max(i) as i", "max(j) as j") for cells in matrices]
    found = sorted(union_with_label(dict(enumerate(corners)), "n").collect())
    return [Shape(0, 0) if i is None else Shape(i + 1, j + 1) for _, i, j in found]


def transpose(cells: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return cells.withColumns({"i": F.col("j"), "j": F.col("i")})


def symmetrize(rows: DataFrame) -> DataFrame:
    """Each row and its mirror image, with ``i`` and ``j`` swapped, from one pass."""
    others = [name for name in rows.columns if name not in ("i", "j")]
    return rows.selectExpr("stack(2, i, j, j, i) as (i, j)", *others)


def operand(tagged: DataFrame, tag: str) -> DataFrame:
    """The rows of one matrix out of a table that holds several, without their ``tag``."""
    return tagged.where(F.col("tag") == tag).drop("tag")


def cast_to_decimal(cells: DataFrame) -> DataFrame:
    """Values as decimals, so that their products and sums are exact far beyond 64 bits."""
    return cells.withColumn("v", F.col("v").cast("decimal(19, 0)"))


def cast_to_long(cells: DataFrame) -> DataFrame:
    """Wide values as 64-bit integers again; one that does not fit fails the job."""
    return cells.withColumn("v", F.col("v").cast("bigint"))


def drop_zeros(cells: DataFrame) -> DataFrame:
    """Remove the cells that are stored as zero or whose entries cancel."""
    return cells.where(F.col("v") != 0)


def positive_cells(cells: DataFrame) -> DataFrame:
    """Keep the cells above zero."""
    return cells.where(F.col("v") > 0)
