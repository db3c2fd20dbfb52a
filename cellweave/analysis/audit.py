"""Verify a matrix product using matrix-vector products instead of recomputing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.draws import random_int
from cellweave.functions.vectors import elementwise
from cellweave.operators.cells import transpose
from cellweave.plans.skew import lookup_join
from cellweave.plans.stacking import union_with_label

# The three largest primes below 2**20. Trillions of residues can be summed without 64-bit overflow.
PRIMES = (1048559, 1048571, 1048573)


def compute_expected_checksums(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``(axis, idx, terms, total)`` for each product row and column that has a term."""
    row_checksums = _row_checksums(left, right)
    column_checksums = _row_checksums(transpose(right), transpose(left))
    return union_with_label({"row": row_checksums, "column": column_checksums}, "axis")


def _row_checksums(left: DataFrame, right: DataFrame) -> DataFrame:
    row_sums = (
        transpose(right)
        .groupBy("j")
        .agg(F.count("*").alias("length"), F.sum("v").alias("x"))
    )
    return (
        lookup_join(left, row_sums, "j")
        .groupBy(F.col("i").alias("idx"))
        .agg(F.sum("length").alias("terms"), F.expr("sum(v * x) as total"))
    )


def find_changed_rows(
    left: DataFrame, right: DataFrame, replica: DataFrame, seed: int = 42
) -> DataFrame:
    """Return the row indices ``i`` where ``left * right`` and ``left * replica`` differ.

    Uses Freivalds' algorithm: ``left * (right - replica)`` is multiplied by a random vector modulo
    each of three primes. There are no false positives. The false negative probability per row is
    about 1e-18, or up to 1e-6 if its differences are multiples of one or two of the primes. A row
    is undetectable only if all its differences are multiples of all three, and so exceed 1e18.
    """
    diff_residues = _sum_row_residues(
        _with_random_vector(right, 1, seed).union(
            _with_random_vector(replica, -1, seed)
        )
    )
    return _sum_row_residues(_join_residues(left, diff_residues)).select("i")


def find_mismatched_rows(
    left: DataFrame, right: DataFrame, stored: DataFrame, seed: int = 42
) -> DataFrame:
    """Return the row indices ``i`` where ``stored`` differs from ``left * right``.

    Missing cells count as 0. Tests ``left * (right * x) - stored * x`` as in ``find_changed_rows``,
    with the same one-sided error. Residues are additive, so the three inputs may hold either cells
    or valid unaggregated entries.
    """
    expected = _join_residues(
        left, _sum_row_residues(_with_random_vector(right, 1, seed))
    )
    return _sum_row_residues(
        expected.union(_with_random_vector(stored, -1, seed))
    ).select("i")


def _with_random_vector(cells: DataFrame, sign: int, seed: int) -> DataFrame:
    """Attach ``vals``, the random vector's element for each cell's column, one value per prime."""
    probe = [
        sign * random_int(modulus, seed, f"probe/{modulus}", "j") for modulus in PRIMES
    ]
    return cells.select("i", "v", F.array(*probe).alias("vals"))


def _join_residues(cells: DataFrame, residues: DataFrame) -> DataFrame:
    return lookup_join(cells, residues.withColumnRenamed("i", "j"), "j").select(
        "i", "v", "vals"
    )


def _sum_row_residues(terms: DataFrame) -> DataFrame:
    """Sum ``v * vals`` per row modulo each prime, dropping rows whose sums are all zero."""
    prime_expr = f"array{PRIMES}[{{n}}]"
    sums = elementwise(
        f"sum(v % {prime_expr} * vals[{{n}}] % {prime_expr}) % {prime_expr}",
        len(PRIMES),
    )
    is_non_zero = " or ".join(f"vals[{n}] != 0" for n in range(len(PRIMES)))
    return terms.groupBy("i").agg(sums.alias("vals")).where(is_non_zero)
