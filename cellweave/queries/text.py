"""Queries that import, export and generate matrices in text format."""

from pyspark.sql import DataFrame, SparkSession

from cellweave.jobs.generate import write_square_pair, write_tagged_pair
from cellweave.jobs.text import export_pair, import_lines
from cellweave.plans.stacking import union_with_label
from cellweave.queries.inputs import matrices, resolve_output_folder, cells_cte_sql
from cellweave.sources.tables import ENTRY_SCHEMA, read_table
from cellweave.sources.text import read_lines, read_text, write_text_file

CELLS_PER_ROW = 10


def import_matrix_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the operand lines into typed tables and report each line as accepted or rejected."""
    lines = read_table(spark, data_dir, "operand_lines")
    entries, rejected = import_lines(lines, resolve_output_folder(spark, output))
    return entries.selectExpr(
        "line_id", "folder", "true as accepted", "i", "j", "v"
    ).unionByName(
        rejected.selectExpr("line_id", "folder", "false as accepted"),
        allowMissingColumns=True,
    )


IMPORT_MATRIX_TEXT_SQL = """
WITH cut AS (SELECT *, string_split(line[2:-2], ',') AS fields FROM operand_lines),
numbers AS (
    SELECT *, [try_cast(regexp_extract(field, '^ *[+-]?[0-9]+ *$') AS BIGINT)
               FOR field IN CASE WHEN len(fields) > 3 THEN fields[2:4] ELSE fields END] AS n
    FROM cut)
SELECT line_id, folder,
       coalesce(n[1] >= 0 AND n[2] >= 0 AND n[3] IS NOT NULL
                AND NOT regexp_matches(line, '[0-9]$'), false) AS accepted,
       CASE WHEN accepted THEN n[1] END AS i, CASE WHEN accepted THEN n[2] END AS j,
       CASE WHEN accepted THEN n[3] END AS v
FROM numbers"""


def export_matrix_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both operands as tagged text and the square matrix as one file; return the lines."""
    output = resolve_output_folder(spark, output)
    left, right, square = matrices(spark, data_dir, "left", "right", "square")
    export_pair(left, right, output)
    write_text_file(square, f"{output}/square")
    folders = ("left", "right", "square")
    return union_with_label(
        {name: read_lines(spark, f"{output}/{name}") for name in folders}, "folder"
    )


EXPORT_MATRIX_TEXT_SQL = f"""{cells_cte_sql("left", "right", "square")}
SELECT 'left' AS folder, printf('(L,%d,%d,%d)', i, j, v) AS line FROM left_cells
UNION ALL SELECT 'right', printf('(R,%d,%d,%d)', i, j, v) FROM right_cells
UNION ALL SELECT 'square', printf('(%d,%d,%d)', i, j, v) FROM square_cells"""


def generate_square_pair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate two random square matrices, write them as text and read them back.

    Both are ``n`` by ``n``, where ``n`` is the row count of ``dense_rows``.
    """
    size = read_table(spark, data_dir, "dense_rows").count()
    if not size:
        return spark.createDataFrame([], f"matrix string, {ENTRY_SCHEMA}")
    output = resolve_output_folder(spark, output)
    write_square_pair(spark, size, min(1, CELLS_PER_ROW / size), output)
    return union_with_label(
        {name: read_text(spark, f"{output}/{name}") for name in "ab"}, "matrix"
    )


def generate_tagged_pair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate two random operands, write them as tagged text and read them back.

    Their shapes are ``2n`` by ``n`` and ``n`` by ``ceil(n / 2)``, where ``n`` is the row count of
    ``dense_rows``.
    """
    size = read_table(spark, data_dir, "dense_rows").count()
    if not size:
        return spark.createDataFrame([], f"tag string, {ENTRY_SCHEMA}")
    output = resolve_output_folder(spark, output)
    write_tagged_pair(
        spark, 2 * size, size, (size + 1) // 2, min(1, CELLS_PER_ROW / size), output
    )
    left, right = (read_text(spark, f"{output}/{side}") for side in ("left", "right"))
    return union_with_label({"L": left, "R": right}, "tag")
