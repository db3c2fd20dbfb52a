"""Matrix text I/O, one entry per line: ``(i,j,v)``, or ``(tag,i,j,v)`` with an ignored tag."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cellweave.sources.files import (
    resolve_hadoop_path,
    glob_paths,
    require_paths_absent,
)

INTEGER_FIELD = r"\A *[+-]?[0-9]+ *\z"
REJECTION_REASON = """
    case when right(line, 1) between '0' and '9' then 'ends in a digit'
         when line is null or size(_fields) < 3 then 'fewer than three fields'
         when i is null or j is null or v is null then 'not a 64-bit integer'
         when i < 0 or j < 0 then 'negative index'
    end"""
# Parquet v2 stores integers with bit-packed delta encoding.
COMPACT_PARQUET = {"parquet.writer.version": "v2", "parquet.enable.dictionary": False}
SINGLE_FILE_NAME = "part-00000"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder into a single ``line`` column."""
    return spark.read.text(path).toDF("line")


def read_folder_lines(
    reader: DataFrameReader | DataStreamReader, parent: str
) -> DataFrame:
    """Read ``(folder, line)`` from the text files under ``parent``, one subfolder per matrix.

    Pass ``spark.read`` to read existing files, or ``spark.readStream`` to also pick up new ones.
    """
    # The path is a URI, so a plus sign is literal and must not be decoded as a space.
    folder = "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B'))"
    return reader.text(f"{parent}/[!._]*").selectExpr(
        f"{folder} as folder", "value as line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``i``, ``j``, ``v`` and ``reason``.

    The first and last characters are treated as brackets of any kind. They enclose either three
    numbers, or a tag, three numbers and any extra fields, which are ignored. A rejected line has a
    ``reason`` and null numbers. A line that ends in a digit is truncated or has no brackets, and is
    rejected because parsing it would silently drop that digit.
    """
    input_cols = [f"`{name}`" for name in lines.columns]
    split_expr = "split(substring(line, 2, length(line) - 2), ',', 5) as _fields"
    parse_exprs = [
        f"{_parse_integer_sql(f'get(_fields, int(size(_fields) > 3) + {index})')} as {name}"
        for index, name in enumerate("ijv")
    ]
    entry_sql = ", ".join(
        f"if(reason is null, {name}, null) as {name}" for name in "ijv"
    )
    return (
        lines.selectExpr(*input_cols, split_expr)
        .selectExpr("*", *parse_exprs)
        .selectExpr("*", f"{REJECTION_REASON} as reason")
        # ``inline`` blocks predicate pushdown, which would reparse the line for every filter.
        .selectExpr(*input_cols, f"inline(array(struct({entry_sql}, reason)))")
    )


def _parse_integer_sql(field: str) -> str:
    return f"if({field} rlike r'{INTEGER_FIELD}', try_cast({field} as bigint), null)"


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed entries, preserving any extra input columns."""
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their rejection reasons."""
    return parsed.where(F.col("reason").isNotNull()).drop("i", "j", "v")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read matrix entries from text. A malformed line fails the job and is quoted in the error."""
    error_expr = r"raise_error(printf('cannot read line \'%s\': %s', line, reason))"
    parsed = parse_lines(read_lines(spark, path))
    return parsed.selectExpr(
        *(f"coalesce({name}, {error_expr}) as {name}" for name in "ijv")
    )


def format_lines(cells: DataFrame, tag: str | None = None) -> DataFrame:
    """Format each cell as text in a single ``line`` column."""
    if tag is not None and set(tag) & set(",\r\n"):
        raise ValueError(f"a tag cannot hold a comma or a line break: {tag!r}")
    prefix = "(" if tag is None else f"({tag},"
    fields = F.concat_ws(",", "i", "j", "v")
    return cells.select(F.concat(F.lit(prefix), fields, F.lit(")")).alias("line"))


def write_text(cells: DataFrame, folder: str, tag: str | None = None) -> None:
    """Write a matrix in parallel to a new text folder."""
    require_paths_absent(cells.sparkSession, folder)
    format_lines(cells, tag).write.text(folder)


def write_text_file(cells: DataFrame, folder: str, tag: str | None = None) -> None:
    """Write a matrix as a single text file in ``folder``, overwriting any previous output.

    Cells are computed in parallel and staged as Parquet, which is far smaller than text.
    Only the last step, which streams them into the file, runs as a single task.
    The finished file is renamed over the old one, so a failed run leaves the old matrix in place.
    If the folder contains any other data, it is left intact and ``FileExistsError`` is raised.
    """
    spark = cells.sparkSession
    for path in glob_paths(spark, f"{folder}/[!._]*"):
        if not path.endswith(f"/{SINGLE_FILE_NAME}"):
            raise FileExistsError(f"not the output of an earlier run: {path}")

    staging_dir = f"{folder}/_staging-{uuid.uuid4().hex}"
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    try:
        cells = cells.select("i", "j", "v")
        cells.write.options(**COMPACT_PARQUET).parquet(f"{staging_dir}/cells")
        staged = spark.read.schema(cells.schema).parquet(f"{staging_dir}/cells")
        format_lines(staged, tag).coalesce(1).write.text(f"{staging_dir}/text")
        (part_file,) = glob_paths(spark, f"{staging_dir}/text/part-*")
        _rename_with_overwrite(spark, part_file, f"{folder}/{SINGLE_FILE_NAME}")
    finally:
        fs.delete(staging_path, True)


def _rename_with_overwrite(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = resolve_hadoop_path(spark, source)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, source_path, hadoop.Path(target), options)
