"""Run Python functions on the executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cellweave.plans.lineage import Scratch
from cellweave.sources.files import resolve_hadoop_path

CHUNK_BYTES = 4 * 2**20

# Equal-length Arrow arrays, NumPy arrays or lists, keyed by column name.
ColumnBatch = Mapping[str, Any]

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, in chunks of at most ``CHUNK_BYTES`` or a single row."""
    _distribute_library(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(run, spark_schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to each chunk independently."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema)


def map_values(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], list],
    result_type: str,
) -> Column:
    """Apply ``func`` to one column in chunks; the rest of the row stays in the JVM."""
    _distribute_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(batch: pa.Array) -> pa.Array:
        chunks = _split_batch(pa.record_batch([batch], ["values"]))
        return pa.array(
            [value for chunk in chunks for value in func(chunk[0])], arrow_type
        )

    return F.arrow_udf(run, result_type)(column)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > CHUNK_BYTES:
        half = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, half))
        yield from _split_batch(batch.slice(half))
    elif batch.num_rows:
        yield batch


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, unless it was already deployed as an archive."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    fs, path = resolve_hadoop_path(
        spark, f"{Scratch(spark).folder}/{package.name}-modules.zip"
    )
    stream = fs.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)
