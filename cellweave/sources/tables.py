"""Readers for the tables in a data folder, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_PER_CORE = 128 * 2**20

ENTRY_SCHEMA = "i bigint, j bigint, v bigint"
# Increments need a wider type: one may exceed any cell value before or after it is applied.
INCREMENT_SCHEMA = "i bigint, j bigint, v decimal(38, 0)"
UPDATE_SCHEMA = f"update_id bigint, ts timestamp, tag string, op string, {ENTRY_SCHEMA}"

# Explicit schemas avoid a schema inference job and are required for streaming reads.
SCHEMAS = {
    "left_entries": ENTRY_SCHEMA,
    "right_entries": ENTRY_SCHEMA,
    "right_replica": ENTRY_SCHEMA,
    "square_entries": ENTRY_SCHEMA,
    "weight_entries": ENTRY_SCHEMA,
    "audit_left": ENTRY_SCHEMA,
    "audit_right": ENTRY_SCHEMA,
    "audit_product": ENTRY_SCHEMA,
    "operand_lines": "line_id bigint, folder string, line string",
    "entry_updates": UPDATE_SCHEMA,
    "pair_shapes": "pair_id bigint, left_rows bigint, inner_size bigint, right_cols bigint",
    "pair_entries": f"pair_id bigint, tag string, {ENTRY_SCHEMA}",
    "row_vectors": "i bigint, entries array<struct<j: bigint, v: bigint>>",
    "dense_rows": "i bigint, x bigint, vals array<bigint>",
    "row_labels": "i bigint, label int, target bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that splits a backlog into micro-batches, so a restart redoes at most one."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` as a file stream."""
    # A streaming source rejects a single-file path, but accepts a glob that matches it.
    return (
        stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )
