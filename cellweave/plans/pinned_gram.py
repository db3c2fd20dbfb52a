"""Repeatedly apply the Gram matrix ``transpose(A) * A`` to a few dense vectors without forming it.

A task with complete rows of ``A`` can compute both products, so ``A * vectors`` is never shuffled.
Only a copy of the vectors for each *block* of rows and the resulting partial sums are shuffled,
both restricted to the columns where the block has cells. The block count is therefore kept low,
with several tasks per block: each holds a subset of the vectors and streams the block one packed
*band* of rows at a time. Between products, the vectors are partitioned into *strips* of columns.

The UDFs are closures that depend only on NumPy and Arrow, so executors do not need this package.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.plans.bundles import TASK, repartition_bundled, partition_id_for
from cellweave.plans.lineage import Scratch
from cellweave.plans.pinned import LOOP_SETTINGS
from cellweave.plans.sizing import MAX_PARTITIONS
from cellweave.plans.skew import salt_hot_keys
from cellweave.session import bind_to_isolated_session, own_session

# Per-task memory limits: one unpacked band, NUMBERS_PER_TASK vector elements and as many sums.
CELLS_PER_BAND = 2**20
NUMBERS_PER_TASK = 2**25
CELLS_PER_BLOCK = 2**27
NUMBERS_PER_STRIP = 2**18
STRIPS_PER_TASK = 16
# Cost model inputs: the matrix is replicated once, while the vectors are replicated per product.
BYTES_PER_PACKED_CELL = 5
USUAL_PRODUCTS = 5


class BlockLayout(NamedTuple):
    """A layout of ``blocks`` row blocks. Each task handles ``share`` of the ``width`` vectors."""

    width: int
    share: int
    blocks: int

    @property
    def sharers(self) -> int:
        """The number of tasks per block."""
        return math.ceil(self.width / self.share)

    def numbers_sent(self, cells: int, columns: int) -> int:
        """Return an upper bound on the total number of vector elements shuffled to the blocks."""
        return self.width * min(cells, self.blocks * columns)


def plan_layout(cells: int, columns: int, width: int, cores: int) -> BlockLayout:
    """Choose the layout that minimises shuffle size, using all cores and bounding task size."""

    def build_layout(vectors_per_task: int) -> BlockLayout:
        vectors_fit = columns * vectors_per_task <= NUMBERS_PER_TASK
        min_blocks = cells / (
            CELLS_PER_BLOCK if vectors_fit else NUMBERS_PER_TASK / vectors_per_task
        )
        return BlockLayout(
            width,
            vectors_per_task,
            math.ceil(max(2, min_blocks, cores / math.ceil(width / vectors_per_task))),
        )

    def estimate_shuffle_bytes(layout: BlockLayout) -> int:
        round_trip_bytes = 2 * 8 * layout.numbers_sent(cells, columns)
        return (
            layout.sharers * cells * BYTES_PER_PACKED_CELL
            + USUAL_PRODUCTS * round_trip_bytes
        )

    return min(map(build_layout, range(1, width + 1)), key=estimate_shuffle_bytes)


def rows_fit_bands(cells: DataFrame, count: int) -> bool:
    """Return whether every row of a matrix with ``count`` cells fits within a single band."""
    num_bands = math.ceil(count / CELLS_PER_BAND)
    return num_bands <= 1 or not salt_hot_keys(cells, ["i"], num_bands).pieces


class DistributedVectors(NamedTuple):
    """Dense vectors indexed by column: each strip's summed ``parts`` times the matrix ``mix``."""

    parts: DataFrame
    mix: np.ndarray

    def times(self, coefficients: np.ndarray) -> Self:
        """Return linear combinations of these vectors, evaluated lazily."""
        return self._replace(mix=self.mix @ coefficients)


class CachedGram:
    """A Gram operator with packed rows cached per task. Create instances with ``pinned_gram``.

    All caches retain their lineage, so lost partitions are recomputed.
    """

    def __init__(
        self, strips_df: DataFrame, task_inputs_df: DataFrame, layout: BlockLayout
    ) -> None:
        self._strips = strips_df
        self._work = task_inputs_df
        self._layout = layout
        self._products: list[DataFrame] = []
        for df in (strips_df, task_inputs_df):
            bind_to_isolated_session(df).persist()

    def release(self) -> None:
        """Unpersist all cached DataFrames."""
        for df in (*reversed(self._products), self._work, self._strips):
            df.unpersist()

    def vectors(self, make_row: Callable[[Column], Column]) -> DistributedVectors:
        """Create vectors whose values at each column index are the array ``make_row(index)``."""
        rows = F.transform(F.array_distinct("columns"), make_row)
        full_part = F.struct(
            F.expr("int(null) as block"),
            F.lit(0).alias("first"),
            F.flatten(rows).alias("vals"),
        )
        parts_df = self._strips.select("strip", F.array(full_part).alias("parts"))
        return DistributedVectors(parts_df, np.eye(self._layout.width))

    def times(self, vectors: DistributedVectors) -> DistributedVectors:
        """Return ``transpose(A) * A * vectors``. The two most recent products stay cached."""
        layout = self._layout
        slices_df = self._in_strips(parts=vectors).mapInArrow(
            _make_strip_splitter(vectors.mix, layout),
            "task int, strip int, vals array<double>",
        )
        slices_df = slices_df.repartitionById(layout.blocks * layout.sharers, "task")
        joined_df = self._work.join(
            slices_df, ["task", "strip"], "left"
        ).sortWithinPartitions("task", "strip")
        partial_sums_df = joined_df.mapInArrow(
            _make_band_multiplier(layout),
            "strip int, block int, first int, vals array<double>",
        )
        parts_agg = F.collect_list(F.struct("block", "first", "vals")).alias("parts")
        parts_df = partial_sums_df.repartition("strip").groupBy("strip").agg(parts_agg)
        self._products.append(bind_to_isolated_session(parts_df).persist())
        if len(self._products) > 2:
            self._products.pop(0).unpersist()
        return DistributedVectors(parts_df, np.eye(layout.width))

    def measure(
        self, vectors: DistributedVectors, image: DistributedVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``transpose(vectors) * image`` and the QR factor ``R`` of ``image``."""
        width = self._layout.width
        read_vectors = _make_strip_reader("parts", vectors.mix)
        read_image = _make_strip_reader("image", image.mix)

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            dot_products, r_factor = np.zeros((2, width, width))
            for batch in batches:
                for strip in batch.to_struct_array():
                    rows = read_image(strip)
                    dot_products += read_vectors(strip).T @ rows
                    r_factor = np.linalg.qr(np.vstack([r_factor, rows]), mode="r")
            yield pa.record_batch(
                {"dots": [dot_products.ravel()], "triangle": [r_factor.ravel()]}
            )

        reduced_df = self._in_strips(parts=vectors, image=image).mapInArrow(
            reduce_partition, "dots array<double>, triangle array<double>"
        )
        dot_products, r_factors = map(
            np.array, zip(*bind_to_isolated_session(reduced_df).collect())
        )
        r_factor = np.linalg.qr(r_factors.reshape(-1, width), mode="r")
        return dot_products.sum(axis=0).reshape(width, width), r_factor

    def rows(self, vectors: DistributedVectors) -> DataFrame:
        """Convert vectors to a dense matrix ``(i, vals)``, with one row per non-empty column."""
        read_strip = _make_strip_reader("parts", vectors.mix)

        def unpack_strips(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for strip in batch.to_struct_array():
                    rows = read_strip(strip)
                    indices = np.unique(strip["columns"].values.to_numpy())
                    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
                    vals = pa.ListArray.from_arrays(offsets, rows.ravel())
                    yield pa.record_batch({"i": indices, "vals": vals})

        return self._in_strips(parts=vectors).mapInArrow(
            unpack_strips, "i bigint, vals array<double>"
        )

    def _in_strips(self, **vectors_by_name: DistributedVectors) -> DataFrame:
        strips_df = self._strips
        for name, vectors in vectors_by_name.items():
            strips_df = strips_df.join(
                vectors.parts.withColumnRenamed("parts", name), "strip"
            )
        return strips_df


@contextmanager
def pinned_gram(
    cells: DataFrame, count: int, columns: int, width: int
) -> Iterator[CachedGram]:
    """Cache a materialized matrix for Gram products with ``width`` vectors.

    ``count`` is the number of cells and ``columns`` is the approximate number of columns.
    Materialize any derived results before exiting the context.
    """
    spark = cells.sparkSession
    cores = spark.sparkContext.defaultParallelism
    layout = plan_layout(count, columns, width, cores)
    num_strips = max(
        2 * cores, layout.numbers_sent(count, columns) // NUMBERS_PER_STRIP
    )
    num_partitions = min(max(cores, num_strips // STRIPS_PER_TASK), MAX_PARTITIONS)
    settings = {
        **LOOP_SETTINGS,
        "spark.sql.shuffle.partitions": num_partitions,
        # Each record holds megabytes, far more than Spark's size estimates and batch sizes assume.
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
    }
    with Scratch(spark) as scratch:
        bands = scratch.store(
            _pack_row_bands(cells, max(cores, count / CELLS_PER_BAND), layout.blocks)
        )
        strips_df = _strips(cells, num_strips, layout.blocks)
        with own_session(spark, settings):
            gram = CachedGram(
                strips_df, _work(strips_df, bands, num_strips, layout), layout
            )
            try:
                yield gram
            finally:
                gram.release()


def _pack_row_bands(cells: DataFrame, min_bands: float, blocks: int) -> DataFrame:
    """Serialize bands of complete rows to Parquet bytes, returning ``(block, band)``.

    Within each band, rows are renumbered from 0 and cells are sorted by column.
    """

    def serialize_band(band: pa.Table) -> pa.Table:
        sort_indices = np.argsort(band["j"].to_numpy())
        _, row_indices = np.unique(band["i"].to_numpy(), return_inverse=True)
        reindexed = {
            "i": row_indices,
            "j": band["j"],
            "v": band["v"].to_numpy().astype(float),
        }
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.table(reindexed).take(sort_indices),
            sink,
            use_dictionary=["v"],
            column_encoding=dict.fromkeys("ij", "DELTA_BINARY_PACKED"),
        )
        block = pa.array([band[TASK][0].as_py() % blocks], pa.int32())
        return pa.table({"block": block, "band": [sink.getvalue().to_pybytes()]})

    partitioned_df = repartition_bundled(
        cells.select("i", "j", "v"), blocks * math.ceil(min_bands / blocks), ["i"]
    )
    return partitioned_df.groupBy(TASK).applyInArrow(
        serialize_band, "block int, band binary"
    )


def _strips(cells: DataFrame, count: int, blocks: int) -> DataFrame:
    """Return ``(strip, columns, blocks)``: each strip's sorted non-empty (column, block) pairs."""
    strip = F.pmod(F.xxhash64("j"), F.lit(count)).cast("int").alias("strip")
    block = partition_id_for(cells, blocks, ["i"]).alias("block")
    pairs_df = cells.select(F.expr("bigint(j) as j"), block).distinct()
    sorted_pairs = F.sort_array(F.collect_list(F.struct("j", "block")))
    by_strip = pairs_df.select("*", strip).repartition("strip").groupBy("strip")
    return by_strip.agg(
        sorted_pairs["j"].alias("columns"), sorted_pairs["block"].alias("blocks")
    )


def _work(
    strips_df: DataFrame, bands: DataFrame, num_strips: int, layout: BlockLayout
) -> DataFrame:
    """Build each task's input: its block's ``columns`` in each strip, followed by its bands."""
    pairs_df = strips_df.selectExpr(
        "strip", "inline(arrays_zip(columns, blocks)) as (j, block)"
    )
    block_columns_df = pairs_df.groupBy("strip", "block").agg(
        F.sort_array(F.collect_list("j")).alias("columns")
    )
    combined_df = block_columns_df.unionByName(
        bands.withColumn("strip", F.lit(num_strips)), True
    )
    first_task = F.col("block") * layout.sharers
    replicated_df = combined_df.withColumn(
        "task", F.explode(F.sequence(first_task, first_task + layout.sharers - 1))
    )
    partitioned_df = replicated_df.drop("block").repartitionById(
        layout.blocks * layout.sharers, "task"
    )
    return partitioned_df.sortWithinPartitions("task", "strip")


def _make_strip_reader(
    name: str, mix: np.ndarray
) -> Callable[[pa.StructScalar], np.ndarray]:
    """Build a function that sums a strip's parts in field ``name`` and multiplies by ``mix``.

    Its result has one row per matrix column, in index order.
    """

    def read_strip(strip: pa.StructScalar) -> np.ndarray:
        columns, positions = np.unique(
            strip["columns"].values.to_numpy(), return_inverse=True
        )
        blocks = strip["blocks"].values.to_numpy()
        rows = np.zeros((len(columns), len(mix)))
        for part in strip[name].values:
            block = part["block"].as_py()
            first_vector = part["first"].as_py()
            row_indices = (
                np.arange(len(rows)) if block is None else positions[blocks == block]
            )
            vals = part["vals"].values.to_numpy().reshape(len(row_indices), -1)
            rows[row_indices, first_vector : first_vector + vals.shape[1]] += vals
        return rows @ mix

    return read_strip


def _make_strip_splitter(mix: np.ndarray, layout: BlockLayout) -> Callable:
    """Build the ``mapInArrow`` function that splits each strip into per-task vector slices."""
    read_strip = _make_strip_reader("parts", mix)
    vectors_per_task = layout.share
    tasks_per_block = layout.sharers

    def split_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strip in (strip for batch in batches for strip in batch.to_struct_array()):
            _, positions = np.unique(
                strip["columns"].values.to_numpy(), return_inverse=True
            )
            rows = read_strip(strip)
            blocks = strip["blocks"].values.to_numpy()
            for block in np.unique(blocks):
                block_rows = rows[positions[blocks == block]]
                fields = {
                    "task": block * tasks_per_block
                    + np.arange(tasks_per_block, dtype=np.int32),
                    "strip": pa.repeat(strip["strip"], tasks_per_block),
                    "vals": [
                        block_rows[:, n * vectors_per_task :][
                            :, :vectors_per_task
                        ].ravel()
                        for n in range(tasks_per_block)
                    ],
                }
                yield pa.record_batch(fields)

    return split_strips


def _make_band_multiplier(layout: BlockLayout) -> Callable:
    """Build the ``mapInArrow`` function that computes partial sums per strip.

    Each task reads its vector slices first, then streams its bands.
    """
    vectors_per_task = layout.share
    tasks_per_block = layout.sharers

    def multiply_bands(
        task_id: int, records: Iterator[pa.StructScalar]
    ) -> Iterator[pa.RecordBatch]:
        groups = (
            group
            for _, group in itertools.groupby(
                records, lambda record: record["band"].is_valid
            )
        )
        strips, columns, vectors = zip(
            *(
                (
                    record["strip"].as_py(),
                    *(record[name].values.to_numpy() for name in ("columns", "vals")),
                )
                for record in next(groups)
            )
        )
        strip_ends = np.cumsum([len(strip_columns) for strip_columns in columns])
        columns, vectors = np.concatenate(columns), np.concatenate(vectors).reshape(
            strip_ends[-1], -1
        )
        sort_indices = np.argsort(columns)
        columns, sums = columns[sort_indices], np.zeros_like(vectors)
        for record in next(groups):
            band_file = pq.ParquetFile(pa.BufferReader(record["band"].as_buffer()))
            i, j, v = (
                column.to_numpy()
                for column in band_file.read(use_threads=False).columns
            )
            positions = sort_indices[np.searchsorted(columns, j)]
            for vector, total in zip(vectors.T, sums.T):
                np.add.at(
                    total, positions, v * np.bincount(i, v * vector[positions])[i]
                )

        block, index_in_block = divmod(task_id, tasks_per_block)
        for strip, part in zip(strips, np.split(sums, strip_ends[:-1])):
            part_key = {
                "strip": strip,
                "block": block,
                "first": index_in_block * vectors_per_task,
            }
            fields = {
                name: pa.array([value], pa.int32()) for name, value in part_key.items()
            }
            yield pa.record_batch(fields | {"vals": [part.ravel()]})

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_struct_array())
        for task_id, task_records in itertools.groupby(
            records, lambda record: record["task"].as_py()
        ):
            yield from multiply_bands(task_id, task_records)

    return multiply_partition
