"""Reduce shuffle size for narrow rows by packing many rows into one record, called a bundle.

A shuffled row of small integers is mostly framing and padding. A bundle stores each column as an
array and splits the low bytes of integers into separate byte planes, so unused bytes compress well.
The UDF is a closure that depends only on NumPy and Arrow, so executors do not need this package.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK = "_task"
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
# Each task buffers this many bytes before sorting the rows and flushing them as bundles.
BYTES_HELD = 16 * 2**20
ROWS_PER_BUNDLE = 2**12
# Splitting off more low bytes makes the generated decoding code too long for the JVM to compile.
BYTES_APART = 3


def partition_id_for(
    rows: DataFrame, num_partitions: int, keys: Sequence[str]
) -> Column:
    """Return a row's partition ID in ``repartition_bundled``, independent of integer key width."""
    dtypes = dict(rows.dtypes)
    widened_keys = (
        F.col(key).cast("bigint") if dtypes[key] in INTEGER_BITS else key
        for key in keys
    )
    return F.pmod(F.hash(*widened_keys), F.lit(num_partitions))


def repartition_bundled(
    rows: DataFrame,
    num_partitions: int,
    keys: Sequence[str],
    listed: Sequence[str] = (),
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` and add the partition ID as column ``TASK``.

    Include ``TASK`` in the keys of the next join, aggregation or window to avoid another shuffle.
    The ``listed`` columns must be non-empty arrays of equal length; they are exploded together
    after the shuffle. Consecutive rows in a bundle with identical arrays share one copy of them.
    """
    element_types = {
        name: rows.schema[name].dataType.elementType.simpleString() for name in listed
    }
    output_types = dict(rows.dtypes) | element_types
    shuffle_types = output_types | (
        {"_start": "int", "_length": "int"} if listed else {}
    )
    planes_by_column = {
        name: _array_types(name, dtype) for name, dtype in shuffle_types.items()
    }
    array_fields = (
        f"`{name}` array<{dtype}>"
        for planes in planes_by_column.values()
        for name, dtype in planes.items()
    )
    bundles_df = rows.withColumn(
        TASK, partition_id_for(rows, num_partitions, keys)
    ).mapInArrow(
        _make_bundler(planes_by_column, keys, list(listed)),
        f"{TASK} int, _rows int, {', '.join(array_fields)}",
    )
    decoded_df = (
        bundles_df.repartitionById(num_partitions, TASK)
        .selectExpr("*", "explode(sequence(0, _rows - 1)) as _row")
        .withColumns(
            {
                name: _decode_value(planes_by_column[name], "_row")
                for name in shuffle_types
                if name not in listed
            }
        )
    )
    if listed:
        explode_expr = "explode(sequence(_start, _start + _length - 1)) as _place"
        element_cols = {
            name: _decode_value(planes_by_column[name], "_place") for name in listed
        }
        decoded_df = decoded_df.selectExpr("*", explode_expr).withColumns(element_cols)
    return decoded_df.select(
        *(F.col(name).cast(dtype) for name, dtype in output_types.items()), TASK
    )


def _array_types(name: str, dtype: str) -> dict[str, str]:
    """Return the names and element types of a column's planes: any low bytes, then the rest."""
    num_low_bytes = min(INTEGER_BITS.get(dtype, 8) // 8 - 1, BYTES_APART)
    return {
        f"_{n}_{name}": plane_type
        for n, plane_type in enumerate(["tinyint"] * num_low_bytes + [dtype])
    }


def _decode_value(planes: Mapping[str, str], index_col: str) -> Column:
    """Reassemble the value at position ``index_col`` from a bundled column's byte planes."""
    first, *rest = (f"`{name}`[{index_col}]" for name in planes)
    shifted = (
        f"shiftleft(bigint({plane}), {8 * n})" for n, plane in enumerate(rest, start=1)
    )
    return F.expr(" ^ ".join([first, *shifted]))


def _make_bundler(
    planes_by_column: Mapping[str, Mapping[str, str]],
    keys: Sequence[str],
    listed: list[str],
) -> Callable:
    """Build the ``mapInArrow`` function that packs batches of rows into bundles."""
    max_buffer_bytes = BYTES_HELD
    bundle_size = ROWS_PER_BUNDLE
    # Sorted columns compress better. The sort is stable, so equal arrays stay together.
    sort_keys = [
        (name, "ascending") for name in (TASK, *(["_length"] if listed else keys))
    ]

    def split_byte_planes(values: pa.Array, num_planes: int) -> Iterator[pa.Array]:
        for _ in range(num_planes - 1):
            low_byte = values.cast(pa.int8(), safe=False)
            yield low_byte
            # The byte is signed, so the XOR also clears the high bits of small negative numbers.
            values = pc.shift_right(
                pc.bit_wise_xor(values, low_byte), pa.scalar(8, values.type)
            )
        yield values

    def equals_previous(lists: pa.ListArray) -> np.ndarray:
        offsets = lists.offsets.to_numpy()
        values = lists.values
        if pa.types.is_nested(values.type):
            return np.zeros(len(lists), bool)
        if pa.types.is_floating(values.type):
            # Compare raw bytes to distinguish 0.0 from -0.0.
            values = values.view(pa.binary(values.type.byte_width))
        lengths = np.diff(offsets)
        previous_values = values.take(
            np.maximum(np.arange(len(values)) - np.repeat(lengths, lengths), 0)
        )
        is_equal = (
            pc.equal(values, previous_values)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return np.logical_and.reduceat(is_equal, offsets[:-1]) & (
            np.diff(lengths, prepend=0) == 0
        )

    def bundle_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        if listed:
            rows = rows.append_column("_length", rows[listed[0]].value_lengths())
        rows = rows.sort_by(sort_keys)
        partition_ids = rows[TASK].to_numpy()
        index_in_bundle = (
            np.arange(len(rows)) - np.searchsorted(partition_ids, partition_ids)
        ) % bundle_size
        bounds = np.append(np.flatnonzero(index_in_bundle == 0), len(rows)).astype(
            np.int32
        )
        columns = {name: (rows[name], bounds) for name in rows.schema.names}
        if listed:
            is_run_start = (index_in_bundle == 0) | ~np.all(
                [equals_previous(rows[name]) for name in listed], axis=0
            )
            lengths = rows["_length"].to_numpy()
            ends = np.append(0, np.cumsum(lengths * is_run_start)).astype(np.int32)
            relative_starts = (
                ends[1:] - lengths - np.repeat(ends[bounds[:-1]], np.diff(bounds))
            )
            columns |= {
                name: (rows[name].filter(is_run_start).values, ends[bounds])
                for name in listed
            }
            columns["_start"] = pa.array(relative_starts), bounds
        fields = {TASK: partition_ids[bounds[:-1]], "_rows": np.diff(bounds)}
        for column, plane_names in planes_by_column.items():
            values, offsets = columns[column]
            for name, plane in zip(
                plane_names, split_byte_planes(values, len(plane_names))
            ):
                fields[name] = pa.ListArray.from_arrays(offsets, plane)
        return pa.record_batch(fields)

    def bundle_buffer(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            bundle_batch, pa.Table.from_batches(buffer).combine_chunks().to_batches()
        )

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, remaining_bytes = [], max_buffer_bytes
        for batch in filter(len, batches):
            buffer.append(batch)
            remaining_bytes -= batch.nbytes
            if remaining_bytes <= 0:
                yield from bundle_buffer(buffer)
                buffer, remaining_bytes = [], max_buffer_bytes
        if buffer:
            yield from bundle_buffer(buffer)

    return bundle_partition
