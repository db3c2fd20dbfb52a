"""Read and write a tokenized corpus as flat binary files that training jobs can memory-map.

A folder holds one *part* per ``doc_id`` range, and a Parquet table ``manifest`` that lists them:

- ``<name>.bin``: the part's concatenated token ids, little-endian and unsigned, ``id_bytes`` each.
- ``<name>.idx``: little-endian 64-bit offsets into those ids, one per document and one for the end.
- ``<name>.docs``: the ``doc_id`` of each document, as an Arrow file.

A part's ``base`` is its global token offset, a prefix sum of the per-part token counts. Each task
attempt writes to a unique file name and the manifest is written last, so executor loss and
speculative execution cannot corrupt the listed files.
"""

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellweave.llm.batches import CHUNK_BYTES, ColumnBatch, map_partitions
from cellweave.llm.columns import sanitize_text
from cellweave.llm.hashing import is_white_space, text_bytes
from cellweave.llm.vocabulary import (
    WordEncodingCache,
    broadcast_vocabulary,
    id_column,
    id_type,
)
from cellweave.plans.sizing import task_count
from cellweave.sources.files import resolve_hadoop_path, require_paths_absent

DEFAULT_TOKENIZER = "word_bpe_49k.json"
PART_SCHEMA = "part int, name string, n_docs bigint, n_tokens bigint, id_bytes int"
MANIFEST_SCHEMA = f"{PART_SCHEMA}, base bigint"
DOC_ID_SCHEMA = pa.schema([("doc_id", pa.int64())])

# If these encode the same separately and concatenated, words are assumed to encode independently.
PROBE_WORDS = (
    "It's ",
    "one  ",
    "of ",
    "the\n\n",
    "New\t",
    "York, ",
    "12 ",
    "34\r\n ",
    "words.",
)


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None
) -> None:
    """Write each text's token ids followed by ``end_id`` to a new folder, sorted by ``doc_id``.

    Null or empty text yields only ``end_id``. Null document ids sort first, and ties are broken by
    text hash. A document is never split across parts, and empty input produces an empty manifest.
    The folder must be accessible to PyArrow on every executor.
    """
    spark = docs.sparkSession
    require_paths_absent(spark, folder)
    tokenizer = broadcast_vocabulary(spark, tokenizer_path, DEFAULT_TOKENIZER)
    if not 0 <= end_id < 2**31:
        raise ValueError(f"end_id must be an id, not {end_id}")
    hadoop_fs, path = resolve_hadoop_path(spark, folder)
    hadoop_fs.mkdirs(path)
    uri = _arrow_uri(spark, folder)

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        first = next(chunks, None)
        if first is not None:
            yield _write_part(
                chain([first], chunks), uri, _get_encoder(tokenizer.value), end_id
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        task_count(texts), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    parts = sorted(map_partitions(sorted_texts, write_partition, PART_SCHEMA).collect())
    base_offsets = accumulate((part.n_tokens for part in parts), initial=0)
    manifest_rows = [(*part, base) for part, base in zip(parts, base_offsets)]
    spark.createDataFrame(manifest_rows, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` per document; ``start`` is the global token offset.

    The ids are an array, or 32-bit little-endian binary if ``packed``. Files on a mounted file
    system are memory-mapped; other file systems use range reads.
    """
    uri = _arrow_uri(spark, folder)

    def read_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in chunks:
            for part in chunk.to_pylist():
                yield from _read_part(uri, part, packed)

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    partitioned = manifest.repartitionById(max(manifest.count(), 1), "part")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {id_type(packed)}"
    return map_partitions(partitioned, read_partition, schema)


class TextEncoder:
    """Tokenizer wrapper that caches encodings per word if the tokenizer discards whitespace."""

    def __init__(self, content: bytes) -> None:
        config = {**json.loads(content), "truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self.highest_id = max(self._tokenizer.get_vocab().values())
        *word_ids, text_ids = self._encode([*PROBE_WORDS, "".join(PROBE_WORDS)])
        self._memo = (
            WordEncodingCache(self._encode)
            if list(chain(*word_ids)) == text_ids
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets."""
        if self._memo is None:
            ids = pa.array(self._encode(texts.to_pylist()), pa.list_(pa.int32()))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, bounds = text_bytes(texts)
        is_space = is_white_space(data)
        return self._memo.encode(data, bounds, is_space[:-1] & ~is_space[1:])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@lru_cache(maxsize=1)
def _get_encoder(content: bytes) -> TextEncoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return TextEncoder(content)


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    hadoop_fs, path = resolve_hadoop_path(spark, folder)
    return (
        hadoop_fs.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _write_part(
    chunks: Iterator[pa.RecordBatch], uri: str, encoder: TextEncoder, end_id: int
) -> ColumnBatch:
    part = TaskContext.get().partitionId()
    name = f"part-{part:05d}-{uuid.uuid4().hex}"
    id_bytes = 2 if max(encoder.highest_id, end_id) < 2**16 else 4
    arrow_fs, folder = fs.FileSystem.from_uri(uri)
    n_docs = n_tokens = 0
    with (
        arrow_fs.open_output_stream(f"{folder}/{name}.bin") as id_file,
        arrow_fs.open_output_stream(f"{folder}/{name}.idx") as offset_file,
        arrow_fs.open_output_stream(f"{folder}/{name}.docs") as doc_file,
        pa.ipc.new_file(doc_file, DOC_ID_SCHEMA) as doc_writer,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for chunk in chunks:
            ids, offsets = encoder.encode(chunk["text"])
            ends = n_tokens + np.cumsum(np.diff(offsets) + 1, dtype=np.int64)
            id_file.write(np.insert(ids, offsets[1:], end_id).astype(f"<u{id_bytes}"))
            offset_file.write(ends.astype("<u8"))
            doc_writer.write_batch(pa.record_batch([chunk["doc_id"]], DOC_ID_SCHEMA))
            n_docs, n_tokens = n_docs + len(chunk), int(ends[-1])
    row = {
        "part": part,
        "name": name,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
        "id_bytes": id_bytes,
    }
    return {column: [value] for column, value in row.items()}


def _read_part(uri: str, part: dict, packed: bool) -> Iterator[ColumnBatch]:
    arrow_fs, folder = fs.FileSystem.from_uri(uri)
    open_file = (
        pa.memory_map
        if isinstance(arrow_fs, fs.LocalFileSystem)
        else arrow_fs.open_input_file
    )
    stem = f"{folder}/{part['name']}"
    id_bytes = part["id_bytes"]
    with (
        open_file(f"{stem}.bin") as id_file,
        open_file(f"{stem}.idx") as offset_file,
        open_file(f"{stem}.docs") as doc_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        doc_ids = pa.ipc.open_file(doc_file).read_all()["doc_id"].combine_chunks()
        chunk_starts = np.searchsorted(
            offsets, np.arange(0, offsets[-1], CHUNK_BYTES // 4)
        )
        for start, end in pairwise(np.unique([*chunk_starts, len(doc_ids)]).tolist()):
            bounds = offsets[start : end + 1]
            ids = id_file.read_buffer(int(bounds[-1] - bounds[0]) * id_bytes)
            yield {
                "doc_id": doc_ids[start:end],
                "start": part["base"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": id_column(
                    np.frombuffer(ids, f"<u{id_bytes}"), bounds - bounds[0], packed
                ),
            }
