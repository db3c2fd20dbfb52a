"""Shared tokenization utilities: vocabulary files, token id columns and a word encoding cache."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from cellweave.llm.hashing import binary_array, span_hashes, text_bytes

MAX_VOCABULARY_BYTES = 64 * 2**20
MEMO_BYTES = 96 * 2**20
WORDS_PER_CALL = 4096


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default: str
) -> Broadcast[bytes]:
    """Broadcast the local file at ``path`` or, if unset, ``default`` in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return spark.sparkContext.broadcast(file.read_bytes())


def id_type(packed: bool) -> str:
    """Return the Spark SQL type of the column built by ``id_column``."""
    return "binary" if packed else "array<int>"


def id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build a column of token ids per document: lists, or little-endian uint32 bytes if ``packed``."""
    if packed:
        return binary_array(ids.astype("<u4"), offsets)
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))


class WordEncodingCache:
    """Caches token ids per distinct word, for tokenizers whose tokens never cross word boundaries.

    Words and ids are stored in flat arrays, which use far less memory than a dict. The cache is
    cleared when it exceeds ``MEMO_BYTES``, which does not affect results.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode_words = encode_words
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets for a batch of texts.

        ``data`` and ``offsets`` are in the format returned by ``text_bytes``. ``is_word_end`` flags
        each pair of adjacent bytes that has a word boundary between them.
        """
        is_boundary = np.concatenate([[True], is_word_end, [True]])[: len(data) + 1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = binary_array(data, bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def _forget(self) -> None:
        """Reset the cache. An empty-word sentinel with the maximum hash keeps lookups in bounds."""
        self._words = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._sorted_hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache_arrays = (self._words, self._ids, self._sorted_hashes, self._entries)
        if sum(array.nbytes for array in cache_arrays) > MEMO_BYTES:
            self._forget()
        data, bounds = text_bytes(words)
        hashes = span_hashes(data, bounds[:-1], bounds[1:])
        slots = np.searchsorted(self._sorted_hashes, hashes)
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        misses = misses[np.argsort(hashes[misses])]

        entries[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        self._sorted_hashes = np.insert(
            self._sorted_hashes, slots[misses], hashes[misses]
        )
        self._entries = np.insert(self._entries, slots[misses], entries[misses])
        return self._ids.take(entries)

    def _learn(self, words: pa.Array) -> None:
        strings = words.cast(pa.large_string())
        batches = (
            strings.slice(pos, WORDS_PER_CALL)
            for pos in range(0, len(words), WORDS_PER_CALL)
        )
        ids = [
            pa.array(self._encode_words(batch.to_pylist()), self._ids.type)
            for batch in batches
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, *ids])
