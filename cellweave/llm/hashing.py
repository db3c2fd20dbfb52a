"""Vectorized word tokenization, shingling and 64-bit hashing for batches of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Hashing is vectorized, eight bytes at a time, up to this length. Longer spans are hashed one by one.
SHORT_SPAN_BYTES = 32

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts.

    Word ``n`` is ``data[begins[n]:ends[n]]``. Text ``t`` contains words ``first[t]:first[t + 1]``.
    """

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return span_hashes(self.data, self.begins, self.ends)


class TermBags(NamedTuple):
    """Distinct ``terms`` and their ``counts``; text ``t`` has entries ``first[t]:first[t + 1]``."""

    terms: np.ndarray
    counts: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = values + GOLDEN_RATIO
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array, the inverse of ``text_bytes``.

    ``offsets`` are measured in elements of ``data`` rather than in bytes.
    """
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the runs of true values in ``mask``, splitting them at the segment ``offsets``.

    Return the run starts, the run ends and the index of each segment's first run.
    """
    padded = np.concatenate([[False], mask, [False]])
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & after)
    return (
        starts,
        np.flatnonzero(is_boundary & before),
        np.searchsorted(starts, offsets),
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace and return the word spans."""
    data, offsets = text_bytes(texts)
    return WordSpans(data, *find_true_runs(~is_white_space(data), offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64))
    for offset in range(0, SHORT_SPAN_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        hashes[active] = mix(
            hashes[active] ^ (uint64_view[starts[active] + offset] & byte_masks)
        )
    for span in np.flatnonzero(lengths > SHORT_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    return rolling_reduce(
        hashes, width, lambda left, right: mix(left * GOLDEN_RATIO + right)
    )


def valid_window_starts(
    word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of windows that fit within one text, and their per-text offsets."""
    offsets = lengths_to_offsets(np.maximum(np.diff(word_offsets) - width + 1, 0))
    return (
        np.repeat(word_offsets[:-1], np.diff(offsets)) + segment_positions(offsets),
        offsets,
    )


def shingle_bags(texts: pa.Array, width: int) -> TermBags:
    """Count the shingles of ``width`` words in each text. Shorter texts yield a single shingle."""
    words = split_words(texts)
    pad_lengths = np.maximum(width - np.diff(words.first), 0)
    padded = np.insert(words.hashes(), np.repeat(words.first[1:], pad_lengths), 0)
    starts, offsets = valid_window_starts(
        words.first + lengths_to_offsets(pad_lengths), width
    )
    terms = window_hashes(padded, width)[starts]
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        terms[start:end].sort()
    is_run_start = np.ones(len(terms) + 1, bool)
    is_run_start[1:-1] = terms[1:] != terms[:-1]
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return TermBags(
        terms[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )
