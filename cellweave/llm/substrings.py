"""Exact substring deduplication: remove every long word sequence that repeats in a corpus.

Text is matched against suffix automata built from reference shards, and maximal matches are
removed. The corpus is matched against itself, so comparing all text with every shard would be
quadratic. Anchors (minimizers) route each span of text to the shard it must be compared with:

1. A window's *anchor* is its minimum n-gram hash, so identical windows have the same anchor.
   Consecutive windows with the same anchor form a *passage*. A passage with a unique anchor
   cannot contain a duplicate and is filtered out.
2. All passages of a non-hot anchor are shuffled to one small shard, whose automaton is built
   within the task.
3. A *hot* anchor would cause skew. Its distinct passages are distributed across all tasks, and a
   size-bounded automaton of the most frequent ones is broadcast.
4. Hot-anchor windows that remain unmatched are counted individually by 128-bit digest.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.indices import require_positive
from cellweave.llm import hashing
from cellweave.llm.batches import ColumnBatch, map_chunks, map_partitions
from cellweave.llm.columns import (
    digest,
    join_by_key,
    row_key,
    eager_shuffle_cleanup,
    sanitize_text,
)
from cellweave.llm.suffix_automaton import SuffixAutomaton
from cellweave.plans.lineage import materialize, materialize_with_cleanup
from cellweave.plans.sizing import task_count
from cellweave.plans.skew import lookup_join

MIN_WORDS = 35
# An anchor with more passages than this is treated as a hot key.
CROWD = 256
# A shard is flushed at the next anchor boundary once it has this many passages.
SHARD_PASSAGES = 512
# A passage is broadcast if its share of hot-anchor passages exceeds 1 / BROADCAST_PASSAGES, so
# fewer than this many qualify. With the per-passage size limit, that is at most 4 MiB of text.
BROADCAST_PASSAGES = 2048
BROADCAST_PASSAGE_BYTES = 2048

SPANS = "array<struct<start: int, end: int>>"

# Maps each distinct passage of one anchor to its ``(key, start)`` locations.
PassagesByAnchor = dict[bytes, list[tuple[bytes, int]]]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, crowd: int = CROWD
) -> DataFrame:
    """Remove repeated passages and return ``(doc_id, n_words, n_removed, spans, text)`` per row.

    A word is removed if it is in a window of ``min_words`` words that also occurs at another
    position in any document. All occurrences are removed, including the first. ``spans`` holds the
    maximal removed ranges as zero-based, end-exclusive word offsets. ``text`` is the remaining text
    with its whitespace preserved. Nothing is removed from null, empty or short texts, and duplicate
    rows count as repeats of each other. Runtime is linear in the text length. ``crowd`` is the
    hot-anchor threshold; it affects how work is distributed, not the result.
    """
    require_positive(min_words=min_words, crowd=crowd)
    texts = docs.select("doc_id", row_key().alias("key"), sanitize_text().alias("text"))
    with eager_shuffle_cleanup(docs.sparkSession):
        spans = materialize_with_cleanup(
            lambda: _find_repeated_spans(texts.drop("doc_id"), min_words, crowd)
        )
    schema = (
        f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS}, text string"
    )
    return map_chunks(
        join_by_key(texts, spans, "left").drop("key"), _remove_spans, schema
    )


def _find_repeated_spans(texts: DataFrame, min_words: int, crowd: int) -> DataFrame:
    """Return ``(key, spans)`` for texts that contain repeated spans. The spans may overlap."""
    passages = _find_candidate_passages(texts, min_words)
    is_hot = F.col("occurrences") > crowd
    spans = _match_in_shards(passages.where(~is_hot), min_words).unionByName(
        _match_hot_anchors(passages.where(is_hot), min_words)
    )
    return spans.groupBy("key").agg(F.expr("collect_set((start, end)) as spans"))


def _find_candidate_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return ``(key, start, anchor, occurrences, passage)`` for passages with a repeated anchor."""
    marked = map_chunks(
        texts,
        lambda chunk: {
            "key": chunk["key"],
            "marks": _mark_passages(chunk["text"], min_words),
        },
        "key binary, marks array<struct<start: int, end: int, anchor: bigint>>",
    )
    marks = F.expr("collect_set((start, end, anchor, occurrences)) as marks")
    candidates = materialize(
        _filter_repeated_anchors(materialize(marked)).groupBy("key").agg(marks)
    )
    schema = "key binary, start int, anchor bigint, occurrences bigint, passage binary"
    return materialize(
        map_chunks(join_by_key(texts, candidates), _extract_passages, schema)
    )


def _mark_passages(texts: pa.Array, min_words: int) -> pa.ListArray:
    """Return the ``(start, end, anchor)`` of each passage in each text.

    A passage ends when its anchor n-gram leaves the sliding window. It is therefore shorter than
    two windows, and identical windows within a text always fall in separate passages.
    """
    words = hashing.split_words(texts)
    ngram_size = (min_words + 2) // 3
    ngram_hashes = hashing.window_hashes(words.hashes(), ngram_size).view(np.int64)
    starts, offsets = hashing.valid_window_starts(words.first, min_words)
    anchors = hashing.rolling_reduce(
        ngram_hashes, min_words - ngram_size + 1, np.minimum
    )[starts]

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
        anchors == ngram_hashes[starts]
    )[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    positions = hashing.segment_positions(offsets).astype(np.int32)
    fields = [
        positions[bounds[:-1]],
        positions[bounds[1:] - 1] + min_words,
        anchors[bounds[:-1]],
    ]
    marks = pa.StructArray.from_arrays(fields, ["start", "end", "anchor"])
    return pa.ListArray.from_arrays(np.searchsorted(bounds, offsets), marks)


def _filter_repeated_anchors(marked: DataFrame) -> DataFrame:
    """Explode ``marks``, keep rows whose ``anchor`` repeats, and add its ``occurrences`` count."""
    marks = marked.select("key", F.inline("marks"))
    counts = marks.groupBy("anchor").agg(F.count("*").alias("occurrences"))
    return lookup_join(marks, materialize(counts.where("occurrences > 1")), "anchor")


def _extract_passages(chunk: pa.RecordBatch) -> ColumnBatch:
    words = hashing.split_words(chunk["text"])
    row_indices = chunk["marks"].value_parent_indices().to_numpy()
    start, end, anchor, occurrences = chunk["marks"].flatten().flatten()
    byte_starts = words.begins[words.first[row_indices] + start.to_numpy()].tolist()
    byte_ends = words.ends[words.first[row_indices] + end.to_numpy() - 1].tolist()
    data = words.data.tobytes()
    return {
        "key": chunk["key"].take(row_indices),
        "start": start,
        "anchor": anchor,
        "occurrences": occurrences,
        "passage": [data[low:high] for low, high in zip(byte_starts, byte_ends)],
    }


def _match_in_shards(passages: DataFrame, min_words: int) -> DataFrame:
    """Return the repeated spans ``(key, start, end)`` among passages with non-hot anchors."""

    def match_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for shard in _pack_shards(row for chunk in chunks for row in _rows(chunk)):
            if matches := list(_match_shard(shard, min_words)):
                yield dict(zip(("key", "start", "end"), zip(*matches)))

    projected = passages.select("anchor", "passage", "key", "start")
    by_anchor = projected.repartition(
        task_count(passages), "anchor"
    ).sortWithinPartitions("anchor")
    return map_partitions(by_anchor, match_partition, "key binary, start int, end int")


def _pack_shards(rows: Iterable[tuple]) -> Iterator[list[PassagesByAnchor]]:
    """Group rows sorted by anchor into shards, never splitting an anchor across shards."""
    shard, size = [], 0
    for _, anchor_rows in groupby(rows, key=itemgetter(0)):
        shard.append(defaultdict(list))
        for _, passage, key, start in anchor_rows:
            shard[-1][passage].append((key, start))
            size += 1
        if size >= SHARD_PASSAGES:
            yield shard
            shard, size = [], 0
    yield shard


def _match_shard(
    shard: list[PassagesByAnchor], min_words: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the repeated spans ``(key, start, end)`` in a shard.

    A passage with exact duplicates matches in full, so the automaton is built only from anchors
    that have at least one unique passage.
    """
    automaton = SuffixAutomaton(
        (passage.split(), len(locations))
        for group in shard
        if min(map(len, group.values())) == 1
        for passage, locations in group.items()
    )
    for passage, locations in chain.from_iterable(group.items() for group in shard):
        words = passage.split()
        spans = (
            [(0, len(words))]
            if len(locations) > 1
            else automaton.repeated_spans(words, min_words)
        )
        for (key, offset), (start, end) in product(locations, spans):
            yield key, offset + start, offset + end


def _match_hot_anchors(passages: DataFrame, min_words: int) -> DataFrame:
    """Return the repeated spans ``(key, start, end)`` among passages with hot anchors.

    Each distinct passage is matched once, and the result is joined back to all its occurrences.
    """
    passage_counts = materialize(
        passages.groupBy("passage").agg(F.count("*").alias("copies"))
    )
    matches = materialize(
        _match_distinct(passage_counts, min_words)
        .groupBy(F.col("key").alias("digest"))
        .agg(F.expr("collect_set((start, end)) as spans"))
    )
    locations = passages.select("key", "start", digest("passage")).toDF(
        "key", "shift", "digest"
    )
    spans = lookup_join(locations, matches, "digest").select(
        "key", "shift", F.inline("spans")
    )
    return spans.selectExpr("key", "shift + start as start", "shift + end as end")


def _match_distinct(passage_counts: DataFrame, min_words: int) -> DataFrame:
    """Return the repeated spans ``(key, start, end)`` in each ``passage``, keyed by its digest.

    A window that the broadcast automaton does not match is unmatched everywhere it occurs, so
    counting only unmatched windows still finds all its occurrences.
    """
    automaton = _broadcast_automaton(passage_counts)

    def match_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        matched, unmatched = [], []
        for _, passage, count in _rows(chunk):
            words = passage.split()
            spans = automaton.value.repeated_spans(words, min_words)
            matched.append([(0, len(words))] if count > 1 else spans)
            unmatched.append(list(_iter_unmatched_windows(words, spans, min_words)))
        return {"key": chunk["key"], "spans": matched, "marks": unmatched}

    keyed = passage_counts.select(digest("passage").alias("key"), "passage", "copies")
    schema = f"key binary, spans {SPANS}, marks array<struct<start: int, end: int, anchor: binary>>"
    match_results = materialize(map_chunks(keyed, match_chunk, schema))
    repeated_windows = _filter_repeated_anchors(match_results).select(
        "key", "start", "end"
    )
    return match_results.select("key", F.inline("spans")).unionByName(repeated_windows)


def _broadcast_automaton(passage_counts: DataFrame) -> Broadcast[SuffixAutomaton]:
    """Broadcast an automaton of the most frequent passages (fewer than ``BROADCAST_PASSAGES``)."""
    eligible = passage_counts.where(F.length("passage") <= BROADCAST_PASSAGE_BYTES)
    threshold = eligible.agg(F.sum("copies") / BROADCAST_PASSAGES).scalar()
    most_frequent = eligible.where(F.col("copies") > threshold).collect()
    return passage_counts.sparkSession.sparkContext.broadcast(
        SuffixAutomaton(
            (bytes(passage).split(), count) for passage, count in most_frequent
        )
    )


def _iter_unmatched_windows(
    words: list[bytes], spans: list[tuple[int, int]], width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield ``(start, end, digest)`` for each window not fully contained in any of ``spans``."""
    matched_starts = {
        pos for start, end in spans for pos in range(start, end - width + 1)
    }
    for pos in range(len(words) - width + 1):
        if pos not in matched_starts:
            yield pos, pos + width, xxhash.xxh3_128_digest(
                b" ".join(words[pos : pos + width])
            )


def _remove_spans(chunk: pa.RecordBatch) -> ColumnBatch:
    words = hashing.split_words(chunk["text"])
    data, bounds = hashing.text_bytes(chunk["text"])
    coverage_deltas = np.zeros(len(words.begins) + 1, np.int32)
    row_indices = chunk["spans"].value_parent_indices().to_numpy()
    for endpoints, delta in zip(chunk["spans"].flatten().flatten(), (1, -1)):
        np.add.at(
            coverage_deltas, words.first[row_indices] + endpoints.to_numpy(), delta
        )
    starts, ends, span_offsets = hashing.find_true_runs(
        np.cumsum(coverage_deltas)[:-1] > 0, words.first
    )

    byte_starts = words.begins[starts]
    byte_ends = words.ends[ends - 1]
    retained = [
        data[a:b]
        for a, b in zip([0, *byte_ends.tolist()], [*byte_starts.tolist(), len(data)])
    ]
    bytes_removed = hashing.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    doc_starts = words.first[hashing.segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_words": np.diff(words.first),
        "n_removed": np.diff(hashing.lengths_to_offsets(ends - starts)[span_offsets]),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "text": hashing.binary_array(np.concatenate(retained), bounds - bytes_removed),
    }


def _rows(chunk: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*chunk.to_pydict().values())
