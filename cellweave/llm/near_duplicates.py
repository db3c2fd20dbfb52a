"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Exact duplicates collapse into one node, so their cost does not grow with the number of copies.
2. BagMinHash signatures are split into LSH bands. Nodes that match on a band share a bucket.
3. Each node is verified, by exact multiset overlap, against the bucket pivot it collides with most
   often. This resolves most buckets with one comparison per node.
4. Members of unresolved buckets go through the exact similarity join in ``overlap``, so no edge
   between candidates is lost, and no bucket is capped or expanded into all its pairs.
5. Each connected component of the verified edges is a duplicate class.

With the default bands, the LSH false negative rate is about 1 in 17,000 for a pair at the threshold
and 1 in 4 million at similarity 0.85. Every edge is verified, so there are no false positives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.indices import require_positive
from cellweave.graph.components import weakly_connected_components
from cellweave.llm import hashing
from cellweave.llm.bag_minhash import band_keys, signatures
from cellweave.llm.batches import ColumnBatch, map_chunks
from cellweave.llm.columns import (
    DIGEST_BYTES,
    join_by_key,
    row_key,
    eager_shuffle_cleanup,
    row_struct,
    sanitize_text,
)
from cellweave.llm.overlap import (
    find_candidate_pairs,
    prefix_filter_buckets,
    verify_pairs,
    with_labels,
)
from cellweave.plans.lineage import materialize, materialize_with_cleanup
from cellweave.plans.skew import lookup_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self) -> None:
        require_positive(
            shingle_words=self.shingle_words, bands=self.bands, band_rows=self.band_rows
        )
        if not 0 < self.threshold <= 1:
            raise ValueError(f"threshold must lie in (0, 1], not {self.threshold}")


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size)`` for each input row.

    ``class_id`` is the lowest id in the class, or null if all its ids are null. ``class_size`` is
    its row count, including duplicate rows. A text shorter than a shingle is treated as a single
    shingle, so it only matches the same word sequence. All texts with no words, including nulls,
    form one class. Texts are compared in full, regardless of length.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        labeled = materialize_with_cleanup(lambda: _label_rows(docs, config))
        classes = materialize(
            labeled.groupBy("label").agg(
                F.expr("min(doc_id) class_id"), F.expr("count(*) class_size")
            )
        )
    return lookup_join(labeled, classes, "label").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest-id row in each of the ``near_duplicate_classes``.

    Rows are returned unchanged. Null ids sort last, and ties are broken by the text digest. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        labeled = materialize_with_cleanup(lambda: _label_rows(docs, config))
        canonical_key = F.expr("min_by(key, (doc_id is null, doc_id, key)) as key")
        keys_to_keep = materialize(
            labeled.groupBy("label").agg(canonical_key).select("key")
        )
    distinct_docs = docs.select(row_struct(), row_key().alias("key")).dropDuplicates(
        ["key"]
    )
    return join_by_key(distinct_docs, keys_to_keep, "left_semi").select("row.*")


def _label_rows(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(doc_id, key, label)`` for each row, with one label per duplicate class."""
    texts = docs.select("doc_id", row_key().alias("key"), sanitize_text().alias("text"))
    doc_buckets = materialize(_compute_lsh_buckets(texts, config))
    doc_buckets = doc_buckets.withColumn("digest", F.substring("key", 1, DIGEST_BYTES))
    nodes = materialize(
        doc_buckets.groupBy("digest")
        .agg(F.min("key").alias("key"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _shared_buckets(nodes)
    candidates = _filter_to_members(nodes, members).select("key", "node")
    bags = materialize(
        _compute_shingles(join_by_key(texts, candidates), config.shingle_words)
    )
    labels = _cluster_bucket_members(members, bags, config.threshold)
    digest_labels = materialize(with_labels(nodes, labels).select("digest", "label"))
    return lookup_join(doc_buckets.drop("buckets"), digest_labels, "digest").drop(
        "digest"
    )


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def assign_buckets(chunk: pa.RecordBatch) -> ColumnBatch:
        encoded = chunk["text"].dictionary_encode()
        bags = hashing.shingle_bags(encoded.dictionary, config.shingle_words)
        keys = band_keys(
            signatures(bags, config.bands * config.band_rows), config.bands
        )
        buckets = pa.ListArray.from_arrays(
            config.bands * np.arange(len(keys) + 1), keys.ravel()
        )
        row_buckets = buckets.take(encoded.indices)
        return {"doc_id": chunk["doc_id"], "key": chunk["key"], "buckets": row_buckets}

    return map_chunks(
        texts, assign_buckets, "doc_id bigint, key binary, buckets array<bigint>"
    )


def _compute_shingles(texts: DataFrame, width: int) -> DataFrame:
    def enumerate_occurrences(chunk: pa.RecordBatch) -> ColumnBatch:
        bags = hashing.shingle_bags(chunk["text"], width)
        offsets = hashing.lengths_to_offsets(bags.counts)
        occurrence_ids = np.repeat(bags.terms, bags.counts).view(
            np.int64
        ) + hashing.segment_positions(offsets)
        shingles = pa.ListArray.from_arrays(offsets[bags.first], occurrence_ids)
        return {"node": chunk["node"], "shingles": shingles}

    schema = "node bigint, shingles array<bigint>"
    return map_chunks(texts.select("node", "text"), enumerate_occurrences, schema)


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, pivot)`` for multi-node buckets. The pivot is the lowest node id."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return materialize(
        lookup_join(
            entries, materialize(bucket_stats.where("size > 1").drop("size")), "bucket"
        )
    )


def _cluster_bucket_members(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(node, label)`` for each node with an edge, labeled by connected component."""

    def verify_edges(pairs: DataFrame) -> DataFrame:
        return materialize(verify_pairs(materialize(pairs), bags, threshold))

    collision_counts = _pair_with_pivots(members).groupBy("i", "j").count()
    edges = verify_edges(
        collision_counts.groupBy("i").agg(F.expr("max_by(j, (count, -j)) as j"))
    )

    labeled = with_labels(members, edges.selectExpr("i as node", "j as label"))
    bucket_status = labeled.groupBy("bucket").agg(
        F.expr("min(label) = max(label) as settled")
    )
    unresolved = lookup_join(
        members, materialize(bucket_status.where("not settled")), "bucket"
    )
    prefix_members = prefix_filter_buckets(
        materialize(_filter_to_members(bags, unresolved)), threshold
    )
    edges = edges.unionByName(
        verify_edges(_pair_with_pivots(prefix_members).subtract(edges))
    )

    labels = _label_components(edges)
    cross_edges = verify_edges(find_candidate_pairs(prefix_members, labels))
    return (
        labels
        if cross_edges.isEmpty()
        else _label_components(edges.unionByName(cross_edges))
    )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    return members.where("node != pivot").selectExpr("node as i", "pivot as j")


def _filter_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    return df.join(members.select("node").distinct().hint("merge"), "node", "left_semi")


def _label_components(edges: DataFrame) -> DataFrame:
    components = weakly_connected_components(edges.withColumn("v", F.lit(1)))
    return materialize(components.selectExpr("node", "component as label"))
