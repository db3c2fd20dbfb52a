"""Exact similarity join on shingle multisets, without an all-pairs comparison within groups.

``bags`` is a ``(node, shingles)`` table in which each occurrence of a shingle is encoded as a
distinct element, so multiset overlap is the size of a set intersection. Two nodes *match* if their
weighted Jaccard similarity is at least the threshold. ``labels`` is a ``(node, label)`` table in
which nodes with the same label are already known to be connected. A node missing from it uses its
own id as its label.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellweave.plans.lineage import materialize
from cellweave.plans.skew import salted_join, lookup_join

# Bounds are widened by this many shingles, so that rounding cannot exclude a pair at the threshold.
ROUNDING_TOLERANCE = 1e-6


def verify_pairs(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs ``(i, j)`` that meet the threshold. ``pairs`` may be skewed on ``j``."""
    with_right_bag = lookup_join(
        pairs, bags.selectExpr("node as j", "shingles as theirs"), "j"
    )
    with_both_bags = with_right_bag.join(
        bags.selectExpr("node as i", "shingles as ours").hint("merge"), "i"
    )
    # Use a generator so the overlap is computed once, even though the filter references it twice.
    overlaps = with_both_bags.selectExpr(
        "i",
        "j",
        "size(ours) + size(theirs) as total",
        "explode(array(size(array_intersect(ours, theirs)))) as shared",
    )
    return overlaps.where(F.expr("shared / (total - shared)") >= threshold).select(
        "i", "j"
    )


def with_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``label`` of each ``node``, defaulting to the node id."""
    labeled = members.join(labels.hint("merge"), "node", "left")
    return labeled.withColumn("label", F.coalesce("label", "node"))


def prefix_filter_buckets(bags: DataFrame, threshold: float) -> DataFrame:
    """Return ``(bucket, node, need, slack, pivot)`` rows where every matching pair shares a bucket.

    Implements the prefix and positional filters of Xiao et al. (2008). Two nodes match if their
    overlap is at least the sum of their ``need`` values. With shingles ordered by increasing
    frequency, that many must remain in both bags from the first shared shingle onwards, so each
    node's ``slack`` must be at least the other's ``need``. Boilerplate sorts last, so it creates no
    bucket for otherwise different texts. A bucket's ``pivot`` is the member with the largest
    ``slack - need``, which is the most likely to match.
    """
    postings = bags.selectExpr(
        "node", "size(shingles) as size", "explode(shingles) as bucket"
    )
    shared_shingles = materialize(postings.groupBy("bucket").count().where("count > 1"))
    remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    )
    overlap_bound = F.col("size") * (threshold / (1 + threshold)) - ROUNDING_TOLERANCE
    prefixes = materialize(
        lookup_join(postings, shared_shingles, "bucket")
        .withColumn("remaining", remaining)
        .where(F.col("remaining") >= F.col("size") * threshold - ROUNDING_TOLERANCE)
        .select(
            "bucket",
            "node",
            overlap_bound.alias("need"),
            (F.col("remaining") - overlap_bound).alias("slack"),
        )
    )
    bucket_stats = materialize(
        prefixes.groupBy("bucket")
        .agg(
            F.min("need").alias("least_need"),
            F.max("slack").alias("most_slack"),
            F.expr("max_by(node, (slack - need, node)) as pivot"),
            F.count("*").alias("members"),
        )
        .where("members > 1")
    )
    members = lookup_join(prefixes, bucket_stats, "bucket")
    candidates = members.where("slack >= least_need and need <= most_slack")
    return materialize(candidates.select("bucket", "node", "need", "slack", "pivot"))


def find_candidate_pairs(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the pairs ``(i, j)`` from ``prefix_filter_buckets`` that could merge two components.

    At least one node in each pair is outside the bucket's most common label, so the members of a
    large near-duplicate cluster are never paired with each other.
    """
    labeled = materialize(with_labels(members, labels).drop("pivot"))
    multi_label_buckets = materialize(
        labeled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(F.max_by("label", "count").alias("main"), F.count("*").alias("labels"))
        .where("labels > 1")
    )
    unresolved = materialize(lookup_join(labeled, multi_label_buckets, "bucket"))
    minority_members = unresolved.where("label != main").selectExpr(
        "bucket", "node as i", "label as own", "need as own_need", "slack as own_slack"
    )
    return (
        salted_join(
            minority_members, unresolved.withColumnRenamed("node", "j"), ["bucket"]
        )
        .where(
            "(label = main or label < own) and slack >= own_need and own_slack >= need"
        )
        .select("i", "j")
        .distinct()
    )
