"""Size-bounded sharding by extendible hashing, using only Spark SQL functions.

A row's *address* is a leading 1 bit followed by the hash bits of its key. A *shard* id is an
address prefix read as an integer: shard 1 is the root, and shard n splits into 2n and 2n + 1. Only
oversized shards split, so rows in all other shards keep their assignment as the corpus grows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.indices import require_positive
from cellweave.llm.columns import row_struct, sanitize_text
from cellweave.plans.lineage import (
    ResultWithMetrics,
    materialize,
    materialize_with_metrics,
)
from cellweave.plans.skew import lookup_join
from cellweave.sources.files import require_paths_absent

SHARD_BYTES = 64 * 2**20
ADDRESS_BITS = 62
# Extra bits of depth per directory level, beyond what uniformly distributed buckets would need.
SPARE_BITS = 3


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add the columns ``shard``, ``depth`` (shard depth in bits) and ``n_bytes`` (text size).

    Each shard holds at most ``max_bytes`` of UTF-8 text, except that a single oversized text gets
    its own shard. Null and empty texts count as zero bytes, and null is a valid key. Rows with the
    same key share a shard unless they alone exceed the limit, in which case they are split using
    a nondeterministic salt. Empty input produces no shards.
    """
    require_positive(max_bytes=max_bytes)
    rows = docs.drop("shard", "depth", "n_bytes").select(
        row_struct(),
        _extend_prefix(F.lit(1), F.lit(0), F.xxhash64(*key)).alias("address"),
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
    )
    assigned, has_overflow = _assign_shard_prefixes(rows, max_bytes)
    if has_overflow:
        # Generated row ids can differ between task attempts, so materialize them before use.
        salt = F.xxhash64(F.monotonically_increasing_id())
        address = _extend_prefix(F.col("shard"), F.col("depth"), salt).alias("address")
        salted = materialize(
            assigned.where("overflows").select("row", address, "n_bytes")
        )
        assigned = assigned.where("not overflows").unionByName(
            _assign_shard_prefixes(salted, max_bytes)[0]
        )
    return assigned.select("row.*", "shard", "depth", "n_bytes")


def write_shards(
    docs: DataFrame,
    folder: str,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Shard ``docs``, write one Parquet file per shard to a new folder, and read it back."""
    spark = docs.sparkSession
    require_paths_absent(spark, folder)
    sharded = assign_shards(docs, max_bytes, key)
    sharded.repartition("shard").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return spark.read.schema(sharded.schema).parquet(folder)


def _extend_prefix(prefix: Column, depth: Column, hash_col: Column) -> Column:
    """Extend ``prefix`` to a full address using the high bits of ``hash_col``."""
    high_bits = F.call_function(
        "shiftleft", prefix.cast("bigint"), ADDRESS_BITS - depth
    )
    low_bits = F.call_function(
        "shiftright", F.shiftrightunsigned(hash_col, 64 - ADDRESS_BITS), depth
    )
    return high_bits.bitwiseOR(low_bits)


def _assign_shard_prefixes(rows: DataFrame, max_bytes: int) -> tuple[DataFrame, bool]:
    """Return ``rows`` with ``shard``, ``depth`` and ``overflows``, and whether any shard overflows.

    The directory is built from addresses and sizes only. One level is usually enough. Further
    levels cover only oversized slots, so one deep split does not double the whole directory.
    """
    pending, metrics = materialize_with_metrics(
        rows.drop("row"), heaviest=F.sum("n_bytes")
    )
    rows = rows.withColumn("found", F.lit(None))
    depth, has_overflow = 0, False
    while not depth or metrics["heaviest"]:
        split_bits = math.ceil((metrics["heaviest"] or 0) / max_bytes).bit_length()
        min_depth = depth
        depth = min(depth + split_bits + SPARE_BITS, ADDRESS_BITS)
        slot = F.shiftright("address", ADDRESS_BITS - depth)
        pending = pending.withColumn("slot", slot)
        directory, metrics = _build_shard_directory(
            pending, min_depth, depth, max_bytes
        )
        has_overflow |= bool(metrics["overflows"])

        rows = lookup_join(
            rows.withColumn("slot", slot), directory.drop("n_bytes"), "slot", "left"
        )
        rows = rows.withColumn("found", F.coalesce("found", "bucket")).drop("bucket")
        if metrics["heaviest"]:
            oversized = directory.where("bucket is null").select("slot")
            pending = materialize(lookup_join(pending, oversized, "slot", "left_semi"))
    return rows.select("row", "n_bytes", "found.*"), has_overflow


def _build_shard_directory(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> ResultWithMetrics:
    """Map each non-empty ``slot`` to its ``bucket``, the shortest prefix that needs no split.

    A prefix needs no split if it fits in ``max_bytes`` or all its rows share one address. Prefixes
    shorter than ``min_depth`` bits have already been split.
    """
    agg_exprs = [
        "sum(n_bytes) n_bytes",
        "sum(n_rows) n_rows",
        "min(low) low",
        "max(high) high",
    ]
    row_stats = sizes.selectExpr(
        "slot", "n_bytes", "1 n_rows", "address low", "address high"
    )
    slot_stats = materialize(row_stats.groupBy("slot").agg(*map(F.expr, agg_exprs)))
    prefixes = slot_stats.selectExpr(
        "*", f"explode(sequence({min_depth}, {depth})) as depth"
    )
    prefixes = prefixes.selectExpr("*", f"shiftright(slot, {depth} - depth) as shard")
    candidates = materialize(
        prefixes.groupBy("shard")
        .agg(*map(F.expr, agg_exprs))
        .where(f"n_bytes <= {max_bytes} or low = high")
        .selectExpr("shard", f"n_bytes > {max_bytes} and n_rows > 1 as overflows")
    )
    shortest = F.expr(
        "min(struct(depth, shard, overflows)) filter (where overflows is not null)"
    )
    by_slot = lookup_join(prefixes, candidates, "shard", "left").groupBy(
        "slot", "n_bytes"
    )
    return materialize_with_metrics(
        by_slot.agg(shortest.alias("bucket")),
        heaviest=F.expr("max(if(bucket is null, n_bytes, null))"),
        overflows=F.bool_or("bucket.overflows"),
    )
