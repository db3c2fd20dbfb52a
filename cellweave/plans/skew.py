"""Salted joins for skewed data, where a few keys account for most of the input or output rows.

Adaptive query execution splits skewed join partitions by input size, and only when both sides come
directly from a shuffle. In a matrix product, a key's cost is the *product* of its two row counts
and the inputs are usually aggregates, so these joins count keys first and salt the hot ones.

A key is hot when its load exceeds the average load per task. There are therefore fewer hot keys
than tasks, and only those keys are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cellweave.plans.sizing import can_broadcast, is_estimated_broadcastable, task_count

# Salt buckets may hash to the same task, so keep each well below the average task load.
SALT_BUCKETS_PER_TASK = 8
# Inverse sampling rate. A key with enough rows to fill a task is still detectable at this rate.
SAMPLE_ONE_IN = 64
# Assumed fan-out (matches per row) when sizing a many-to-many join stage.
JOIN_GROWTH = 8
# These sampled counts correspond to about 2 rows per key, and 1,000 for the most frequent key.
LOW_DUPLICATION_MEAN_COUNT = 1.01
LOW_DUPLICATION_MAX_COUNT = 16


@dataclass(frozen=True)
class Salting:
    """Salts hot keys on one side of a join and replicates the matching rows on the other.

    ``pieces`` maps each hot key's hash to its number of salt buckets, a power of two. Without hot
    keys, both sides pass through unchanged.
    """

    on: Sequence[str]
    pieces: Mapping[int, int]
    column: str = "_piece"

    @property
    def columns(self) -> list[str]:
        """The salt columns to append to the join keys."""
        return [self.column] if self.pieces else []

    @property
    def is_hot(self) -> Column:
        """A predicate that matches rows with a hot key."""
        return self._piece_count() > 1

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row a salt by hashing its content, so task retries are deterministic."""
        if not self.pieces:
            return df
        salt = F.pmod(
            F.xxhash64(*_row_identity_columns(df, self.on)), self._piece_count()
        )
        return df.withColumn(self.column, salt.cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets for its key."""
        if not self.pieces:
            return df
        salts = F.sequence(F.lit(0), self._piece_count() - 1)
        return df.withColumn(self.column, F.explode(salts))

    def _piece_count(self) -> Column:
        keys_by_count = defaultdict(list)
        for key, count in sorted(self.pieces.items()):
            keys_by_count[count].append(key)
        key = F.xxhash64(*self.on)
        bucket_counts = [
            F.when(key.isin(keys), count) for count, keys in keys_by_count.items()
        ]
        return F.coalesce(*bucket_counts, F.lit(1))


def _row_identity_columns(df: DataFrame, on: Sequence[str]) -> list[str]:
    """Return the keys plus the other matrix indices, or all hashable columns if there are none.

    Indices are preferred because a filter on them can be pushed down through the cell aggregation
    to the scan.
    """
    index_cols = [
        name for name in df.columns if name in ("i", "j", "k") and name not in on
    ]
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    return [*on, *index_cols] if index_cols else hashable_cols


def _find_hot_keys(key_loads: DataFrame, num_tasks: int) -> list[tuple[Row, int]]:
    """Return ``(row, salt_bits)`` for each hot key, which needs ``2**salt_bits`` salt buckets.

    The total load is computed first from the same shuffle, so only hot keys reach the driver.
    """
    task_load = key_loads.agg(F.sum("load") / num_tasks).scalar()
    hot = (
        key_loads.withColumn("shares", F.col("load") / task_load)
        .where("shares > 1")
        .collect()
    )
    return [(row, int(SALT_BUCKETS_PER_TASK * row.shares).bit_length()) for row in hot]


def salt_hot_keys(df: DataFrame, on: Sequence[str], num_tasks: int) -> Salting:
    """Build a salting plan for keys with enough rows to overload a task.

    Key counts come from a sample, which affects only partitioning, never which rows are kept.
    """
    return salt_by_load(sample_rows(df, on), on, F.lit(1), num_tasks)


def sample_rows(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a hash-based sample of about one in ``SAMPLE_ONE_IN`` rows for counting keys."""
    return df.where(F.hash(*_row_identity_columns(df, on)) % SAMPLE_ONE_IN == 0)


def salt_by_load(
    df: DataFrame, on: Sequence[str], load: Column, num_tasks: int
) -> Salting:
    """Build a salting plan for keys whose total ``load`` exceeds the average load per task."""
    key_loads = df.groupBy(F.xxhash64(*on).alias("key")).agg(F.sum(load).alias("load"))
    return Salting(
        on, {row.key: 2**bits for row, bits in _find_hot_keys(key_loads, num_tasks)}
    )


def has_hot_key(df: DataFrame, on: Sequence[str]) -> bool:
    """Check for a hot key using a random sample, so duplicate rows are sampled independently."""
    return bool(_find_hot_keys(_sampled_counts(df, on), task_count(df)))


def has_low_key_duplication(df: DataFrame, on: Sequence[str]) -> bool:
    """Check whether a sample has too few rows per key to benefit from map-side aggregation."""
    is_low = (F.avg("load") <= LOW_DUPLICATION_MEAN_COUNT) & (
        F.max("load") <= LOW_DUPLICATION_MAX_COUNT
    )
    return _sampled_counts(df, on).agg(F.coalesce(is_low, F.lit(True))).first()[0]


def _sampled_counts(df: DataFrame, on: Sequence[str]) -> DataFrame:
    return (
        df.sample(1 / SAMPLE_ONE_IN, seed=0)
        .groupBy(*on)
        .agg(F.count("*").alias("load"))
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise, ``df`` is evaluated an extra
    time to find and salt its hot keys. Duplicate rows get the same salt, so aggregate them first.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _require_same_key_types(df, lookup_df, keys)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if is_estimated_broadcastable(lookup_df):
        # Force a sort-merge join: there are too many rows, but Spark would broadcast by estimate.
        lookup_df = lookup_df.hint("merge")
    salting = salt_hot_keys(df, keys, task_count(df))
    joined = salting.split(df).join(
        salting.replicate(lookup_df), keys + salting.columns, how
    )
    return joined.drop(*salting.columns)


def repartition_with_salt(
    df: DataFrame, key: str, origin: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key``, salting hot keys to spread them across several partitions.

    Partial aggregation is ineffective when a key's rows are scattered. If the aggregation buffers
    are much wider than the input rows, it is cheaper to repartition first. If ``df`` comes from a
    lookup join, pass the join's input as ``origin`` to count keys without running the join.
    """
    origin = df if origin is None else origin
    tasks = task_count(df)
    salting = (
        Salting([key], {})
        if can_broadcast(origin)
        else salt_hot_keys(origin, [key], tasks)
    )
    return (
        salting.split(df)
        .repartition(tasks, key, *salting.columns)
        .drop(*salting.columns)
    )


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many sort-merge inner join, salting hot keys to balance task load."""
    left, right, keys = prepare_salted_join(left, right, on)
    return left.join(right.hint("merge"), keys).drop(*keys[len(on) :])


def prepare_salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both repartitioned sides of a ``salted_join`` and its keys: ``on``, then any salts.

    A hot key produces the Cartesian product of its left and right rows. To minimize replication,
    the side with more rows per salt bucket has its bucket count doubled until the buckets are
    small enough. Both sides are evaluated an extra time to count their keys.
    """
    _require_same_key_types(left, right, on)
    tasks = task_count(left, right, growth=JOIN_GROWTH)
    left_buckets, right_buckets = {}, {}
    for row, salt_bits in _find_hot_keys(_join_load_per_key(left, right, on), tasks):
        for _ in range(salt_bits):
            left_bucket_size = row.left_rows / left_buckets.get(row.key, 1)
            right_bucket_size = row.right_rows / right_buckets.get(row.key, 1)
            to_split = (
                left_buckets if left_bucket_size >= right_bucket_size else right_buckets
            )
            to_split[row.key] = 2 * to_split.get(row.key, 1)

    left_salting = Salting(on, left_buckets, "_left_piece")
    right_salting = Salting(on, right_buckets, "_right_piece")
    salt_cols = left_salting.columns + right_salting.columns
    left = right_salting.replicate(left_salting.split(left)).repartition(
        tasks, *on, *salt_cols
    )
    right = left_salting.replicate(right_salting.split(right)).repartition(
        tasks, *on, *salt_cols
    )
    return left, right, [*on, *salt_cols]


def _join_load_per_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return each key's left and right row counts and its join load (input plus output rows)."""
    key = F.xxhash64(*on).alias("key")
    tagged = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    counts = tagged.groupBy("key").agg(
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
    )
    return counts.selectExpr(
        "*", "double(left_rows) * right_rows + left_rows + right_rows as load"
    )


def _require_same_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> None:
    """Raise ``TypeError`` if the join key types differ.

    Equal values of different types hash differently, so their salts would not match.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in on:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is {left_types[key]} against {right_types[key]}"
            )
