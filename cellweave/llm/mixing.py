"""Temperature sampling: allocate a token budget across sources and fill it with shuffled blocks.

A source's weight is its token share raised to an exponent: 1 preserves the natural distribution and
0 weights all sources equally. Documents are hashed into blocks, which spreads a large source over
many small keys. Each epoch reads the blocks in a new order until the source's quota is reached.
Per-source and per-block data stays distributed; only aggregates are collected to the driver.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellweave.functions.indices import LONG_MAX, require_positive
from cellweave.functions.vectors import literal_array
from cellweave.llm.columns import row_struct, sanitize_text, words
from cellweave.plans.lineage import materialize, materialize_with_metrics
from cellweave.plans.ordering import add_exclusive_prefix_sum
from cellweave.plans.skew import lookup_join

BLOCK_TOKENS = 2**18
# Each job evaluates all midpoints of this many bisection steps. Four jobs give 1e-6 precision.
HALVINGS_PER_JOB = 5
BISECTION_JOBS = 4
PLACEMENT_COLUMNS = ("epoch", "block", "progress")


@dataclass(frozen=True)
class MixTarget:
    """Target size and source distribution of a mixture.

    ``budget`` is the maximum number of tokens and defaults to the input's token count.
    ``entropy_bits`` is the target entropy of the source weights. By default it is interpolated from
    the natural entropy towards the uniform entropy by the fraction ``flatten``. Flattening is
    limited so that no source is read more than ``max_epochs`` times.
    """

    budget: int | None = None
    entropy_bits: float | None = None
    flatten: float = 0.75
    max_epochs: float = 4.0

    def __post_init__(self) -> None:
        if self.budget is not None:
            require_positive(budget=self.budget)
        if not 0 <= self.flatten <= 1 or self.max_epochs <= 0:
            raise ValueError(
                "flatten must lie in [0, 1], and max_epochs must be positive"
            )


def compute_source_weights(
    docs: DataFrame, target: MixTarget = MixTarget(), token_count: Column | None = None
) -> DataFrame:
    """Return ``(source, tokens, exponent, weight, quota)`` for each source that has tokens."""
    weights = _compute_weights(_get_token_counts(docs, token_count, seed=0), target)
    return weights.select(F.get("source", 0).alias("source"), *weights.columns[1:])


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
    with_placement: bool = True,
) -> DataFrame:
    """Resample ``docs`` to the target mixture, emitting a row each time it is read.

    ``with_placement`` adds ``epoch``, ``block`` and ``progress``, the fraction of the source's
    quota consumed before the block. Ordering by ``progress`` interleaves the sources evenly.
    ``token_count`` gives the number of tokens in a row and defaults to its word count.

    Texts are never truncated, so a source may fall short of its quota by one document. Rows with
    the same id and text are selected or skipped together. Null is treated as a separate source.
    Null and empty texts use no quota and are sampled with their block, but sources with no tokens
    are dropped. Raises ``ValueError`` if the budget exceeds ``max_epochs`` passes over the input.
    """
    require_positive(block_tokens=block_tokens)
    doc_sizes = materialize(_get_token_counts(docs, token_count, seed))
    sources = materialize(
        _compute_weights(doc_sizes, target).selectExpr(
            "source",
            "quota",
            f"(tokens - 1) div {block_tokens} + 1 as blocks",
            "int(greatest(quota - 1, 0) div tokens) as last_epoch",
        )
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        return lookup_join(df, sources, "source").withColumn(
            "block", F.pmod("draw", "blocks")
        )

    schedule = _schedule_block_reads(assign_blocks(doc_sizes), seed)
    placement_cols = PLACEMENT_COLUMNS if with_placement else ()
    rows = docs.drop(*placement_cols).select(row_struct(), *_sampling_keys(seed))
    mixed = lookup_join(assign_blocks(rows), schedule, ["source", "block"]).where(
        "draw <= last_draw"
    )
    return mixed.select("row.*", *placement_cols)


def _sampling_keys(seed: int) -> list[Column]:
    """Return the source, wrapped in an array for null-safe joins, and a pseudorandom sort key."""
    sort_key = F.xxhash64(F.lit(seed), "doc_id", sanitize_text())
    return [F.array("source").alias("source"), sort_key.alias("draw")]


def _get_token_counts(
    docs: DataFrame, token_count: Column | None, seed: int
) -> DataFrame:
    raw_count = F.size(words(sanitize_text())) if token_count is None else token_count
    non_null_count = F.greatest(raw_count.cast("bigint"), F.lit(0))
    return docs.select(*_sampling_keys(seed), non_null_count.alias("tokens"))


def _compute_weights(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    sources, metrics = materialize_with_metrics(
        doc_sizes.groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
        .where("tokens > 0"),
        total=F.sum("tokens"),
    )
    budget = target.budget or metrics["total"] or 0
    exponent, scale = 1.0, 1.0
    if metrics["rows"]:
        if budget > target.max_epochs * metrics["total"]:
            raise ValueError(
                f"{budget} tokens need more than {target.max_epochs} epochs"
            )
        exponent, scale = _bisect_exponent(sources, target, budget)
    weight = F.pow("tokens", F.lit(exponent)) / scale
    # The epsilon prevents floating-point error from rounding an integer quota down.
    quota = F.floor(weight * budget + 1e-6)
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    sources: DataFrame, target: MixTarget, budget: int
) -> tuple[float, float]:
    """Return the lowest exponent within the entropy and epoch limits, and its normalizing constant.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    """
    low, high, max_entropy = 0.0, 1.0, target.entropy_bits
    steps = 2**HALVINGS_PER_JOB
    for _ in range(BISECTION_JOBS):
        exponents = literal_array(
            low + (high - low) * step / steps for step in range(steps + 1)
        )
        trials = sorted(
            sources.withColumn("exponent", F.explode(exponents))
            .withColumn("power", F.pow("tokens", "exponent"))
            .groupBy("exponent")
            .agg(
                F.expr("sum(power) as scale"),
                F.expr(
                    "log2(sum(power)) - sum(power * log2(power)) / sum(power) as entropy"
                ),
                F.expr(f"{budget} * max(power / tokens) / sum(power) as epochs"),
            )
            .collect()
        )
        if max_entropy is None:
            max_entropy = trials[-1].entropy + target.flatten * (
                trials[0].entropy - trials[-1].entropy
            )
        exceeds_limits = [
            trial.epochs > target.max_epochs
            or (
                trial.entropy > max_entropy
                and not math.isclose(trial.entropy, max_entropy, rel_tol=1e-13)
            )
            for trial in trials[:-1]
        ]
        best_idx = [*exceeds_limits, False].index(False)
        if best_idx == 0:
            break
        low, high = trials[best_idx - 1].exponent, trials[best_idx].exponent
    return trials[best_idx].exponent, trials[best_idx].scale


def _schedule_block_reads(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return one ``(source, block, epoch, progress, last_draw)`` row per block read."""
    blocks = materialize(
        doc_sizes.groupBy("source", "block", "quota", "last_epoch")
        .agg(F.sum("tokens").alias("tokens"))
        .selectExpr(
            "source",
            "block",
            "quota",
            "tokens",
            "explode(sequence(0, last_epoch)) epoch",
        )
    )
    sort_keys = [
        "source",
        "epoch",
        F.xxhash64(F.lit(seed), "source", "epoch", "block"),
        "block",
    ]
    prefix_sums, _ = add_exclusive_prefix_sum(
        blocks, sort_keys, F.col("tokens"), "before"
    )
    source_offsets = materialize(
        prefix_sums.groupBy("source").agg(F.min("before").alias("start"))
    )
    reads = materialize(
        lookup_join(prefix_sums, source_offsets, "source")
        .withColumn("room", F.expr("quota - (before - start)"))
        .withColumn("progress", F.expr("(before - start) / greatest(quota, 1)"))
        .where("room >= 0")
    )

    # Only the block that crosses a source's quota needs a per-document running total.
    read_cols = ["source", "block", "epoch", "progress"]
    boundary_blocks = reads.where("tokens > room").select(*read_cols, "room")
    boundary_docs = (
        lookup_join(doc_sizes, boundary_blocks, ["source", "block"])
        .groupBy(*read_cols, "room", "draw")
        .sum("tokens")
    )
    running_total = F.sum("sum(tokens)").over(
        Window.partitionBy("source", "block").orderBy("draw")
    )
    within_quota = boundary_docs.withColumn("spent", running_total).where(
        "spent <= room"
    )
    partial_reads = within_quota.groupBy(*read_cols).agg(
        F.max("draw").alias("last_draw")
    )
    full_reads = reads.where("tokens <= room").select(
        *read_cols, F.lit(LONG_MAX).alias("last_draw")
    )
    return materialize(full_reads.unionByName(partial_reads))
