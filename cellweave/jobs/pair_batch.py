"""Multiply a batch of independent matrix pairs, quarantining the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.operators.pairs import screen_pairs, multiply_pairs
from cellweave.plans.lineage import materialize


def run_pair_batch(shapes: DataFrame, entries: DataFrame, quarantine: str) -> DataFrame:
    """Multiply the valid pairs and write the rest to ``quarantine`` as ``(pair_id, reason)``."""
    validation_results = materialize(screen_pairs(shapes, entries))
    rejected_pairs = validation_results.where(F.col("reason").isNotNull()).select(
        "pair_id", "reason"
    )
    rejected_pairs.write.parquet(quarantine)
    return multiply_pairs(validation_results, entries)
