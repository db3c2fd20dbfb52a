"""Benchmarks of the multiplication strategies on real operands."""

import math
import time
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.operators.multiply import STRATEGIES, validate_strategy, plan_product
from cellweave.plans.lineage import materialize
from cellweave.session import bind_to_isolated_session, own_session

TRIAL_SCHEMA = (
    "strategy string, blocks int, plan string, pieces int, seconds double, shuffled_rows bigint,"
    " shuffled_bytes bigint, broadcast_rows bigint, cells bigint, checksum bigint"
)
# Without this, shuffle files stay on disk until the JVM garbage-collects their plan.
TRIAL_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}


def benchmark_strategies(
    left: DataFrame, right: DataFrame, block_counts: Sequence[int] | None = None
) -> DataFrame:
    """Run every strategy at every block count sequentially and report metrics for each trial.

    The default counts are three perfect squares from the cluster's core count upwards. They do not
    scale with operand size, since per-block replication would then grow quadratically; heavy blocks
    are split instead. Each strategy is forced: ``plan`` names what ran, and ``pieces`` is the block
    count after splitting. ``outer_product`` has no blocks and runs once, with null for both counts.
    Only one trial's shuffle files are on disk at a time.

    The operands are materialized first, so the metrics cover only the multiplication. Row and byte
    counts come from Spark's runtime metrics. Matching ``cells`` and ``checksum`` values show that
    all trials computed the same product.
    """
    spark = left.sparkSession
    left, right = materialize(left), materialize(right)
    if block_counts is None:
        side = max(math.ceil(math.sqrt(spark.sparkContext.defaultParallelism)), 2)
        block_counts = [(side * half_steps // 2) ** 2 for half_steps in (2, 3, 4)]
    block_configs = [
        (strategy, blocks) for blocks in block_counts for strategy in STRATEGIES[1:]
    ]
    for strategy, blocks in block_configs:
        validate_strategy(strategy, blocks)
    with own_session(spark, TRIAL_SETTINGS):
        trials = [
            _trial(left, right, *config)
            for config in [(STRATEGIES[0], None), *block_configs]
        ]
    return spark.createDataFrame(trials, TRIAL_SCHEMA)


def _trial(
    left: DataFrame, right: DataFrame, strategy: str, blocks: int | None
) -> tuple:
    start_time = time.perf_counter()
    product, plan, num_splits = plan_product(
        left, right, strategy, blocks or 1, insist=True
    )
    summary = bind_to_isolated_session(
        product.agg(F.count("*"), F.bit_xor(F.xxhash64("i", "j", "v")))
    )
    ((cell_count, checksum),) = summary.collect()
    elapsed_seconds = time.perf_counter() - start_time

    nodes = list(iter_plan_nodes(summary._jdf.queryExecution().executedPlan()))

    def sum_metric(operator: str, metric: str) -> int:
        matching = (node for node in nodes if node.nodeName() == operator)
        return sum(node.metrics().apply(metric).value() for node in matching)

    return (
        strategy,
        blocks,
        plan,
        num_splits,
        elapsed_seconds,
        sum_metric("Exchange", "shuffleRecordsWritten"),
        sum_metric("Exchange", "shuffleBytesWritten"),
        sum_metric("BroadcastExchange", "numOutputRows"),
        cell_count,
        checksum,
    )


def iter_plan_nodes(node: JavaObject) -> Iterator[JavaObject]:
    """Yield the operators of an executed plan, including those inside adaptive query stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from iter_plan_nodes(children.apply(index))
