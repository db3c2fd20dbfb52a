"""Node classification from each node's own features and those of its out-neighbours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellweave.operators.cells import transpose
from cellweave.operators.dense import times_vector
from cellweave.operators.multiply import multiply
from cellweave.plans.lineage import materialize
from cellweave.plans.skew import lookup_join


def classify(
    graph: DataFrame,
    features: DataFrame,
    labels: DataFrame,
    neighbour_weight: float = 2.0,
) -> DataFrame:
    """Train on ``labels`` and return ``(node, predicted)`` for every node of ``graph``.

    The model is multinomial naive Bayes, trained with one matrix product: the transposed features
    times the labels. A node is scored on its own row of ``features`` plus ``neighbour_weight``
    times its row of ``graph * features``, normalised by its total absolute edge weight. Scores are
    linear in the features, so the neighbours' scores are aggregated instead of their features.

    Scores are a sparse node-by-class matrix, so any number of classes is supported. Each node gets
    the highest-scoring class overall, even if it shares no feature with that class. Without any
    features, the prediction is the majority class.
    """
    endpoints = graph.selectExpr("stack(2, i, abs(double(v)), j, 0D) as (i, weight)")
    nodes = materialize(endpoints.groupBy("i").agg(F.sum("weight").alias("weight")))
    labelled = labels.where(F.col("label").isNotNull()).join(nodes, "i", "left_semi")
    membership = materialize(labelled.selectExpr("i", "label as j", "1D as v"))
    class_sizes = membership.groupBy("j").agg(F.count("*").alias("members"))
    majority_class = class_sizes.orderBy(F.desc("members"), "j").first()
    if majority_class is None:
        if not nodes.isEmpty():
            raise ValueError("no node has a label to learn from")
        return labelled.selectExpr("i as node", "label as predicted")

    neighbours = lookup_join(graph.where("v != 0"), nodes, "i").select(
        "i", "j", (neighbour_weight * F.col("v") / F.col("weight")).alias("v")
    )
    adjacency = materialize(
        neighbours.unionByName(nodes.selectExpr("i", "i as j", "1D as v"))
    )
    scores = _class_scores(adjacency, materialize(features), membership, class_sizes)
    # Compare in single precision so that rounding from the summation order does not break ties.
    best = scores.groupBy("i").agg(F.expr("min_by(j, (-float(score), j)) as best"))
    predicted = F.coalesce("best", F.lit(majority_class.j)).alias("predicted")
    return nodes.join(best, "i", "left").select(F.col("i").alias("node"), predicted)


def _class_scores(
    adjacency: DataFrame,
    features: DataFrame,
    membership: DataFrame,
    class_sizes: DataFrame,
) -> DataFrame:
    """Return ``(i, j, score)``, the unnormalised log probability of class ``j`` for node ``i``.

    With add-one smoothing, a feature's weight is ``ln(count + 1) - ln(class total)``. The first
    term is zero for zero counts, and the second needs only the sum of a node's features. A class
    is pruned for a node only if it cannot have the highest score.
    """
    counts = multiply(transpose(features), membership).withColumn(
        "v", F.expr("greatest(v, 0)")
    )
    counts = materialize(counts)
    vocab_size = counts.select("i").distinct().count()
    totals = class_sizes.join(
        counts.groupBy("j").agg(F.sum("v").alias("total")), "j", "left"
    )
    classes = materialize(
        totals.withColumn("total", F.expr("coalesce(total, 0)") + vocab_size)
    )
    evidence = materialize(multiply(features, counts.withColumn("v", F.log1p("v"))))
    row_sums = times_vector(
        adjacency, features.groupBy("i").agg(F.expr("sum(double(v)) as x"))
    )
    row_sums = materialize(row_sums)

    scores = materialize(multiply(adjacency, evidence))
    candidates = scores.unionByName(
        _baseline_class_candidates(scores, row_sums, classes)
    )
    candidates = materialize(candidates.groupBy("i", "j").agg(F.sum("v").alias("v")))
    joined = lookup_join(lookup_join(candidates, row_sums, "i"), classes, "j")
    # Totals are zero only if no labelled node has a feature; the score then reduces to the prior.
    return joined.selectExpr(
        "i", "j", "ln(members) + v - y * ln(greatest(total, 1)) as score"
    )


def _baseline_class_candidates(
    scores: DataFrame, row_sums: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return zero cells ``(i, j, v)`` for classes that can rank first on the baseline score alone.

    The baseline is ``ln(members) - y * ln(total)``. Among classes of equal size, its ordering
    depends only on the sign of ``y``. A node's candidates are the top class of each size, plus one
    more per negative cell that it has in ``scores``, since each can demote a top-ranked class.
    ``n`` labels give fewer than ``sqrt(2 * n)`` distinct class sizes.
    """
    signed = classes.withColumn("sign", F.expr("explode(array(-1, 0, 1))"))
    window = Window.partitionBy("sign", "members").orderBy(F.expr("sign * total"), "j")
    ranked = materialize(
        signed.select("sign", F.row_number().over(window).alias("place"), "j")
    )
    negative_counts = (
        scores.where("v < 0").groupBy("i").agg(F.expr("int(count(*)) as setbacks"))
    )
    candidate_ranks = row_sums.join(negative_counts, "i", "left").selectExpr(
        "i",
        "int(sign(y)) as sign",
        "explode(sequence(1, 1 + coalesce(setbacks, 0))) as place",
    )
    return lookup_join(candidate_ranks, ranked, ["sign", "place"]).selectExpr(
        "i", "j", "0D as v"
    )
