"""Linear systems, factorisations and models over the stored matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.learning.classifier import classify
from cellweave.learning.completion import fit_completion
from cellweave.learning.factors import nonnegative_factorisation, top_singular_vectors
from cellweave.learning.solvers import fit_ridge_regression, smooth_over_graph
from cellweave.plans.stacking import union_with_label
from cellweave.queries.inputs import read_dense_vector, matrices, matrix
from cellweave.sources.tables import read_table


def solve_linear_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the dense vector over the graph defined by the square matrix."""
    return smooth_over_graph(
        matrix(spark, data_dir, "square"), read_dense_vector(spark, data_dir)
    )


def sparse_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression weights that predict each row's target from its features."""
    targets = read_table(spark, data_dir, "row_labels")
    return fit_ridge_regression(matrix(spark, data_dir, "features"), targets)


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five singular values and right singular vectors of the left operand."""
    return top_singular_vectors(matrix(spark, data_dir, "left"))


def nonnegative_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column weights of a rank-5 non-negative factorisation of the features."""
    row_factors, col_factors = nonnegative_factorisation(
        matrix(spark, data_dir, "features")
    )
    factors = union_with_label({"row": row_factors, "column": col_factors}, "axis")
    return factors.selectExpr(
        "axis", "i as idx", "posexplode(vals) as (factor, weight)"
    )


def complete_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a 10% holdout of the left operand with a model trained on the remaining cells."""
    cells = matrix(spark, data_dir, "left")
    is_held_out = F.expr("(i % 10 + j % 10) % 10 = 0")
    return fit_completion(cells.where(~is_held_out)).predict(cells.where(is_held_out))


def classify_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for each node of the square matrix, holding out every fifth node's label."""
    graph, features = matrices(spark, data_dir, "square", "features")
    train_labels = read_table(spark, data_dir, "row_labels").where("i % 5 != 0")
    predictions = classify(graph, features, train_labels)
    return predictions.selectExpr("node", "node % 5 = 0 as held_out", "predicted")
