"""Multilevel coarsening of a square matrix by aggregating strongly coupled indices."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.graph.components import weakly_connected_components
from cellweave.graph.edges import with_endpoint_values
from cellweave.operators.cells import symmetrize, sum_cells
from cellweave.plans.lineage import materialize, materialize_with_metrics
from cellweave.plans.stacking import union_with_label
from cellweave.session import enforce_overflow_checks
from cellweave.sources.files import require_paths_absent


def build_hierarchy(cells: DataFrame, folder: str) -> DataFrame:
    """Write all coarsened levels to a new folder and return their cells ``(level, i, j, v)``.

    Each index links to its strongest neighbour, and each connected component becomes a group
    identified by its smallest index. A level's cells are the sums per pair of groups. Each level at
    least halves the number of indices with a neighbour, and coarsening stops when none remain.
    ``level-<n>/cells`` holds a level's cells, and ``level-<n>/groups`` maps each index ``i`` of the
    previous level to its ``group``.
    """
    spark = cells.sparkSession
    enforce_overflow_checks(spark)
    require_paths_absent(spark, folder)

    def write_and_reload(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(f"{folder}/{path}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{path}")

    cells = materialize(cells.select("i", "j", "v"))
    levels = {0: cells.limit(0)}
    for level in itertools.count(1):
        strongest_neighbors, metrics = materialize_with_metrics(
            _find_strongest_neighbors(cells), linked=F.max("v")
        )
        if not metrics["linked"]:
            return union_with_label(levels, "level")
        groups = weakly_connected_components(strongest_neighbors).selectExpr(
            "node as i", "component as group"
        )
        cells_with_groups = with_endpoint_values(
            cells, write_and_reload(groups, f"level-{level}/groups"), "group"
        )
        coarse_cells = sum_cells(
            cells_with_groups.selectExpr("i_group as i", "j_group as j", "v")
        )
        cells = levels[level] = write_and_reload(coarse_cells, f"level-{level}/cells")


def _find_strongest_neighbors(cells: DataFrame) -> DataFrame:
    """Return the strongest neighbour ``j`` of each index ``i``; ``v`` is 1 if it has one, else 0."""
    strengths = cells.selectExpr(
        "i", "j", "if(i = j, 0, abs(cast(v as decimal(19, 0)))) as v"
    )
    by_index = sum_cells(symmetrize(strengths)).groupBy("i")
    return by_index.agg(
        F.expr("min_by(j, (-v, j)) as j"), F.expr("int(max(v) > 0) as v")
    )
