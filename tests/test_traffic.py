"""Tests for shuffle volume, storage, per-task memory and correctness with large operands."""

import random
import uuid
from pathlib import Path

import numpy as np
import pytest

from cellweave import multiply, read_text, to_cells, write_text_file
from cellweave.analysis import timing
from cellweave.analysis.estimates import estimate_value_quantiles
from cellweave.analysis.profile import profile_entries
from cellweave.analysis.workload import compute_replication_cost
from cellweave.graph import components
from cellweave.graph.ranking import compute_hits_scores
from cellweave.jobs import incremental, resumable
from cellweave.learning import completion
from cellweave.operators import scaling
from cellweave.operators.algebra import (
    top_k_per_row,
    panel_products,
    power,
    galerkin_product,
)
from cellweave.operators.dense import times_dense
from cellweave.operators.similarity import nearest_columns
from cellweave.plans import sizing
from cellweave.plans.lineage import IterationCheckpointer, materialize
from cellweave.queries.analysis import product_value_quantiles
from cellweave.session import settings
from cellweave.sources.store import VersionedTable, sum_policy
from cellweave.sources.tables import ENTRY_SCHEMA
from tests import brute_force
from tests.support import (
    LONG_MAX,
    collect_cells,
    executed_plan,
    create_matrix_df,
    collect_by_key,
    max_partition_fraction,
    shuffled_bytes,
    table,
)

pytestmark = pytest.mark.usefixtures("no_broadcast")


def random_sparse_matrix(seed, rows, cols, cells_per_row):
    rng = random.Random(seed)
    positions = [
        (i, j) for i in range(rows) for j in rng.sample(range(cols), cells_per_row)
    ]
    return {position: rng.randint(1, 99) for position in positions}


SQUARE = random_sparse_matrix(1, 1000, 1000, 6)
WIDE = random_sparse_matrix(2, 1000, 5000, 20)


def shuffled_rows(df):
    """Execute ``df`` and return the number of records written by its largest shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes = timing.iter_plan_nodes(execution.executedPlan())
    shuffles = (node for node in nodes if node.nodeName() == "Exchange")
    return max(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def count_tasks_per_stage(spark, action):
    """Run ``action`` and return the task count of each stage, grouped by job."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return [
        [tracker.getStageInfo(stage_id).numTasks for stage_id in job.stageIds]
        for job in jobs
    ]


@pytest.fixture
def watch(monkeypatch):
    """Spy on a function, appending ``capture(result, *args)`` to a list on each call."""

    def install_spy(target, name, capture):
        captured, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            result = original(*args, **kwargs)
            captured.append(capture(result, *args))
            return result

        monkeypatch.setattr(target, name, wrapper)
        return captured

    return install_spy


def test_benchmark_block_counts_do_not_grow_with_operand_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", 1)
    monkeypatch.setattr(
        timing, "_trial", lambda left, right, *config: (*config, *[None] * 8)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 200}):
        trials_df = timing.benchmark_strategies(
            create_matrix_df(spark, SQUARE), create_matrix_df(spark, SQUARE)
        )
    assert {trial.blocks for trial in trials_df.collect()} == {None, 9, 16, 36}


def test_benchmark_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    trials_df = timing.benchmark_strategies(
        create_matrix_df(spark, SQUARE), create_matrix_df(spark, WIDE), [16]
    )
    remaining_bytes = sum(
        file.stat().st_size for file in list_shuffle_files() - existing_files
    )
    assert remaining_bytes < min(trial.shuffled_bytes for trial in trials_df.collect())


def test_giant_component_is_mostly_contracted_before_search_phases(spark, watch):
    cycles = {(n, n + 1): 1 for n in range(1000, 1006)} | {
        (1003, 1001): 1,
        (1006, 1005): 1,
    }
    graph = random_sparse_matrix(3, 300, 300, 6) | cycles | {(0, 1000): 1, (2000, 0): 1}
    graph |= {(n, n + 1): 1 for n in range(3000, 3018)} | {(1, 3000): 1, (3018, 2): 1}
    edge_counts = watch(
        components, "_priority_bounds", lambda _, edges_df, orders: edges_df.count()
    )
    actual = collect_by_key(
        components.strongly_connected_components(create_matrix_df(spark, graph))
    )
    assert actual == brute_force.components(graph, strong=True)
    assert sum(edge_counts) < len(graph) / 10


def test_equilibrate_iterates_over_subset_and_scales_all_cells(spark, watch):
    cells = random_sparse_matrix(4, 300, 120, 8)
    cell_counts = watch(
        scaling, "pinned", lambda _, mirrored_df: mirrored_df.count() / 2
    )
    actual = collect_by_key(
        scaling.equilibrate(create_matrix_df(spark, cells)).select(
            "i", "j", "scaled_v"
        ),
        2,
    )
    dense = np.zeros((300, 120))
    dense[*zip(*cells)] = list(cells.values())
    while np.abs(np.append(dense.max(axis=0), dense.max(axis=1)) - 1).max() > 0.005:
        dense /= np.sqrt(np.outer(dense.max(axis=1), dense.max(axis=0)))
    assert actual == pytest.approx(
        {position: dense[position] for position in cells}, rel=1e-12
    )
    assert sum(cell_counts) < len(cells) / 3


def test_top_k_per_row_does_not_shuffle_full_product(spark):
    product = brute_force.product(SQUARE, WIDE)
    top_k_df = top_k_per_row(
        multiply(create_matrix_df(spark, SQUARE), create_matrix_df(spark, WIDE)), 1
    )
    assert shuffled_rows(top_k_df) < len(product) / 3
    expected = {i: max(row.values()) for i, row in brute_force.by_row(product).items()}
    assert collect_by_key(top_k_df.select("i", "v")) == expected


@pytest.mark.parametrize("value", [-129, 128, 2**15, -(2**31) - 1, -LONG_MAX - 1])
def test_packed_rows_preserve_values_at_integer_type_boundaries(spark, value):
    right = {(0, min(abs(value), LONG_MAX)): 1, (0, 0): value}
    assert (
        collect_cells(
            multiply(
                create_matrix_df(spark, {(0, 0): 1}), create_matrix_df(spark, right)
            )
        )
        == right
    )


def test_skewed_output_row_is_aggregated_across_tasks(spark, no_coalescing):
    left = random_sparse_matrix(5, 2000, 4000, 2) | {(0, k): 1 for k in range(4000)}
    left |= {(i, 0): 2 for i in range(2000)}
    right = random_sparse_matrix(6, 4000, 10**6, 3)
    product_df = multiply(create_matrix_df(spark, left), create_matrix_df(spark, right))
    assert collect_cells(product_df) == brute_force.product(left, right)
    assert max_partition_fraction(product_df) < 0.2


def test_product_store_does_not_shuffle_individual_terms(spark, tmp_path, watch):
    shuffle_row_counts = watch(
        incremental, "_counted_cells", lambda cells_df, *_: shuffled_rows(cells_df)
    )
    store = incremental.ProductStore(spark, str(tmp_path))
    store.operands.load(create_matrix_df(spark, SQUARE), create_matrix_df(spark, WIDE))
    store.refresh()
    product = brute_force.product(SQUARE, WIDE)
    assert collect_cells(store.cells()) == product
    assert max(shuffle_row_counts) < len(product) / 3


def test_completion_does_not_shuffle_normal_equations(spark, watch):
    plans = watch(
        completion, "_best_response", lambda factors_df, *_: executed_plan(factors_df)
    )
    completion.fit_completion(create_matrix_df(spark, WIDE), iterations=1)
    assert len(plans) == 2
    assert not any("Exchange" in plan.split("partial_sum")[0] for plan in plans)


def test_matrix_cube_shuffle_is_bounded_by_size_of_square(spark):
    cube_df = power(create_matrix_df(spark, SQUARE), 3)
    assert shuffled_rows(cube_df) < 1.5 * len(brute_force.product(SQUARE, SQUARE))
    assert collect_cells(cube_df) == brute_force.product(SQUARE, SQUARE, SQUARE)


def test_nearest_columns_does_not_shuffle_column_pairs(spark):
    cells = random_sparse_matrix(7, 600, 500, 12)
    dense = np.zeros((600, 500))
    dense[*zip(*cells)] = list(cells.values())
    dense /= np.linalg.norm(dense, axis=0)
    cosines = dense.T @ dense - np.eye(500)
    nearest_df = nearest_columns(create_matrix_df(spark, cells), count=1)
    assert shuffled_rows(nearest_df) < 2 * len(cells)
    assert collect_by_key(nearest_df.select("j", "cosine")) == pytest.approx(
        dict(enumerate(cosines.max(0)))
    )


def test_galerkin_product_does_not_shuffle_individual_terms(spark):
    basis = random_sparse_matrix(8, 1000, 800, 4)
    expected = brute_force.product(
        {(j, i): v for (i, j), v in basis.items()}, SQUARE, basis
    )
    projected_df = galerkin_product(
        create_matrix_df(spark, SQUARE), create_matrix_df(spark, basis)
    )
    assert shuffled_rows(projected_df) < len(expected) / 3
    assert collect_cells(projected_df) == expected


def test_chain_does_not_shuffle_individual_terms(spark, tmp_path, watch):
    narrow = random_sparse_matrix(9, 1000, 16, 16)
    shuffle_row_counts = watch(
        resumable, "multiply", lambda product_df, *_: shuffled_rows(product_df)
    )
    chain = [create_matrix_df(spark, factor) for factor in (SQUARE, SQUARE, narrow)]
    product = collect_cells(resumable.multiply_chain(chain, str(tmp_path)))
    assert product == brute_force.product(SQUARE, SQUARE, narrow)
    assert max(shuffle_row_counts) < 1.5 * len(narrow)


def test_panel_products_do_not_shuffle_individual_terms(spark):
    product = brute_force.product(SQUARE, WIDE)
    panels_df = panel_products(
        create_matrix_df(spark, SQUARE), create_matrix_df(spark, WIDE)
    )
    assert shuffled_rows(panels_df) < len(product) / 3
    second_panel = {(i, k): v for (i, k), v in SQUARE.items() if 250 <= k < 500}
    assert collect_cells(panels_df.where("panel = 1")) == brute_force.product(
        second_panel, WIDE
    )


def test_product_quantiles_do_not_shuffle_individual_terms(spark):
    values = list(brute_force.product(SQUARE, WIDE).values())
    median_df = estimate_value_quantiles(
        multiply(create_matrix_df(spark, SQUARE), create_matrix_df(spark, WIDE)), [50]
    )
    assert shuffled_rows(median_df) < len(values) / 3
    assert (
        np.percentile(values, 49.5)
        <= median_df.first().v
        <= np.percentile(values, 50.5)
    )


def test_times_dense_does_not_shuffle_partial_sums(spark):
    dense_df = spark.range(5000).selectExpr("id as i", "array(1L, id) as vals")
    product_df = times_dense(create_matrix_df(spark, WIDE), dense_df, 2)
    assert "Exchange" not in executed_plan(product_df).split("partial_sum")[0]
    assert collect_by_key(product_df) == {
        i: [sum(row.values()), sum(j * v for j, v in row.items())]
        for i, row in brute_force.by_row(WIDE).items()
    }


def test_hits_shuffles_partial_scores_in_blocks(spark, watch):
    plans = watch(
        IterationCheckpointer,
        "advance",
        lambda _, checkpointer, scores_df: executed_plan(scores_df),
    )
    cells = SQUARE | {(LONG_MAX, 2**40): 5, (4096, 4095): 7}
    row_scores_df, _ = compute_hits_scores(create_matrix_df(spark, cells), iterations=1)
    assert not any("Exchange" in plan.split("partial_sum")[0] for plan in plans)
    row_sums = {i: sum(row.values()) for i, row in brute_force.by_row(cells).items()}
    norm = np.linalg.norm(list(row_sums.values()))
    assert collect_by_key(row_scores_df) == pytest.approx(
        {i: total / norm for i, total in row_sums.items()}
    )


def test_profiling_parallelism_scales_with_input_size(
    spark, no_coalescing, monkeypatch
):
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", 2**13)
    entries_df = materialize(create_matrix_df(spark, WIDE))
    assert (
        max(
            map(
                max,
                count_tasks_per_stage(
                    spark, lambda: profile_entries(entries_df).collect()
                ),
            )
        )
        > 32
    )


def test_replication_cost_parallelism_scales_with_input_size(
    spark, no_coalescing, monkeypatch
):
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", 2**14)
    cells_df = materialize(create_matrix_df(spark, WIDE))
    assert (
        max(
            map(
                max,
                count_tasks_per_stage(
                    spark,
                    lambda: compute_replication_cost(cells_df, cells_df).collect(),
                ),
            )
        )
        > 32
    )


def test_single_file_write_does_not_shuffle(spark, tmp_path):
    jobs = count_tasks_per_stage(
        spark, lambda: write_text_file(create_matrix_df(spark, WIDE), str(tmp_path))
    )
    assert {len(stages) for stages in jobs} == {1}
    assert [file.name for file in tmp_path.glob("[!.]*")] == ["part-00000"]
    assert collect_cells(read_text(spark, str(tmp_path))) == WIDE


def test_large_deltas_are_aggregated_only_after_shuffle(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), ENTRY_SCHEMA, sum_policy(["i", "j"], ["v"])
    )
    for version in range(2):
        versioned_table.commit(version, lambda: create_matrix_df(spark, SQUARE))
    assert "Aggregate" not in executed_plan(versioned_table.read()).split("Exchange")[1]
    assert collect_cells(versioned_table.read()) == {
        position: 2 * v for position, v in SQUARE.items()
    }


def test_galerkin_product_shuffles_cells_and_rows_in_batches(spark):
    basis = random_sparse_matrix(10, 1000, 800, 5)
    projected_df = galerkin_product(
        create_matrix_df(spark, SQUARE), create_matrix_df(spark, basis)
    )
    assert shuffled_rows(projected_df) < len(basis) / 20
    transposed = {(j, i): v for (i, j), v in basis.items()}
    assert collect_cells(projected_df) == brute_force.product(transposed, SQUARE, basis)


def test_chain_with_dense_narrow_operand_shuffles_few_bytes_per_term(spark, tmp_path):
    narrow = random_sparse_matrix(11, 1000, 16, 16)
    chain = [create_matrix_df(spark, factor) for factor in (SQUARE, SQUARE, narrow)]
    product_df, bytes_written = shuffled_bytes(
        spark, lambda: resumable.multiply_chain(chain, str(tmp_path))
    )
    num_terms = 2 * 16 * len(SQUARE)
    assert bytes_written / num_terms < 6.5
    assert collect_cells(product_df) == brute_force.product(SQUARE, SQUARE, narrow)


def test_product_quantiles_with_short_rows_shuffle_few_bytes_per_term(spark):
    left = random_sparse_matrix(12, 3000, 2000, 8)
    right = random_sparse_matrix(13, 2000, 50_000, 5)
    quantiles_df = estimate_value_quantiles(
        multiply(create_matrix_df(spark, left), create_matrix_df(spark, right)), [50]
    )
    median, bytes_written = shuffled_bytes(
        spark, lambda: collect_by_key(quantiles_df)[50]
    )
    assert bytes_written / (5 * len(left)) < 8
    values = list(brute_force.product(left, right).values())
    assert np.percentile(values, 49.5) <= median <= np.percentile(values, 50.5)


def create_entries_df(spark, *matrices):
    return table(
        spark, [(i, j, v) for matrix in matrices for (i, j), v in matrix.items()]
    )


def test_quantiles_of_stored_entries_sum_duplicates_without_extra_shuffle(
    spark, tmp_path
):
    create_entries_df(spark, SQUARE).write.parquet(f"{tmp_path}/left_entries.parquet")
    create_entries_df(spark, WIDE).write.parquet(f"{tmp_path}/right_entries.parquet")
    quantiles_df = product_value_quantiles(spark, str(tmp_path))
    assert shuffled_rows(quantiles_df) < len(SQUARE) / 20
    values = list(brute_force.product(SQUARE, WIDE).values())
    actual = collect_by_key(quantiles_df)
    for pct in (1, 10, 25, 50, 75, 90, 99):
        assert (
            np.percentile(values, pct - 0.5)
            <= actual[pct]
            <= np.percentile(values, pct + 0.5)
        )


def test_entries_are_filtered_and_summed_before_downcast_or_multiply(spark):
    left = (
        random_sparse_matrix(14, 1000, 2000, 2)
        | {(0, k): 1 for k in range(2000)}
        | {(1, 2): LONG_MAX}
    )
    right = random_sparse_matrix(15, 2000, 10**6, 3) | {
        (1, 5): 127,
        (2, 6): -128,
        (3, 7): 9,
    }
    extra_left = {(0, 1): 4, (1, 2): -LONG_MAX, (None, 1): 1, (2, -1): 1}
    extra_right = {(1, 5): 127, (2, 6): -128, (3, 7): -9, (4, 8): None}
    operands = create_entries_df(spark, left, extra_left), create_entries_df(
        spark, right, extra_right
    )
    product_df = multiply(*map(to_cells, operands))
    left |= {(0, 1): 5, (1, 2): 0}
    right |= {(1, 5): 254, (2, 6): -256, (3, 7): 0}
    assert collect_cells(product_df) == brute_force.product(left, right)


@pytest.mark.parametrize("order", [1, -1])
def test_multiply_raises_if_sum_of_duplicate_entries_overflows(spark, order):
    identity = {(0, 0): 1}
    operands = create_entries_df(
        spark, {(0, 0): LONG_MAX}, identity
    ), create_entries_df(spark, identity)
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        multiply(*map(to_cells, operands[::order])).collect()


def test_heavily_duplicated_key_is_aggregated_before_shuffle(spark):
    duplicates_df = spark.range(200_000).selectExpr("0 as i", "0 as j", "hash(id) as v")
    operands = to_cells(duplicates_df), to_cells(create_matrix_df(spark, {(0, 1): 2}))
    product, bytes_written = shuffled_bytes(
        spark, lambda: collect_cells(multiply(*operands))
    )
    assert product == {(0, 1): 2 * duplicates_df.groupBy().sum("v").first()[0]}
    assert bytes_written < 20_000
