"""Check that streaming results match batch results across micro-batch boundaries and failures."""

import random
from collections import defaultdict

import pytest

from cellweave.analysis.timing import iter_plan_nodes
from cellweave.operators.cells import operand
from cellweave.queries.updates import stream_product_both_sides
from cellweave.session import settings
from cellweave.sources import store, tables
from cellweave.sources.tables import UPDATE_SCHEMA
from cellweave.sources.text import read_folder_lines
from cellweave.streaming.activity import BlockActivity
from cellweave.streaming.cells import LineIngest, StreamingOperands
from cellweave.streaming.products import FixedRightProduct, TwoSidedProduct
from tests import brute_force
from tests.datasets import START_TIME, generate_edge_case_updates, write_table
from tests.support import (
    collect_cells,
    create_matrix_df,
    collect_by_key,
    random_cells,
    stopped_before,
    table,
    write_lines,
)

UPDATES = generate_edge_case_updates(random.Random(2), 250)


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream the updates in three files. The second batch fails once, writing ``failure_path``."""

    def run(start_query, failure_path):
        source_dir = tmp_path / "feed"
        source_dir.mkdir()
        reader = spark.readStream.schema(UPDATE_SCHEMA).option("maxFilesPerTrigger", 1)

        def write_and_process(part):
            write_table(
                source_dir / f"{part}.parquet", "entry_updates", UPDATES[part::3]
            )
            start_query(reader.parquet(str(source_dir))).awaitTermination()

        write_and_process(0)
        with stopped_before(failure_path):
            write_and_process(1)
        write_and_process(2)
        # Delete the last batch's commit file so Spark replays a batch that was already merged.
        for commit_file in (tmp_path / "checkpoint/commits").glob("*2*"):
            commit_file.unlink()
        start_query(reader.parquet(str(source_dir))).awaitTermination()

    return run


def test_late_updates_are_applied_in_event_time_order(spark, tmp_path, deliver):
    operands = StreamingOperands(spark, str(tmp_path))
    deliver(operands.follow, "/cells/")
    expected = brute_force.replay_updates({}, UPDATES)
    assert {
        tag: collect_cells(operand(operands.cells(), tag)) for tag in "LR"
    } == expected
    ordered_updates = brute_force.valid_updates(UPDATES)
    latest_update_ids = {
        (tag, i, j): update_id for update_id, _, tag, _, i, j, _ in ordered_updates
    }
    assert (
        collect_by_key(operands.cells().drop("v"), 3).items()
        <= latest_update_ids.items()
    )


def test_product_with_fixed_right_operand(spark, tmp_path, deliver):
    right = random_cells(1, 9, 9, density=0.4)
    product = FixedRightProduct(spark, str(tmp_path))
    deliver(
        lambda updates_df: product.follow(updates_df, create_matrix_df(spark, right)),
        "/product/",
    )
    assert collect_cells(product.cells()) == brute_force.product(
        brute_force.sum_add_updates(UPDATES, "L"), right
    )


def test_product_of_two_streamed_operands(spark, tmp_path, deliver):
    product = TwoSidedProduct(spark, str(tmp_path))
    deliver(product.follow, "/product/")
    expected = brute_force.product(
        *(brute_force.sum_add_updates(UPDATES, tag) for tag in "LR")
    )
    assert collect_cells(product.cells()) == expected


def test_activity_uses_utc_hours_regardless_of_session_time_zone(
    spark, tmp_path, deliver
):
    activity = BlockActivity(spark, str(tmp_path))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        deliver(activity.follow, "/hours/")
    groups = defaultdict(list)
    for _, ts, tag, op, i, j, _ in brute_force.valid_updates(UPDATES):
        groups[ts.replace(minute=0).timestamp(), tag, i % 16].append((op, (i, j)))
    hourly_df = activity.hours()
    assert collect_by_key(
        hourly_df.selectExpr("unix_seconds(hour_start)", *hourly_df.columns[1:]), 3
    ) == {
        key: (
            len(events),
            sum(op == "delete" for op, _ in events),
            len({cell for _, cell in events}),
        )
        for key, events in groups.items()
    }


def test_multi_file_table_is_streamed_in_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    source_dir = tmp_path / "entry_updates.parquet"
    source_dir.mkdir()
    for part in range(2):
        write_table(
            source_dir / f"part-{part}.parquet", "entry_updates", UPDATES[part::2]
        )
    product_df = stream_product_both_sides(spark, str(tmp_path), f"{tmp_path}/store")
    assert collect_cells(product_df) == brute_force.product(
        *(brute_force.sum_add_updates(UPDATES, t) for t in "LR")
    )
    assert len(list((tmp_path / "store/product").iterdir())) == 2


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    ingest = LineIngest(spark, f"{tmp_path}/store")

    def ingest_new_files():
        ingest.follow(
            read_folder_lines(spark.readStream, str(landing_dir))
        ).awaitTermination()

    # The lines "oops" and "(1,1" are synthetic malformed records that should be quarantined.
    write_lines(landing_dir / "left", "(L,0,0,2)", "(L,0,0,2)", "oops")
    ingest_new_files()
    write_lines(landing_dir / "left", "(0,0,-4)", "(1,1", name="more")
    with stopped_before("/cells/"):
        ingest_new_files()
    write_lines(landing_dir / "right", "(R,0,0,7)")
    ingest_new_files()
    ingest_new_files()
    assert collect_by_key(ingest.cells(), 3) == {
        ("left", 0, 0): (0, 3),
        ("right", 0, 0): (7, 1),
    }
    assert sorted(row.line for row in ingest.quarantined().collect()) == [
        "(1,1",
        "oops",
    ]


def test_large_values_cancel_across_batches_and_state_uses_rocksdb(spark, tmp_path):
    large_value = 4 * 10**9
    source_dir = tmp_path / "feed"
    product = TwoSidedProduct(spark, str(tmp_path))
    source_dir.mkdir()
    for batch in (
        [(1, "L", large_value)],
        [(2, "R", large_value), (3, "L", 2 - large_value)],
    ):
        rows = [
            (update_id, START_TIME, tag, "add", 0, 0, v) for update_id, tag, v in batch
        ]
        write_table(source_dir / f"{len(batch)}.parquet", "entry_updates", rows)
        product.follow(
            spark.readStream.schema(UPDATE_SCHEMA).parquet(str(source_dir))
        ).awaitTermination()
    assert collect_cells(product.cells()) == {(0, 0): 2 * large_value}
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()


def test_rows_scanned_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    rows_scanned = []
    original_once = store.StepStore.once

    def instrumented_once(step_store, name, build):
        df = build()
        df.collect()
        nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
        rows_scanned[-1] += sum(
            scan.metrics().apply("numOutputRows").value() for scan in scans
        )
        return original_once(step_store, name, build)

    operands = StreamingOperands(spark, str(tmp_path))
    for batch_id in range(20):
        updates = [
            (n, START_TIME, "L", "add", n, 0, 1)
            for n in range(100 * batch_id, 100 * batch_id + 100)
        ]
        with monkeypatch.context() as patched:
            if batch_id in (1, 19):
                rows_scanned.append(0)
                patched.setattr(store.StepStore, "once", instrumented_once)
            operands.merge(table(spark, updates, UPDATE_SCHEMA).coalesce(1))
    assert 0 < rows_scanned[1] <= rows_scanned[0]
    assert operands.cells().count() == 2000
