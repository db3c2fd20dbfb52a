"""Edge-case and empty datasets for the built-in queries, and helpers to read them without Spark."""

import os
import random
from datetime import UTC, datetime, timedelta
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellweave.queries.inputs import ENTRY_TABLES
from tests import brute_force
from tests.support import LONG_MAX, Matrix, arrow_table

LARGE_INDEX = 2**40
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def _long_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.int64()) for name in names]


ENTRY_FIELDS = _long_fields("i", "j", "v")
TAG_FIELD = ("tag", pa.string())
TABLE_FIELDS = {
    **dict.fromkeys(ENTRY_TABLES.values(), ENTRY_FIELDS),
    "operand_lines": [
        *_long_fields("line_id"),
        ("folder", pa.string()),
        ("line", pa.string()),
    ],
    "entry_updates": [
        *_long_fields("update_id"),
        ("ts", pa.timestamp("us", "UTC")),
        TAG_FIELD,
        ("op", pa.string()),
        *ENTRY_FIELDS,
    ],
    "pair_shapes": _long_fields("pair_id", "left_rows", "inner_size", "right_cols"),
    "pair_entries": [*_long_fields("pair_id"), TAG_FIELD, *ENTRY_FIELDS],
    "row_vectors": [
        *_long_fields("i"),
        ("entries", pa.list_(pa.struct(_long_fields("j", "v")))),
    ],
    "dense_rows": [*_long_fields("i", "x"), ("vals", pa.list_(pa.int64()))],
    "row_labels": [*_long_fields("i"), ("label", pa.int32()), *_long_fields("target")],
    "lineitem": [
        *_long_fields("l_orderkey", "l_partkey", "l_suppkey"),
        ("l_quantity", pa.float64()),
    ],
    "orders": _long_fields("o_orderkey", "o_custkey"),
    "customer": [*_long_fields("c_custkey"), ("c_nationkey", pa.int32())],
}


class Dataset:
    """A directory of Parquet tables, read through DuckDB into plain Python objects."""

    def __init__(self, folder: str | Path) -> None:
        self.folder = str(folder)

    @cached_property
    def database(self) -> duckdb.DuckDBPyConnection:
        conn = duckdb.connect()
        for name in TABLE_FIELDS:
            conn.read_parquet(f"{self.folder}/{name}.parquet").create_view(name)
        return conn

    def rows(self, sql: str) -> list[tuple]:
        return self.database.sql(sql).fetchall()

    def matrix(self, name: str) -> Matrix:
        if name != "features":
            return brute_force.cells(
                self.rows(f"SELECT i, j, v FROM {ENTRY_TABLES[name]}")
            )
        elements = self.rows("SELECT i, unnest(entries) FROM row_vectors")
        return brute_force.cells(
            (i, item["j"], item["v"]) for i, item in elements if item
        )


def get_test_data_dir(scale: str = "sf0.001") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    pq.write_table(arrow_table(rows, pa.schema(TABLE_FIELDS[name])), path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> Dataset:
    for name in TABLE_FIELDS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return Dataset(data_dir)


def write_empty_tables(data_dir: Path) -> Dataset:
    return write_tables(data_dir, {})


def write_edge_case_tables(data_dir: Path) -> Dataset:
    """Write tables with skewed keys, duplicates, nulls, cancelling entries and large indices."""
    rng = random.Random(7)
    quantities = [1.9, -2.7, 30.0, 0.4, None, float("nan"), float("-inf")]
    keys = [-1, 0, 0, 0, 1, 2, 3, None]
    rows_by_table = {
        name: generate_edge_case_entries(rng) for name in ENTRY_TABLES.values()
    }
    rows_by_table |= {
        "operand_lines": _generate_lines(rng),
        "entry_updates": generate_edge_case_updates(rng),
        "row_vectors": _generate_row_vectors(rng),
        "dense_rows": _generate_dense_rows(rng),
        "row_labels": [
            (i, rng.choice([3, 8, -1, None]), rng.choice([None, 5, -40, 17]))
            for i in range(36)
        ],
        "lineitem": [
            (*rng.choices(keys, k=3), rng.choice(quantities)) for _ in range(300)
        ],
        "orders": [(-1, 1), (0, 1), (1, 2), (2, None), (3, 3)],
        "customer": [(1, -4), (2, 6), (3, None)],
        **_generate_pair_tables(rng),
    }
    return write_tables(data_dir, rows_by_table)


def generate_edge_case_entries(rng: random.Random) -> list[tuple]:
    def rand_index() -> int:
        return rng.randrange(40)

    def rand_value() -> int:
        return rng.randint(-3, 6)

    entries = [(rand_index(), rand_index(), rand_value()) for _ in range(90)]
    entries += [(rand_index(), 7, rand_value()) for _ in range(60)] + [
        (3, rand_index(), 1) for _ in range(30)
    ]
    entries += [(5, 7, 1)] * 100 + [(41, 42, 4), (41, 42, -4), (43, 43, 0), (44, 45, 2)]
    entries += [
        (LARGE_INDEX, 7, 2),
        (2, LARGE_INDEX, 3),
        (LARGE_INDEX, LARGE_INDEX, -1),
    ]
    entries += [(None, 1, 1), (1, None, 1), (50, 50, None), (-1, 1, 1), (1, -1, 1)]
    rng.shuffle(entries)
    return entries


def generate_edge_case_updates(rng: random.Random, count: int = 400) -> list[tuple]:
    """Generate out-of-order updates to a few cells, with timestamp ties, bad records and duplicates."""

    def sample_field(valid_values: list, *invalid_values: object) -> object:
        return rng.choice(invalid_values if rng.random() < 0.04 else valid_values)

    timestamps = [START_TIME + timedelta(minutes=20 * step) for step in range(12)]
    indices = [7, 7, 7, 0, 1, 2, 3, 5, 23, LARGE_INDEX]
    updates = [
        (
            update_id,
            sample_field(timestamps, None),
            sample_field(["L", "R"], "l", "R ", None),
            sample_field(["add", "add", "add", "set", "delete"], "ADD", None),
            sample_field(indices, -1, None),
            sample_field(indices, -1, None),
            sample_field([-2, -1, 0, 1, 2], None),
        )
        for update_id in rng.sample(range(-count, count), count)
    ]
    updates += rng.choices(updates, k=count // 5)
    rng.shuffle(updates)
    return updates


def _generate_lines(rng: random.Random) -> list[tuple]:
    # Synthetic lines, deliberately malformed for the tests.
    malformed = [
        "",
        "(",
        "()",
        "(1,2)",
        "(L,1,2,3",
        "(L,1,,3)",
        "(1,2,3) ",
        "(1,2,\t3)",
        "(1,2,４)",
    ]
    edge_cases = [
        "[é, 01,+2,-3 ,x]",
        "(-0,1,1)",
        f"(1,1,{LONG_MAX + 1})",
        f"(90,91,{-LONG_MAX - 1})",
    ]
    lines = []
    for folder in ("left", "right", "Left", "", "a b/c=%20+"):
        entry_lines = [
            f"({rng.choice(['', 'L,'])}{i},{j},{v})"
            for i, j, v in generate_edge_case_entries(rng)
        ]
        lines += [(folder, line) for line in entry_lines + malformed + edge_cases]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_row_vectors(rng: random.Random) -> list[tuple]:
    rows = {}
    for i, j, v in generate_edge_case_entries(rng):
        rows.setdefault((i or 0, rng.random() < 0.2), []).append({"j": j, "v": v})
    records = [(i, elements) for (i, _), elements in rows.items()]
    return records + records[:3] + [(60, None), (61, []), (1, [None, {"j": 2, "v": 2}])]


def _generate_dense_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (i, rng.randint(-9, 9), rng.choices(range(-5, 6), k=8))
        for i in [*range(5, 35), LARGE_INDEX]
    ]
    return rows + [
        (0, None, None),
        (1, 1, []),
        (2, 2, [1] * 9),
        (4, 3, [1] * 7 + [None]),
    ]


def _generate_pair_tables(rng: random.Random) -> dict[str, list[tuple]]:
    shapes = [(pair_id, 4, 3, 5) for pair_id in range(9)]
    shapes += [(9, 4, None, 5), (10, 0, 3, 5), (12, 1, 1, 1)]
    entries = [
        (
            pair_id,
            tag,
            rng.randrange(num_rows),
            rng.randrange(num_cols),
            rng.randint(-2, 2),
        )
        for pair_id in [0] * 6 + list(range(12))
        for tag, num_rows, num_cols in [("L", 4, 3), ("R", 3, 5)] * 8
    ]
    entries += [
        (1, "L", 0, 3, 1),
        (2, "R", 3, 0, 1),
        (3, "l", 0, 0, 1),
        (4, "L", 0, 0, None),
    ]
    entries += [(5, None, 0, 0, 1), (6, "R", -1, 0, 1)]
    entries += [(7, "L", 0, 0, 2**40), (7, "R", 0, 0, 2**40)]
    return {"pair_shapes": shapes, "pair_entries": entries}
