"""Test helpers to convert small matrices between Python, Spark and files, and to inspect plans."""

import random
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cellweave.sources import store
from cellweave.sources.files import touch
from cellweave.sources.tables import ENTRY_SCHEMA

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
LONG_MAX = 2**63 - 1

Matrix = dict[tuple[int, int], int]


def arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = ENTRY_SCHEMA
) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark has an accurate size estimate."""
    struct = DataType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(rows, to_arrow_schema(struct)), struct)


def create_matrix_df(
    spark: SparkSession, matrix: Mapping[tuple[int, int], int]
) -> DataFrame:
    return table(spark, [(i, j, v) for (i, j), v in matrix.items()])


def collect_by_key(df: DataFrame, num_key_columns: int = 1) -> dict:
    """Collect rows into a dict keyed by the leading columns, which must be unique.

    Single-column keys and values are returned as scalars.
    """

    def unwrap(values: tuple) -> object:
        return values[0] if len(values) == 1 else tuple(values)

    rows = df.collect()
    by_key = {
        unwrap(row[:num_key_columns]): unwrap(row[num_key_columns:]) for row in rows
    }
    assert len(by_key) == len(rows), "a key occurs twice"
    return by_key


def collect_cells(df: DataFrame) -> Matrix:
    return collect_by_key(df.select("i", "j", "v"), 2)


def random_cells(
    seed: int, rows: int, cols: int, density: float = 0.2, low: int = -3
) -> Matrix:
    """Generate a random matrix, using small values to get explicit zeros, ties and zero sums."""
    rng = random.Random(seed)
    positions = [
        (i, j) for i in range(rows) for j in range(cols) if rng.random() < density
    ]
    return {position: rng.randint(low, 3) for position in positions}


def write_lines(directory: Path, *lines: str, name: str = "lines") -> str:
    directory.mkdir(parents=True, exist_ok=True)
    (directory / f"{name}.txt").write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


def read_output_lines(directory: Path) -> list[str]:
    return sorted(
        line
        for file in directory.glob("[!._]*")
        for line in file.read_text().splitlines()
    )


@contextmanager
def stopped_before(step: str) -> Iterator[None]:
    """Simulate a crash before committing a step whose path contains ``step``.

    Truncates one of the step's Parquet files and asserts that the enclosed block fails.
    """

    def touch_or_fail(spark: SparkSession, marker: str) -> None:
        if step in marker:
            next(Path(marker).parent.rglob("*.parquet")).write_bytes(b"")
            raise InterruptedError("stopped by the test")
        touch(spark, marker)

    with patch.object(store, "touch", touch_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = collect_by_key(df.groupBy(F.spark_partition_id()).count()).values()
    return max(sizes) / sum(sizes)


def count_shuffles_after_last_join(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan.split("Join")[0]))


def shuffled_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[object, int]:
    """Run ``action`` and return its result and the total shuffle write bytes of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return result, sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )
