"""Persisted operand matrices and their product, maintained incrementally from an update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellweave.operators.cells import cast_to_long, operand
from cellweave.operators.rowwise import RowParts, terms_by_row
from cellweave.operators.updates import (
    CELL_KEY_COLUMNS,
    rejection_reason,
    compute_updated_cells,
)
from cellweave.plans.lineage import Scratch
from cellweave.plans.sizing import small_task_settings
from cellweave.plans.stacking import union_with_label
from cellweave.session import own_session
from cellweave.sources.store import (
    APPENDING,
    VersionedTable,
    batch_key_filter,
    upsert_policy,
    sum_policy,
)
from cellweave.sources.tables import ENTRY_SCHEMA, INCREMENT_SCHEMA, UPDATE_SCHEMA

INITIAL = 0


class OperandStore:
    """Versioned storage for the matrices ``L`` and ``R`` and their full update log.

    Version 0 is the initial load, and each merge with new updates adds a version. Retaining the
    log allows late-arriving updates to be ordered correctly among those already merged.
    Cells and updates are sorted by matrix row, and a merge reads only the affected rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        log_schema = f"{UPDATE_SCHEMA}, reason string"
        self._updates = VersionedTable(
            spark, f"{folder}/updates", log_schema, APPENDING, ["i"]
        )
        self._quarantine = VersionedTable(
            spark, f"{folder}/quarantine", log_schema, APPENDING
        )
        self._cells = VersionedTable(
            spark,
            f"{folder}/cells",
            f"tag string, {ENTRY_SCHEMA}, last_update_id bigint, version int",
            upsert_policy(CELL_KEY_COLUMNS, ["v", "last_update_id"]),
            sorted_by=["i"],
        )

    def version(self) -> int:
        """Return the latest committed version of the cells, or -1 for a new store."""
        return self._cells.version()

    def load(self, left: DataFrame, right: DataFrame) -> None:
        """Write the initial cells. This is a no-op unless the store is new."""
        cells = union_with_label({"L": left, "R": right}, "tag").withColumns(
            {"last_update_id": F.lit(None).cast("bigint"), "version": F.lit(INITIAL)}
        )
        with own_session(cells.sparkSession, small_task_settings(cells)):
            self._cells.commit(INITIAL, lambda: cells)

    def merge(self, updates: DataFrame) -> None:
        """Deduplicate and apply new updates, quarantining the invalid ones.

        New updates are logged first and all other state is derived from that log, so the next
        merge completes an interrupted one and no update is applied twice.
        """
        self._catch_up()
        incoming = updates.select(
            "update_id", "ts", "tag", "op", "i", "j", "v"
        ).distinct()
        log_version = self._updates.version()
        if log_version > INITIAL:
            logged_updates = self._updates.read().where(batch_key_filter(updates, "i"))
            duplicates = logged_updates.join(incoming, "update_id", "left_semi")
            incoming = incoming.join(duplicates, "update_id", "left_anti")
            if incoming.isEmpty():
                return
        validated = incoming.withColumn("reason", rejection_reason())
        with own_session(updates.sparkSession, small_task_settings(validated)):
            self._updates.commit(max(log_version, INITIAL) + 1, lambda: validated)
        self._catch_up()

    def _catch_up(self) -> None:
        version = self._updates.version()
        if version <= self._cells.version():
            return
        pending = self._updates.read(after=version - 1)
        self._quarantine.commit(
            version, lambda: pending.where(F.col("reason").isNotNull())
        )
        valid = pending.where(F.col("reason").isNull())
        row_filter = batch_key_filter(valid, "i")
        previous = self._updates.read(version - 1).where(
            row_filter & F.col("reason").isNull()
        )
        previous = previous.join(
            valid.select(*CELL_KEY_COLUMNS).distinct(), CELL_KEY_COLUMNS, "left_semi"
        )
        history = valid.unionByName(previous)
        updated_cells = compute_updated_cells(
            self.cells(INITIAL).where(row_filter), history
        )
        with own_session(
            updated_cells.sparkSession, small_task_settings(updated_cells)
        ):
            self._cells.commit(
                version, lambda: updated_cells.withColumn("version", F.lit(version))
            )

    def cells(self, version: int | None = None) -> DataFrame:
        """Return the cells ``(tag, i, j, v, last_update_id)`` at ``version`` (default: latest)."""
        return self._cells.read(version).where(F.col("v").isNotNull()).drop("version")

    def touched(self, after: int) -> DataFrame:
        """Return ``(tag, i, j, old_v, new_v)`` for cells updated since version ``after``.

        A null value means the cell does not exist in that version.
        """
        new = self._cells.read(after=after).selectExpr(*CELL_KEY_COLUMNS, "v as new_v")
        old = (
            self.cells(after)
            .join(new, CELL_KEY_COLUMNS, "left_semi")
            .selectExpr(*CELL_KEY_COLUMNS, "v as old_v")
        )
        return new.join(old, CELL_KEY_COLUMNS, "left")

    def quarantined(self) -> DataFrame:
        """Return the deduplicated invalid updates with their rejection ``reason``."""
        return self._quarantine.read()


class ProductStore:
    """The incrementally maintained product ``L * R`` of an ``OperandStore``.

    Each cell stores its value and term count, so a cell whose terms sum to zero is kept while one
    with no remaining terms is dropped. A refresh retracts the old terms of changed cells and adds
    their new ones, so its cost scales with the changes and it only computes terms in the old or
    new product. Sums are stored in a wider type; reading a cell that overflows 64 bits fails until
    an update corrects it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.operands = OperandStore(spark, folder)
        self._product = VersionedTable(
            spark,
            f"{folder}/product",
            f"{INCREMENT_SCHEMA}, terms bigint",
            sum_policy(["i", "j"], ["v", "terms"]),
        )

    def version(self) -> int:
        """Return the operand version that the product reflects, or -1 for a new store."""
        return self._product.version()

    def refresh(self) -> None:
        """Update the product to the latest operand version. The first call computes it in full."""
        product_version = self.version()
        operand_version = self.operands.version()
        if product_version == operand_version:
            return
        if product_version < INITIAL:
            cells = self.operands.cells().select(*CELL_KEY_COLUMNS, "v")
            terms = terms_by_row(operand(cells, "L"), operand(cells, "R"))
            self._product.commit(operand_version, lambda: _counted_cells(terms, "1"))
            return
        with Scratch(self._spark) as scratch:
            updated_cells = self.operands.touched(product_version)
            changes = scratch.store(updated_cells.where("old_v is distinct from new_v"))
            terms = _compute_delta_terms(
                changes, *map(self.operands.cells, (product_version, operand_version))
            )
            self._product.commit(operand_version, lambda: _counted_cells(terms, "sign"))

    def cells(self, version: int | None = None) -> DataFrame:
        """Return the product's cells at ``version`` (default: latest)."""
        return cast_to_long(
            self._product.read(version).where("terms > 0").drop("terms")
        )

    def changes(self, after: int = INITIAL) -> DataFrame:
        """Return ``(i, j, old_v, new_v)`` for cells that differ from version ``after``.

        A null value means the cell does not exist in that version.
        """
        deltas = self._product.read(after=after).toDF(
            "i", "j", "added_v", "added_terms"
        )
        old = self._product.read(after).join(deltas, ["i", "j"], "left_semi")
        compared = deltas.join(old, ["i", "j"], "left").selectExpr(
            "i",
            "j",
            "if(terms > 0, bigint(v), null) as old_v",
            "if(nvl(terms, 0) + added_terms > 0, bigint(nvl(v, 0) + added_v), null) as new_v",
        )
        return compared.where("old_v is distinct from new_v")


def _compute_delta_terms(
    changes: DataFrame, before: DataFrame, after: DataFrame
) -> RowParts:
    """Return each term involving a changed cell once, with ``sign`` -1 if old and 1 if new.

    All terms come from one multiplication, with ``pairing`` as an extra join key. Pairings -1 and
    1 join the changed left cells to all right cells of the same version. Pairing 0 joins the
    unchanged left cells to the changed right cells.
    """
    signed_cells = changes.selectExpr(
        *CELL_KEY_COLUMNS, "stack(2, -1, old_v, 1, new_v) as (sign, v)"
    ).dropna()
    changed_left = operand(signed_cells, "L")
    changed_right = operand(signed_cells, "R")
    before, after = (cells.select(*CELL_KEY_COLUMNS, "v") for cells in (before, after))
    unchanged_left = operand(before, "L").join(
        operand(changes, "L"), ["i", "j"], "left_anti"
    )
    right = operand(union_with_label({-1: before, 1: after}, "sign"), "R")
    filtered_right = right.where(batch_key_filter(changed_left, "j", "i"))
    left_operand = changed_left.withColumnRenamed("sign", "pairing").unionByName(
        unchanged_left.withColumn("pairing", F.lit(0))
    )
    right_operand = filtered_right.withColumn("pairing", F.col("sign")).unionByName(
        changed_right.withColumn("pairing", F.lit(0))
    )
    return terms_by_row(left_operand, right_operand, by=["pairing"])


def _counted_cells(terms: RowParts, sign_expr: str) -> DataFrame:
    value_sum = F.expr(f"sum({sign_expr} * cast(a * b as decimal(19, 0))) as v")
    return terms.per_cell(value_sum, F.expr(f"sum({sign_expr}) as terms")).together()
