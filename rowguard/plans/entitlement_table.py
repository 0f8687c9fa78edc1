"""A materialized table of row-level entitlements, updated incrementally from the audit log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.operators.access import TableAccess
from rowguard.operators.entitlements import entitlement_changes, entitlements
from rowguard.operators.joins import repeat_rows
from rowguard.schemas import TableName
from rowguard.sources.merged_table import MergedTable
from rowguard.sources.store import Store

_DELTAS_TABLE = "movements"
_BATCH_ID = "batch_id"


class EntitlementTable:
    """The entitlements to `rows`, stored as `usuario` and the given `columns`. The source rows must not change."""

    def __init__(
        self, store: Store, table: TableName, rows: DataFrame, columns: Sequence[str]
    ):
        self._store = store
        self._table = table
        self._rows = rows
        self._columns = list(columns)
        self._pairs = MergedTable(
            "entitlements", ["usuario", *columns], {"copies": "sum"}, keep="copies <> 0"
        )

    def build(self, audit: DataFrame, batch_id: int) -> None:
        """Fully rebuild the table from the given batch."""
        entitlements_df = entitlements(
            self._rows, TableAccess(self._grants(audit, batch_id), self._rows)
        )
        txn = self._store.begin()
        txn.replace(
            self._pairs.name,
            entitlements_df.select(
                *self._pairs.keys, F.lit(1).cast("bigint").alias("copies")
            ),
        )
        txn.notes[_BATCH_ID] = batch_id
        txn.commit()

    def advance(self, audit: DataFrame, batch_id: int) -> DataFrame:
        """Incrementally update the table to the given batch and return the rows `gained` and `lost`. Idempotent."""
        txn = self._store.begin()
        old_grants = self._grants(audit, txn.notes[_BATCH_ID])
        new_grants = self._grants(audit, batch_id)
        deltas = entitlement_changes(self._rows, old_grants, new_grants)
        deltas = txn.replace(
            _DELTAS_TABLE, deltas.select("usuario", "movement", *self._columns)
        )
        sign = F.when(F.col("movement") == "gained", 1).otherwise(-1)
        self._pairs.merge(txn, deltas.withColumn("copies", sign))
        txn.notes[_BATCH_ID] = batch_id
        txn.commit()
        return deltas

    def read(self) -> DataFrame:
        """Return one row per principal and visible source row."""
        return repeat_rows(
            self._pairs.read(self._store.snapshot()), F.col("copies")
        ).drop("copies")

    def _grants(self, audit: DataFrame, batch_id: int) -> DataFrame:
        return audit.filter(
            self._table.matches() & (F.col("batch_id") == batch_id)
        ).select("usuario", "condiciones")
