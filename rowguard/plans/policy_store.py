"""Storage for a deployment's four policy tables: rules, catalog, audit log and changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rowguard.operators.audit import (
    audit_records,
    deprecate_audit,
    last_batch_ids,
    next_batch_id,
)
from rowguard.schemas import AUDIT_SCHEMA, CATALOG_SCHEMA, CHANGES_SCHEMA, rules_schema
from rowguard.sources.store import Transaction, Snapshot, Store

RULES = "rules"
CATALOG = "catalog"
AUDIT = "audit"
CHANGES = "changes"

_LAST_BATCH_KEY = "last_batch_id"
_PREVIOUS_BATCH_KEY = "batch_id_before_last"
_DEPRECATED_BELOW_KEY = "deprecated_below"


class PolicyStore(Store):
    """A store for the rules, catalog, audit and changes tables."""

    def create(
        self,
        rules: str | None = None,
        catalog: str | None = None,
        audit: str | None = None,
    ) -> PolicyStore:
        """Create any missing tables, empty or from the given Parquet paths. Existing tables are unchanged."""
        txn = self.begin()
        existing_tables = set(txn.schemas)
        txn.ensure(RULES, rules_schema(), rules)
        txn.ensure(CATALOG, CATALOG_SCHEMA, catalog)
        txn.ensure(AUDIT, AUDIT_SCHEMA, audit)
        txn.ensure(CHANGES, CHANGES_SCHEMA)
        if set(txn.schemas) != existing_tables:
            txn.commit()
        return self

    def rules(self) -> DataFrame:
        """Return the most recently loaded rules."""
        return self.read(RULES)

    def catalog(self) -> DataFrame:
        """Return the live policies."""
        return self.read(CATALOG)

    def audit(self) -> DataFrame:
        """Return all committed batches. Deprecation is applied on read to avoid rewriting the audit log."""
        snapshot = self.snapshot()
        return deprecate_audit(
            snapshot.read(AUDIT), snapshot.notes.get(_DEPRECATED_BELOW_KEY)
        )

    def changes(self) -> DataFrame:
        """Return the latest change report."""
        return self.read(CHANGES)


def last_batch_id(snapshot: Snapshot) -> int:
    """Return the highest batch ID, including empty batches, or 0 if none exist. Read errors propagate."""
    if _LAST_BATCH_KEY in snapshot.notes:
        return snapshot.notes[_LAST_BATCH_KEY]
    return next_batch_id(snapshot.read(AUDIT)).first()[0] - 1


def get_last_two_batch_ids(snapshot: Snapshot) -> list[int]:
    """Return up to two latest batch IDs, newest first. Includes empty batches, which have no audit rows."""
    metadata_ids = [
        snapshot.notes[key]
        for key in (_LAST_BATCH_KEY, _PREVIOUS_BATCH_KEY)
        if snapshot.notes.get(key) is not None
    ]
    audit_ids = last_batch_ids(snapshot.read(AUDIT), 2) if len(metadata_ids) < 2 else []
    return sorted({*metadata_ids, *audit_ids}, reverse=True)[:2]


def read_recent_audit(snapshot: Snapshot) -> DataFrame:
    """Read the part of the audit log containing the full latest batch, so sync time does not grow with the log."""
    return snapshot.read_newest(AUDIT, 1)


def log_batch(
    txn: Transaction, policies: DataFrame, batch_id: int, run_at: datetime
) -> DataFrame:
    """Append compiled policies to the audit log as one batch."""
    txn.notes.update(
        {_PREVIOUS_BATCH_KEY: txn.notes.get(_LAST_BATCH_KEY), _LAST_BATCH_KEY: batch_id}
    )
    return txn.append(AUDIT, audit_records(policies, batch_id, run_at))


def deprecate_below(txn: Transaction, batch_id: int) -> None:
    """Set the cutoff so that batches with an ID below `batch_id` are marked deprecated on read."""
    txn.notes[_DEPRECATED_BELOW_KEY] = batch_id
