"""Maintenance operations on a site's stored tables. Each is atomic: if it fails, readers still see the old rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.hashing import policy_hash
from rowguard.operators import catalog
from rowguard.plans.policy_store import (
    AUDIT,
    CATALOG,
    CHANGES,
    PolicyStore,
    deprecate_below,
    last_batch_id,
    get_last_two_batch_ids,
    log_batch,
)
from rowguard.plans.sync import load_rules
from rowguard.schemas import DEFAULT_PAIRS, POLICY_COLUMNS
from rowguard.sources.sheets import read_sheets
from rowguard.sources.store import Transaction


def _commit_catalog(txn: Transaction, policies: DataFrame) -> None:
    txn.replace(CATALOG, policies.select(*POLICY_COLUMNS))
    txn.commit()


def replace_rules(
    store: PolicyStore, files: DataFrame, n_pairs: int = DEFAULT_PAIRS
) -> None:
    """Overwrite the rules table with one delivery's files, leaving policies unchanged."""
    txn = store.create().begin()
    load_rules(txn, read_sheets(files, n_pairs).materialized())
    txn.commit()


def revoke_policies(store: PolicyStore, rules: DataFrame) -> None:
    """Remove all policies on the tables that the rules reference."""
    txn = store.begin()
    _commit_catalog(txn, catalog.revoke_policies(txn.read(CATALOG), rules))


def upsert_policies(store: PolicyStore, policies: DataFrame) -> None:
    """Upsert the given policies without revoking any others."""
    txn = store.begin()
    _commit_catalog(txn, catalog.upsert_policies(txn.read(CATALOG), policies))


def append_batch(
    store: PolicyStore,
    policies: DataFrame,
    run_at: datetime,
    batch_id: int | None = None,
) -> int:
    """Append policies to the audit log as the next batch and return its id. Empty batches are not logged.

    Pass the same `batch_id` for an idempotent retry: a batch already in the log is not appended again.
    """
    txn = store.begin()
    last_id = last_batch_id(txn)
    batch_id = last_id + 1 if batch_id is None else batch_id
    if batch_id > last_id and not log_batch(txn, policies, batch_id, run_at).isEmpty():
        txn.commit()
    return batch_id


def deprecate_older_batches(store: PolicyStore) -> None:
    """Mark every batch except the latest as deprecated."""
    txn = store.begin()
    deprecate_below(txn, last_batch_id(txn))
    txn.commit()


def replace_changes(store: PolicyStore, changes: DataFrame) -> None:
    """Overwrite the change report. An empty report leaves the previous one in place."""
    txn = store.create().begin()
    txn.replace(CHANGES, changes, unless_empty=True)
    txn.commit()


def roll_back(
    store: PolicyStore, run_at: datetime, deprecate: bool = False
) -> int | None:
    """Restore the previous batch's policies on every table in either of the last two batches.

    The restored policies are logged as a new batch, whose id is returned, so the audit log stays append-only.
    If `deprecate` is set, all older batches are deprecated. This is a no-op with fewer than two batches.
    """
    txn = store.begin()
    audit = txn.read(AUDIT)
    batch_ids = get_last_two_batch_ids(txn)
    if len(batch_ids) < 2:
        return None
    restored = catalog.logged_policies(audit.filter(F.col("batch_id") == batch_ids[1]))
    restored = restored.withColumn(
        "hash_id", policy_hash("proyecto", "dataset", "usuario", "condiciones")
    )
    batch_id = last_batch_id(txn) + 1
    logged = log_batch(txn, restored, batch_id, run_at)
    if deprecate:
        deprecate_below(txn, batch_id)
    unaffected_policies = catalog.exclude_tables(
        txn.read(CATALOG), audit.filter(F.col("batch_id").isin(batch_ids))
    )
    _commit_catalog(
        txn, unaffected_policies.unionByName(logged.select(*POLICY_COLUMNS))
    )
    return batch_id


def rebuild_catalog(store: PolicyStore, tables: DataFrame) -> None:
    """Rebuild a lost or corrupted catalog from the audit log."""
    txn = store.begin()
    _commit_catalog(txn, catalog.rebuild_catalog(txn.read(AUDIT), tables))
