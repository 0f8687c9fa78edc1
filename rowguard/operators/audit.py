"""Build the audit log, which stores a full snapshot of the compiled policies per batch, and its change report."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.hashing import policy_hash
from rowguard.operators.joins import lookup_join, repeat_rows
from rowguard.schemas import (
    AUDIT_COLUMNS,
    CHANGE_COLUMNS,
    CURRENT,
    DEPRECATED,
    NEW,
    POLICY_COLUMNS,
    REMOVED,
    UNCHANGED,
)

# The join key for a diff, and the value columns taken from whichever side has the policy.
_DIFF_KEY = ["hash_id", "tabla"]
_DIFF_VALUES = [name for name in POLICY_COLUMNS if name not in _DIFF_KEY]


def run_timestamp(run_at: datetime | None = None) -> Column:
    """Return a timestamp literal for all rows of a run, defaulting to now. Naive datetimes are treated as UTC."""
    run_at = run_at or datetime.now(timezone.utc)
    return F.lit(run_at if run_at.tzinfo else run_at.replace(tzinfo=timezone.utc))


def last_batch_ids(audit: DataFrame, limit: int) -> list[int]:
    """Return up to `limit` of the latest batch ids, in descending order."""
    return [
        row.batch_id
        for row in audit.select("batch_id")
        .distinct()
        .orderBy(F.desc("batch_id"))
        .take(limit)
    ]


def next_batch_id(audit: DataFrame) -> DataFrame:
    """Return a single row with the maximum batch id plus one, or 1 if the log is empty."""
    return audit.agg((F.coalesce(F.max("batch_id"), F.lit(0)) + 1).alias("batch_id"))


def batch_pair(audit: DataFrame) -> DataFrame:
    """Return a single row with the batch ids the change report compares. The previous batch may not exist."""
    return audit.agg(
        F.max("batch_id").alias("current_batch_id"),
        (F.max("batch_id") - 1).alias("previous_batch_id"),
    )


def audit_records(policies: DataFrame, batch_id: int, run_at: datetime) -> DataFrame:
    """Build the audit records for one batch of compiled policies."""
    metadata_cols = {
        "fecha": run_timestamp(run_at),
        "batch_id": F.lit(batch_id).cast("bigint"),
        "estado": F.lit(CURRENT),
    }
    return policies.withColumns(metadata_cols).select(*AUDIT_COLUMNS)


def batch_snapshot(audit: DataFrame, batch_id: int | None) -> DataFrame:
    """Return the policies in one batch with their stored hashes."""
    return audit.filter(F.col("batch_id") == batch_id).select(
        "hash_id", *POLICY_COLUMNS
    )


def superseded_rows(audit: DataFrame) -> DataFrame:
    """Return the audit rows from all batches before the latest."""
    return audit.filter(F.col("batch_id") < audit.agg(F.max("batch_id")).scalar())


def deprecate_audit(audit: DataFrame, cutoff_batch_id: int | None) -> DataFrame:
    """Mark all rows in batches before `cutoff_batch_id` as deprecated, whether or not their policy changed."""
    return audit.withColumn(
        "estado",
        F.when(F.col("batch_id") < cutoff_batch_id, DEPRECATED).otherwise(
            F.col("estado")
        ),
    )


def match_snapshots(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the `current` and `previous` policy for each hash and table name, with null for a missing side.

    This is a full outer join of the two snapshots, implemented as one aggregation to deduplicate before the shuffle.
    """
    values = F.struct(*_DIFF_VALUES)
    combined = current.select(*_DIFF_KEY, values.alias("current")).unionByName(
        previous.select(*_DIFF_KEY, values.alias("previous")), allowMissingColumns=True
    )
    return combined.groupBy(*_DIFF_KEY).agg(
        F.min("current").alias("current"), F.min("previous").alias("previous")
    )


def classify_change(current: Column, previous: Column) -> Column:
    """Classify a policy as removed, new or unchanged based on which snapshots contain it."""
    return (
        F.when(current.isNull(), REMOVED)
        .when(previous.isNull(), NEW)
        .otherwise(UNCHANGED)
    )


def coalesce_sides(matched: DataFrame) -> DataFrame:
    """Add the policy columns from the current snapshot, falling back to the previous one."""
    policy = F.coalesce("current", "previous")
    return matched.withColumns({name: policy[name] for name in _DIFF_VALUES})


def diff_snapshots(
    current: DataFrame, previous: DataFrame, batch_id: int | None, run_at: datetime
) -> DataFrame:
    """Build the change table. An edit or a move to another table appears as one removal and one addition."""
    matched = coalesce_sides(match_snapshots(current, previous))
    changes = matched.withColumn(
        "estado", classify_change(F.col("current"), F.col("previous"))
    )
    return _with_batch_metadata(changes, batch_id, run_at)


def diff_snapshots_by_hash(
    current: DataFrame, previous: DataFrame, batch_id: int | None, run_at: datetime
) -> DataFrame:
    """Build the legacy change table, which uses only the hash as the join key.

    A hash with k current and m previous rows yields k x m unchanged rows. These all use the current row's values, so
    each current row is replicated m times, which avoids a many-to-many join on hot keys.
    """
    n_previous = F.col("n_previous")
    previous_counts = previous.groupBy("hash_id").agg(F.count("*").alias("n_previous"))
    active = lookup_join(current, previous_counts, ["hash_id"], "left")
    active = active.withColumn("estado", classify_change(F.col("hash_id"), n_previous))
    removed = lookup_join(
        previous, current.select("hash_id").distinct(), ["hash_id"], "left_anti"
    )
    replicated = repeat_rows(active, F.coalesce(n_previous, F.lit(1))).drop(
        "n_previous"
    )
    return _with_batch_metadata(
        replicated.unionByName(removed.withColumn("estado", F.lit(REMOVED))),
        batch_id,
        run_at,
    )


def diff_batches(
    audit: DataFrame, run_at: datetime, by_hash: bool = False
) -> DataFrame:
    """Build the change table by comparing the latest batch, N, with batch N - 1."""
    current_id, previous_id = batch_pair(audit).first()
    diff_fn = diff_snapshots_by_hash if by_hash else diff_snapshots
    return diff_fn(
        batch_snapshot(audit, current_id),
        batch_snapshot(audit, previous_id),
        current_id,
        run_at,
    )


def _with_batch_metadata(
    changes: DataFrame, batch_id: int | None, run_at: datetime
) -> DataFrame:
    metadata_cols = {
        "batch_id": F.lit(batch_id).cast("bigint"),
        "fecha": run_timestamp(run_at),
    }
    return changes.withColumns(metadata_cols).select(*CHANGE_COLUMNS)


def migrate_legacy_audit(audit: DataFrame) -> DataFrame:
    """Normalize a legacy audit log: recompute hashes over the full filter, set every row's status and deduplicate.

    `rehashed` flags rows whose hash changed.
    """
    new_hash = policy_hash("proyecto", "dataset", "usuario", "condiciones")
    is_latest = F.col("batch_id").isin(last_batch_ids(audit, 1))
    return (
        audit.groupBy("batch_id", *POLICY_COLUMNS)
        .agg(
            F.min("fecha").alias("fecha"),
            F.bool_or(F.col("hash_id") != new_hash).alias("rehashed"),
        )
        .withColumns(
            {
                "hash_id": new_hash,
                "estado": F.when(is_latest, CURRENT).otherwise(DEPRECATED),
            }
        )
        .select(*AUDIT_COLUMNS, "rehashed")
    )
