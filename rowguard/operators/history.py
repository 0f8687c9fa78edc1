"""Historical queries over the audit log.

Each batch is compared with the closest preceding batch in the log, so purged batches are tolerated. Aggregations
collect at most one number per batch for each policy.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowguard.functions.rule_text import or_rules
from rowguard.operators.audit import run_timestamp
from rowguard.operators.timeline import Timeline
from rowguard.schemas import AUDIT_COLUMNS, GRANT_KEY, TABLE_KEY

_POLICY_KEY = [*GRANT_KEY, "condiciones"]
# Sketches keep 2^13 hashes: exact up to that many values, and about 1.1% standard error beyond.
SKETCH_BITS = 13


def summarize_batches(audit: DataFrame) -> DataFrame:
    """Return one row per batch, showing gaps (`previous_batch_id`), retried appends (`n_repeats`) and reused ids."""
    timeline = Timeline.of(audit)
    position = timeline.position(F.col("batch_id"))
    return (
        audit.groupBy(*AUDIT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("batch_id")
        .agg(
            F.min("fecha").alias("started_at"),
            F.max("fecha").alias("finished_at"),
            F.sum("copies").alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("n_repeats"),
            F.countDistinct(*TABLE_KEY).alias("n_tables"),
            F.countDistinct("usuario").alias("n_principals"),
        )
        .withColumns(
            {
                "previous_batch_id": timeline.batch_id(position - 1),
                "overlaps_later": (
                    timeline.first_start_after(position) < F.col("finished_at")
                ).eqNullSafe(True),
            }
        )
    )


def find_consecutive_batch_ranges(
    audit: DataFrame, timeline: Timeline, keys: Sequence[str]
) -> DataFrame:
    """Return the `first` and `last` positions of each maximal run of consecutive batches containing a key."""
    positions = F.col("held")

    def find_boundaries(step: int):
        return F.sort_array(
            F.array_except(
                positions, F.transform(positions, lambda position: position - step)
            )
        )

    ranges = F.arrays_zip(
        find_boundaries(-1).alias("first"), find_boundaries(1).alias("last")
    )
    positions_by_key = audit.groupBy(*keys).agg(
        F.collect_set(timeline.position(F.col("batch_id"))).alias("held")
    )
    return positions_by_key.select(*keys, F.inline(ranges))


def build_policy_versions(audit: DataFrame) -> DataFrame:
    """Collapse audit snapshots into validity intervals, one per continuous period in which a filter was active."""
    timeline = Timeline.of(audit)
    first, last = F.col("first"), F.col("last")
    return find_consecutive_batch_ranges(audit, timeline, _POLICY_KEY).select(
        *_POLICY_KEY,
        timeline.batch_id(first).alias("first_batch_id"),
        timeline.batch_id(last).alias("last_batch_id"),
        (last - first + 1).cast("bigint").alias("n_batches"),
        timeline.start(first).alias("valid_from"),
        timeline.start(last + 1).alias("valid_to"),
    )


def summarize_change_history(audit: DataFrame) -> DataFrame:
    """Count new, removed and unchanged policies per batch and project, comparing filter text, not stored hashes."""
    timeline = Timeline.of(audit)
    first = F.col("first")
    last = F.col("last")
    position = F.col("position")
    return (
        find_consecutive_batch_ranges(audit, timeline, _POLICY_KEY)
        .withColumn(
            "position",
            F.explode(F.sequence(first, F.least(last + 1, F.lit(len(timeline) - 1)))),
        )
        .groupBy(timeline.batch_id(position).alias("batch_id"), "proyecto")
        .agg(
            F.count_if(position == first).alias("n_new"),
            F.count_if(position > last).alias("n_removed"),
            F.count_if((position > first) & (position <= last)).alias("n_unchanged"),
        )
    )


def policy_edits(audit: DataFrame) -> DataFrame:
    """Return each grant's filter changes between consecutive batches. `hash_missed` flags an unchanged hash."""
    timeline = Timeline.of(audit)
    state = F.struct(
        timeline.position(F.col("batch_id")).alias("position"),
        or_rules(F.sort_array(F.collect_set("condiciones"))).alias("text"),
        F.sort_array(F.collect_set("hash_id")).alias("hashes"),
    )
    before, after = F.col("before"), F.col("after")
    return (
        audit.groupBy(*GRANT_KEY, "batch_id")
        .agg(state.alias("after"))
        .withColumn(
            "before",
            F.lag(after).over(Window.partitionBy(*GRANT_KEY).orderBy("batch_id")),
        )
        .filter((after.position == before.position + 1) & (after.text != before.text))
        .select(
            "batch_id",
            *GRANT_KEY,
            before.text.alias("condiciones_before"),
            after.text.alias("condiciones_after"),
            (before.hashes == after.hashes).alias("hash_missed"),
        )
    )


def get_policies_as_of(audit: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the distinct policies of the batch in effect at each timestamp."""
    timeline = Timeline.of(audit)
    batches = {ts: timeline.in_force_at(ts) for ts in timestamps}
    as_of_exprs = (
        F.when(F.col("batch_id") == batch_id, run_timestamp(ts))
        for ts, batch_id in batches.items()
    )
    return (
        audit.filter(
            F.col("batch_id").isin(
                [batch_id for batch_id in batches.values() if batch_id is not None]
            )
        )
        .select("batch_id", *_POLICY_KEY)
        .distinct()
        .select(
            F.explode(
                F.array_compact(F.array(*as_of_exprs).cast("array<timestamp>"))
            ).alias("as_of"),
            "*",
        )
    )


def estimate_audit_cardinality(audit: DataFrame) -> DataFrame:
    """Estimate the distinct principals and filters ever logged per dataset, per project (null dataset) and overall.

    The log is scanned once to build sketches per dataset, which are then merged for the rollup levels.
    """
    metrics = {"est_principals": "usuario", "est_filters": "condiciones"}
    sketches = (
        F.theta_sketch_agg(F.xxhash64(column), SKETCH_BITS).alias(name)
        for name, column in metrics.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in metrics
    )
    return (
        audit.groupBy("proyecto", "dataset")
        .agg(*sketches)
        .rollup("proyecto", "dataset")
        .agg(*estimates)
    )
