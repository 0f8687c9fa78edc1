"""Enforce row-level security when reading a protected table as a given principal.

A row is visible if it matches any of the principal's filters on the table. A missing policy, a null result or an
invalid filter grants no access.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.operators.audit import run_timestamp
from rowguard.operators.filter_index import MATCHES, FilterIndex
from rowguard.operators.timeline import Timeline
from rowguard.schemas import TableName
from rowguard.session import materialize


def _filter_policies(
    policies: DataFrame, table: TableName, principal: str
) -> DataFrame:
    return policies.filter(table.matches() & (F.col("usuario") == principal))


def _with_pushdown_barrier(visible: DataFrame) -> DataFrame:
    """Prevent downstream operations from being evaluated on hidden rows.

    Spark pushes later filters and joins below the policy filter where it can, and an error raised there could leak a
    hidden value. It cannot push them below an observed count, as that would change it. Column pruning still applies.
    """
    return visible.observe(f"visible-{uuid.uuid4().hex}", F.count("*").alias("n_rows"))


def allowed_rows(
    df: DataFrame, filters: DataFrame, filter_col: str = "condiciones"
) -> DataFrame:
    """Return the rows of a batch or streaming DataFrame that match any filter in `filter_col`."""
    disjuncts = filters.select(
        F.lit(0).cast("bigint").alias("filter_id"),
        F.col(filter_col).alias("condiciones"),
    )
    return _with_pushdown_barrier(FilterIndex.build(disjuncts, df).matching(df))


def secure_read(
    df: DataFrame, catalog: DataFrame, table: TableName, principal: str
) -> DataFrame:
    """Return the rows of `table` visible to the principal. Streams use the policies in effect at call time.

    A typical policy becomes a filter that is pushed down to the scan. One with thousands of OR clauses becomes a
    join, so its cost per row does not grow with its length.
    """
    return allowed_rows(df, _filter_policies(catalog, table, principal))


def secure_read_as_of(
    df: DataFrame,
    audit: DataFrame,
    table: TableName,
    principal: str,
    as_of: datetime,
    arrival_col: str,
) -> DataFrame:
    """Return rows that arrived by `as_of` and were allowed by the policy batch then in effect, with its `batch_id`."""
    batch_id = Timeline.of(audit).in_force_at(as_of)
    arrived = df.filter(F.col(arrival_col) <= run_timestamp(as_of))
    visible = secure_read(
        arrived, audit.filter(F.col("batch_id") == batch_id), table, principal
    )
    return visible.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")


class PolicyHistory(NamedTuple):
    """Audit batch start times and one principal's `filters` on one table, with the batch ID as `filter_id`."""

    timeline: Timeline
    filters: DataFrame

    @classmethod
    def of(
        cls,
        audit: DataFrame,
        table: TableName,
        principal: str,
        known: PolicyHistory | None,
    ) -> PolicyHistory:
        """Build the history from an audit log, or merge new audit rows into `known`. Reprocessing is idempotent."""
        timeline = Timeline.of(audit)
        filters = _filter_policies(audit, table, principal).select(
            F.col("batch_id").alias("filter_id"), "condiciones"
        )
        if known:
            timeline = timeline.merged(known.timeline)
            filters = filters.union(known.filters)
        return cls(timeline, materialize(filters.distinct()))


def judge_on_arrival(
    template_df: DataFrame, history: PolicyHistory, arrival_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that filters each row by the policy batch in effect at its `arrival_col` time.

    The transform accepts DataFrames with the same columns as `template_df` and adds `batch_id`.
    """
    active_batch_id = history.timeline.in_force(F.col(arrival_col))
    index = FilterIndex.build(history.filters, template_df)

    def apply_policies(df: DataFrame) -> DataFrame:
        allowed = index.tag(df).filter(F.array_contains(MATCHES, active_batch_id))
        return _with_pushdown_barrier(
            allowed.select(active_batch_id.alias("batch_id"), "*").drop(MATCHES)
        )

    return apply_policies
