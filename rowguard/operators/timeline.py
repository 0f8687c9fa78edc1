"""Batch ordering and as-of lookups for the audit log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.arrays import count_at_most, step_lookup

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MAX_UNROLLED_SEARCH_SIZE = 64


@dataclass(frozen=True)
class Timeline:
    """The batch ids in ascending order, with each batch's earliest `fecha` in microseconds.

    There is one entry per sync run, regardless of the log's size, so an as-of lookup can be a column
    expression with no range join or shuffle.
    """

    batch_ids: list[int]
    starts: list[int]

    @classmethod
    def of(cls, audit: DataFrame) -> Timeline:
        """Build the timeline from an audit log."""
        batches = sorted(
            audit.groupBy("batch_id").agg(F.unix_micros(F.min("fecha"))).collect()
        )
        return cls(
            [batch_id for batch_id, _ in batches], [start for _, start in batches]
        )

    def merged(self, other: Timeline) -> Timeline:
        """Merge the timelines of two parts of a log, keeping the earliest start for a batch present in both."""
        starts: dict[int, int] = {}
        for batch_id, start in sorted(
            zip(self.batch_ids + other.batch_ids, self.starts + other.starts)
        ):
            starts.setdefault(batch_id, start)
        return Timeline(list(starts), list(starts.values()))

    def __len__(self) -> int:
        return len(self.batch_ids)

    def position(self, batch_id: Column) -> Column:
        """Return a batch's zero-based index in the timeline. Purged ids leave no gaps."""
        return _floor_index(self.batch_ids, batch_id)

    def batch_id(self, position: Column) -> Column:
        """Return the batch id at a position, or null if out of range."""
        return _array_element(self.batch_ids, position)

    def start(self, position: Column) -> Column:
        """Return the start time of the batch at a position, or null if out of range."""
        return F.timestamp_micros(_array_element(self.starts, position))

    def first_start_after(self, position: Column) -> Column:
        """Return the earliest start time among batches after a position, or null for the last batch."""
        return F.timestamp_micros(
            F.array_min(F.slice(_bigint_array(self.starts), position + 2, len(self)))
        )

    def in_force(self, as_of: Column) -> Column:
        """Return the highest batch id that had started by `as_of`, or null if none had."""
        activations = self._takeovers()
        return _array_element(
            list(activations.values()),
            _floor_index(list(activations), F.unix_micros(as_of)),
        )

    def in_force_at(self, as_of: datetime) -> int | None:
        """Return the batch id active at `as_of`. This is the scalar version of `in_force`."""
        return max(self.started_by(as_of), default=None)

    def started_by(self, as_of: datetime) -> list[int]:
        """Return the ids of batches that started at or before `as_of`. Naive datetimes are treated as UTC."""
        micros = (
            as_of.replace(tzinfo=as_of.tzinfo or timezone.utc) - EPOCH
        ) // timedelta(microseconds=1)
        return [
            batch_id
            for batch_id, start in zip(self.batch_ids, self.starts)
            if start <= micros
        ]

    def _takeovers(self) -> dict[int, int]:
        """Map ascending start times to the batch that becomes active, skipping any that start after a higher id."""
        activations, max_batch_id = {}, None
        for start, batch_id in sorted(zip(self.starts, self.batch_ids)):
            if max_batch_id is None or batch_id > max_batch_id:
                activations[start] = max_batch_id = batch_id
        return activations


def _bigint_array(values: list[int]) -> Column:
    return F.expr(f"CAST(array({', '.join(map(str, values))}) AS ARRAY<BIGINT>)")


def _array_element(values: list[int], position: Column) -> Column:
    return F.get(_bigint_array(values), position)


def _floor_index(bounds: list[int], value: Column) -> Column:
    """Return the index of the greatest bound <= `value`, or null. Long lists use a loop, not an unrolled search."""
    if len(bounds) <= _MAX_UNROLLED_SEARCH_SIZE:
        return step_lookup(
            value, bounds, [F.lit(index) for index in range(len(bounds))]
        ).cast("int")
    return (
        F.nullif(count_at_most(_bigint_array(bounds), len(bounds), value), F.lit(0)) - 1
    )
