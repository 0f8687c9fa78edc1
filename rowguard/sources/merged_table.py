"""Merge-on-read store tables that support frequent small updates without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.session import Limit
from rowguard.sources.store import Transaction, Snapshot


def append_and_compact(
    txn: Transaction,
    table: str,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append `merge_fn(df)`, compact the table if needed, and return the appended rows read back from storage.

    Compaction is tiered: every N appends are merged into one part, every N of those into a larger part, and so on,
    where N is `Limit.PARTS_BEFORE_COMPACTION`. This keeps both the part count and write amplification low.
    """
    written_df = txn.append(table, merge_fn(df))
    merge_factor = max(Limit.PARTS_BEFORE_COMPACTION.of(txn.spark), 2)
    count = txn.notes[f"{table}.appends"] = txn.notes.get(f"{table}.appends", 0) + 1
    while count % merge_factor == 0:
        txn.compact(table, merge_factor, merge_fn)
        count //= merge_factor
    return written_df


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table: updates are appended, then aggregated by key at read time.

    `combine` maps each value column to an associative aggregate function: `sum`, `min` or `max`.
    Aggregated rows that do not satisfy the `keep` predicate are dropped.
    """

    name: str
    keys: Sequence[str]
    combine: Mapping[str, str]
    keep: str = "TRUE"

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return one aggregated row per key."""
        return self._combined(snapshot.read(self.name))

    def merge(self, txn: Transaction, updates_df: DataFrame) -> None:
        """Merge `updates_df` into the table."""
        append_and_compact(txn, self.name, updates_df, self._combined)

    def _combined(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.call_function(agg_func, F.col(name)).alias(name)
            for name, agg_func in self.combine.items()
        )
        return df.groupBy(*self.keys).agg(*agg_exprs).filter(self.keep)
