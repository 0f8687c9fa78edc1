"""Deterministic shuffling into shards of equal row count.

Rows are numbered in `doc_id` order, and a Feistel network maps each row number to its shuffled position. The network's
domain size is a power of four, so out-of-range results are permuted again until they are in range (cycle walking;
Black and Rogaway, 2002). Shard and slot are derived from the position, so the seed and the row count are enough to
map a row to its position or a position back to its row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.llm.arrays import mix64
from rowguard.llm.tables import content_hash, with_global_rank

_FEISTEL_STEPS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of `range(size)`, determined by `seed`."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions. Position p is slot `p // n_shards` of shard `p % n_shards`."""
        return self._walk(row_numbers, self._keys())

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers (the inverse permutation)."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = mix64(np.full(_FEISTEL_STEPS, self.seed % 2**64, np.uint64))
        return mix64(seeds + np.arange(1, _FEISTEL_STEPS + 1, dtype=np.uint64))

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Return every row of `docs` with `shard` and `slot` columns added or replaced.

    Shard sizes differ by at most one row, and each shard's slots are contiguous from 0. The result depends on the rows
    and the seed, not on input order or partitioning. Null ids are ranked first, ties on id are broken by content hash,
    and duplicate rows each get their own slot. Identical texts are distributed like any other rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    rows = docs.select(
        "doc_id", content_hash(docs).alias("content"), F.struct("*").alias("row")
    )
    ranked = with_global_rank(rows, "doc_id", "content")
    permutation = Permutation(ranked.count(), seed)
    permute_udf = F.arrow_udf(
        lambda ranks: pa.array(permutation.positions(ranks.to_numpy())), "bigint"
    )
    other_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return ranked.select("row", permute_udf("rank").alias("position")).select(
        *other_cols,
        (F.col("position") % n_shards).cast("int").alias("shard"),
        F.expr(f"position DIV {n_shards}").alias("slot"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by `shard`.

    Multiple tasks can write each shard. Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
