"""Skew-tolerant joins, running totals, row numbering and row replication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.functions.hashing import row_digest
from rowguard.session import Limit, materialize

_KEY_HASH = "_key_hash"
_COPIES_PER_BLOCK = 10_000
_NUMBERING_BUCKETS = 4096


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, with a lookup table of any size.

    The lookup is broadcast if `lookup_bytes` is within the limit. Otherwise adaptive query execution splits skewed
    partitions across tasks. That requires both sides to come directly from a shuffle, which is not the case for a
    lookup just grouped by the join key. Adding a hash of the key to the join forces that shuffle. Only string keys
    are hashed, because equal values of different types may hash differently.
    """
    if lookup_bytes is not None and lookup_bytes <= Limit.BROADCAST_BYTES.of(
        df.sparkSession
    ):
        return df.join(F.broadcast(lookup), list(on), how)
    string_keys = [
        key
        for key in on
        if (key, "string") in df.dtypes and (key, "string") in lookup.dtypes
    ]
    left, right = (
        side.withColumn(_KEY_HASH, F.xxhash64(F.isnull(on[0]), *string_keys))
        for side in (df, lookup)
    )
    return left.join(right, [_KEY_HASH, *on], how).drop(_KEY_HASH)


def with_preceding_sum(
    df: DataFrame,
    order_by: str,
    amount: Column,
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `amount` over the preceding rows of each `per` group. `order_by` must be unique per group."""
    return totals_before(df, order_by, {output_col: amount}, per)


def totals_before(
    df: DataFrame, order_by: str, amounts: Mapping[str, Column], per: Sequence[str] = ()
) -> DataFrame:
    """Compute `with_preceding_sum` for several amounts, keyed by output column name.

    A plain window would sort an entire group in one task. Instead, rows are evenly range-partitioned and a window runs
    within each partition. One subtotal per partition is collected, for the group that may continue into the next.
    """
    amount_cols, offset_cols = (
        {name: f"{prefix}_{name}" for name in amounts}
        for prefix in ("_own", "_carried")
    )
    partitioned = df.withColumns(
        {
            "_group": row_digest(*per),
            **dict(zip(amount_cols.values(), amounts.values())),
        }
    )
    partitioned = materialize(
        partitioned.repartitionByRange("_group", order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy("_range", "_group").agg(
        F.array(*map(F.sum, amount_cols.values())).alias("subtotals")
    )
    last_groups = subtotals.groupBy("_range").agg(
        F.max(F.struct("_group", "subtotals"))
    )
    schema = pa.schema(
        {
            "_range": pa.int32(),
            "_group": pa.string(),
            **dict.fromkeys(offset_cols.values(), pa.int64()),
        }
    )
    offset_rows = []
    group = ""
    totals = [0] * len(amounts)
    for partition_id, (last_group, partial_sums) in sorted(last_groups.collect()):
        offset_rows.append(dict(zip(schema.names, (partition_id, group, *totals))))
        group, totals = last_group, (
            list(map(add, totals, partial_sums))
            if last_group == group
            else partial_sums
        )
    offsets = df.sparkSession.createDataFrame(pa.Table.from_pylist(offset_rows, schema))
    window = Window.partitionBy("_range", "_group").orderBy(order_by)
    summed = partitioned.withColumns(
        {
            name: F.sum(amount_cols[name]).over(window) - F.col(amount_cols[name])
            for name in amounts
        }
    )
    total_cols = (
        (F.col(name) + F.coalesce(offset_cols[name], F.lit(0))).alias(name)
        for name in amounts
    )
    return summed.join(F.broadcast(offsets), ["_range", "_group"], "left").select(
        *df.columns, *total_cols
    )


def repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row `n_copies` times, repartitioning in blocks so that a large count does not overload one task."""

    def explode_range(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))

    remaining = F.col("_copies") - F.col("_block") * _COPIES_PER_BLOCK
    return (
        df.withColumn("_copies", n_copies)
        .filter("_copies > 0")
        .withColumn(
            "_block", explode_range(F.ceil(F.col("_copies") / _COPIES_PER_BLOCK))
        )
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn(
            "_copy", explode_range(F.least(remaining, F.lit(_COPIES_PER_BLOCK)))
        )
        .drop("_copies", "_block", "_copy")
    )


def deterministic_id(key: str) -> Column:
    """Return a compact, unique integer id for each value of a unique column.

    Values are ranked within hash buckets. Unlike a generated id, the result is stable across task retries.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_NUMBERING_BUCKETS))
    return (
        F.row_number().over(Window.partitionBy(bucket).orderBy(key)).cast("bigint")
        * _NUMBERING_BUCKETS
        + bucket
    )
