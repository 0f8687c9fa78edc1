"""Shared Spark helpers for document columns, intermediate tables and global row numbering."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.arrays import SLICE_BYTES
from rowguard.session import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# `monotonically_increasing_id` stores the per-partition row number in this many low bits, below the partition id.
_ROW_BITS = 33


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table `documents.parquet` of a folder."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless already configured. The JVM and Python each hold several copies."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(SLICE_BYTES))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def pack_other_columns(docs: DataFrame) -> Column:
    """Pack all columns except `text` into an `others` struct to avoid name collisions with an operator's columns."""
    return F.struct(
        *(quoted_col(name) for name in docs.columns if name != "text")
    ).alias("others")


def content_hash(docs: DataFrame) -> Column:
    """Hash all columns to break ties between rows that share a `doc_id`. Exact duplicates get the same hash."""
    return F.xxhash64(F.isnull("text"), "text", F.to_json(pack_other_columns(docs)))


def restore_columns(docs: DataFrame, text_changed: Column) -> list[Column]:
    """Rebuild the columns of `docs` from `others` and `text`, recomputing `n_chars` where `text_changed` is true."""
    columns = {
        name: F.col(name) if name == "text" else F.col("others")[name]
        for name in docs.columns
    }
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        columns["n_chars"] = F.when(text_changed, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return [column.alias(name) for name, column in columns.items()]


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def write_table(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write a Parquet table and read it back. Spark cleans up the shuffle files as soon as the write completes."""
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.option("parquet.block.size", 32 << 20).parquet(
            path, mode=mode, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Compute `frame` once into a table under `spark.checkpoint.dir`, where it outlives any executor."""
    return write_table(df, scratch_folder(df.sparkSession, "result"))


class ScratchSpace:
    """Context manager for intermediate tables in a temporary directory on shared storage, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_folder(spark, "work")
        self._n_tables = 0

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(
            path, True
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` like the module-level `keep`, but only for the duration of the `with` block."""
        self._n_tables += 1
        return write_table(df, f"{self._folder}/{self._n_tables}")


def range_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition `df` by `sort_cols` and sort within each partition.

    Ties are split by source partition id, which avoids skew from hot keys and is deterministic across task retries.
    """
    return df.repartitionByRange(
        *sort_cols, F.spark_partition_id()
    ).sortWithinPartitions(*sort_cols)


def totals_before(df: DataFrame, partition_id: Column, amount: Column) -> Column:
    """Return the sum of `amount` over all preceding partitions. Embeds one value per partition in the query plan."""
    totals = dict(df.groupBy(partition_id).agg(F.sum(amount)).collect())
    prefix_sums = list(
        accumulate((totals.get(i, 0) for i in range(max(totals, default=0))), initial=0)
    )
    return F.from_json(F.lit(json.dumps(prefix_sums)), "array<bigint>")[
        partition_id.cast("int")
    ]


def with_global_rank(
    df: DataFrame, *sort_cols: Column | str, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Add `rank`, a zero-based global row number ordered by `sort_cols`, without shuffling to a single partition."""
    indexed = range_sort(df, *sort_cols).withColumn(
        "rank", F.monotonically_increasing_id()
    )
    materialized = scratch.keep(indexed) if scratch else keep(indexed)
    partition_offset = totals_before(
        materialized, F.shiftright("rank", _ROW_BITS), F.lit(1)
    )
    return materialized.withColumn(
        "rank", partition_offset + F.col("rank") % (1 << _ROW_BITS)
    )
