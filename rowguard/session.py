"""Spark session configuration, tuning thresholds and shared scratch storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from enum import Enum
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")

SQL_SETTINGS = {
    # Interpret quoted dates in filters as midnight UTC.
    "spark.sql.session.timeZone": "UTC",
    # Treat `${...}` in filters as literal text so it cannot expose config values or environment variables.
    "spark.sql.variable.substitute": "false",
    # Let AQE split skewed join partitions, including in streaming queries, even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.streaming.stateless.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rule text compresses well but is expensive per row, so avoid coalescing small shuffles into one partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Limit generated method size: many filters in one method would make it too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike the default INT96 encoding, this one has statistics that enable data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings that can only be applied at session startup. They do not affect results.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Spark adds this cost to each file's size and uses it as the minimum split size, even when cores are idle.
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


class Limit(Enum):
    """Thresholds at which a job switches execution strategy. They are set per session and do not affect results."""

    BROADCAST_BYTES = ("rowguard.broadcastBytes", 64 << 20)
    INLINE_FILTERS = ("rowguard.inlineFilters", 48)
    INLINE_CHARS = ("rowguard.inlineChars", 16_000)
    CLAUSES_PER_KEY = ("rowguard.clausesPerKey", 10_000)
    PATTERNS_PER_TASK = ("rowguard.patternsPerTask", 500_000)
    PARTS_BEFORE_COMPACTION = ("rowguard.partsBeforeCompaction", 16)

    def __init__(self, setting: str, default: int):
        self.setting = setting
        self.default = default

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


def build_session(
    app_name: str = "rowguard", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a Spark session and apply `configure`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | settings
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that filters and joins rely on."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rowguard-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet on shared storage and read it back, so it is computed once and survives executor loss.

    Downstream steps benefit from column pruning, and Spark plans their joins using the actual data size. A
    checkpoint would retain the plan's size estimate, which is too low after an explode and too high after joins.
    """
    path = scratch_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_total(df: DataFrame, value_col: Column) -> tuple[DataFrame, int]:
    """Materialize `df` and also return the sum of `value_col`, observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.sum(value_col).alias("total"))),
        observation.get["total"] or 0,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which Spark uses to choose broadcast joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_many_files(df: DataFrame) -> bool:
    """Return whether `df` has enough input files to use most cores, even if the files are not splittable."""
    return (
        2 * len(df._jdf.inputFiles()) > df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small batch input so expensive per-row work uses every core. Other inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = df.sparkSession._jconf.filesOpenCostInBytes()
    if df.isStreaming or 2 * estimate_size_bytes(df) > parallelism * min_split_bytes:
        return df
    return df.repartition(parallelism)


@contextmanager
def splits_by_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily partition file scans by actual file size, so they do not need `repartition_if_small`.

    The default open cost is 4 MB per file, which creates too many tasks for tiny files and too few for a small table.
    An open cost explicitly set on the session is left unchanged.
    """
    if spark.conf.get(_OPEN_COST_KEY, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_COST_KEY, "64k")
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_COST_KEY)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given columns, which the optimizer can prune from query plans."""
    return (
        spark.sql("SELECT 1")
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
