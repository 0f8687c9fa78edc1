"""Write extracts partitioned by principal in a single pass."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.functions.naming import sanitize_identifier
from rowguard.operators.access import TableAccess
from rowguard.operators.entitlements import entitlements
from rowguard.session import has_many_files, splits_by_size
from rowguard.sources.store import Store

EXTRACTS = "extracts"
# Lists folders from earlier runs, relative to the store. They are no longer read, and retention should remove them.
SUPERSEDED = "superseded_extracts"

_PARTITION_COLUMN = "extract_for"
_MAX_READABLE_CHARS = 48


def _partition_key(principal: Column) -> Column:
    """Build a partition value that is unique per principal, even on case-insensitive storage."""
    readable_prefix = F.lower(
        F.substring(sanitize_identifier(principal), 1, _MAX_READABLE_CHARS)
    )
    return F.concat_ws("-", readable_prefix, F.sha2(principal, 256))


def write_extracts(
    store: Store, rows: DataFrame, access: TableAccess, *measures: Column
) -> DataFrame:
    """Replace the store's extracts with one per principal with visible rows, and return the manifest.

    The manifest has a row for every principal with a policy: `usuario`, `n_rows`, the `measures` aggregated over
    the extract as read back, and its `folder` relative to the store's `EXTRACTS` table. A large extract is
    written by multiple tasks. The replaced folders are recorded in `SUPERSEDED` in the same transaction.
    """
    txn = store.begin()
    old_folders = F.lit(txn.folders.get(EXTRACTS, [])).cast("array<string>")
    txn.append(
        SUPERSEDED,
        store.spark.range(1).select(
            F.explode(old_folders).alias("folder"), F.now().alias("since")
        ),
    )
    with splits_by_size(rows.sparkSession) if has_many_files(rows) else nullcontext():
        rebalanced = entitlements(rows, access, _PARTITION_COLUMN).hint(
            "rebalance", _PARTITION_COLUMN
        )
        # The partition value is long and compresses poorly, so add it after the shuffle.
        keyed_rows = rebalanced.withColumn(
            _PARTITION_COLUMN, _partition_key(F.col(_PARTITION_COLUMN))
        )
        written = txn.replace(EXTRACTS, keyed_rows, partition_by=_PARTITION_COLUMN)
    txn.commit()
    partition_stats = written.groupBy(_PARTITION_COLUMN).agg(
        F.count("*").alias("n_rows"), *measures
    )
    return (
        access.members.select(
            "usuario", _partition_key(F.col("usuario")).alias(_PARTITION_COLUMN)
        )
        .join(partition_stats, _PARTITION_COLUMN, "left")
        .fillna(0, ["n_rows"])
        .withColumn(
            "folder", F.concat(F.lit(f"{_PARTITION_COLUMN}="), _PARTITION_COLUMN)
        )
        .drop(_PARTITION_COLUMN)
    )


def read_extract(store: Store, principal: str) -> DataFrame:
    """Read a principal's current extract. It is empty once their grant is revoked and the extracts are rewritten."""
    return (
        store.read(EXTRACTS)
        .filter(F.col(_PARTITION_COLUMN) == _partition_key(F.lit(principal)))
        .drop(_PARTITION_COLUMN)
    )
