"""Streams with row-level security, filtered for one principal or aggregated for every principal."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowguard.operators.access import AUDIENCE, TableAccess
from rowguard.operators.enforce import PolicyHistory, judge_on_arrival, secure_read
from rowguard.operators.entitlements import sum_or_zero
from rowguard.schemas import TableName
from rowguard.sources.merged_table import MergedTable, append_and_compact
from rowguard.sources.store import Transaction, Store
from rowguard.streaming.progress import create_store_writer

DELIVERED = "delivered"
DAILY_TOTALS = MergedTable(
    "daily_totals", ["usuario", "day"], {"n_rows": "sum", "total": "sum"}
)


def secure_stream(
    stream_df: DataFrame,
    catalog_df: DataFrame,
    table: TableName,
    principal: str,
    output: str,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Append rows visible to the principal to a Parquet directory, using the policies in effect at stream start."""
    visible_df = secure_read(stream_df, catalog_df, table, principal)
    return visible_df.writeStream.format("parquet").options(
        path=output, checkpointLocation=checkpoint_dir
    )


def secure_stream_live(
    stream_df: DataFrame,
    read_audit: Callable[[], DataFrame],
    table: TableName,
    principal: str,
    arrival_col: str,
    store: Store,
) -> DataStreamWriter:
    """Append rows visible to the principal to the store's `DELIVERED` table, picking up policy changes.

    Each row is evaluated against the policy batch in effect at its `arrival_col` timestamp, so delays and restarts
    do not affect access decisions. A file-based audit log is rescanned only when its files change, and is read
    incrementally if files were only added.
    """
    store.ensure(
        DELIVERED,
        stream_df.select(F.lit(0).cast("bigint").alias("batch_id"), "*").schema,
    )
    apply_policies, history, cached_files, cached_plan_hash = None, None, set(), None

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        nonlocal apply_policies, history, cached_files, cached_plan_hash
        audit_df = read_audit()
        files, plan_hash = set(audit_df.inputFiles()), audit_df.semanticHash()
        if not files or (files, plan_hash) != (cached_files, cached_plan_hash):
            if cached_files and cached_files < files and _is_plain_scan(audit_df):
                history = PolicyHistory.of(
                    _filter_by_file_names(audit_df, files - cached_files),
                    table,
                    principal,
                    known=history,
                )
            else:
                history = PolicyHistory.of(audit_df, table, principal, known=None)
            apply_policies, cached_files, cached_plan_hash = (
                judge_on_arrival(batch_df, history, arrival_col),
                files,
                plan_hash,
            )
        append_and_compact(txn, DELIVERED, apply_policies(batch_df))

    return create_store_writer(stream_df, store, DELIVERED, process_batch)


def _is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` is a file scan with no transformations, so that new files can only add rows."""
    return df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"


def _filter_by_file_names(scan_df: DataFrame, files: set[str]) -> DataFrame:
    """Keep rows from any file whose base name matches one of `files`. Spark prunes the others without opening them."""
    file_names = {
        path_variant.rpartition("/")[2]
        for file in files
        for path_variant in (file, unquote(file))
    }
    return scan_df.filter(F.col("_metadata.file_name").isin(file_names))


def entitlements_stream(
    stream_df: DataFrame, access: TableAccess, time_col: str, amount: str, store: Store
) -> DataStreamWriter:
    """Incrementally update `DAILY_TOTALS` for every principal.

    Totals are kept in the store rather than in streaming state, so late-arriving rows always count towards their
    event date, with no watermark and no state held in executor memory.
    """
    visible_df = access.visible(stream_df).select(
        AUDIENCE, F.to_date(time_col).alias("day"), amount
    )

    def compute_daily_totals(df: DataFrame) -> DataFrame:
        daily_df = df.groupBy(AUDIENCE, "day").agg(
            F.count("*").alias("n_rows"), sum_or_zero(amount).alias("total")
        )
        return access.to_holders(daily_df)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        DAILY_TOTALS.merge(txn, compute_daily_totals(batch_df))

    store.ensure(DAILY_TOTALS.name, compute_daily_totals(visible_df).schema)
    return create_store_writer(visible_df, store, DAILY_TOTALS.name, process_batch)
