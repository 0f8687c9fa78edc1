"""Exactly-once streaming writes to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowguard.sources.store import Transaction, Store


def create_store_writer(
    stream: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that runs `process_batch` on each micro-batch in a single store transaction.

    Spark may replay a micro-batch after a failure. The micro-batch id is committed atomically with its writes, so
    replays are detected and skipped. The checkpoint is kept inside the store, so it cannot be used with the wrong one.
    """
    progress_key = f"{job_name}.micro_batch"

    def write_batch_once(batch_df: DataFrame, micro_batch_id: int) -> None:
        txn = store.begin()
        if micro_batch_id > txn.notes.get(progress_key, -1):
            txn.notes[progress_key] = micro_batch_id
            process_batch(txn, batch_df)
            txn.commit()

    return stream.writeStream.foreachBatch(write_batch_once).option(
        "checkpointLocation", f"{store.root}/progress/{job_name}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start the stream, process all available data, and stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
