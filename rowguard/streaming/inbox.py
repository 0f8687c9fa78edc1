"""Watch an inbox and sync each delivery of rule sheets as one batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowguard.plans.policy_store import PolicyStore
from rowguard.plans.sync import SyncOptions, prepare_sync
from rowguard.session import scratch_folder
from rowguard.sources.files import DEFAULT_DELIVERY_DATE
from rowguard.sources.merged_table import append_and_compact
from rowguard.sources.sheets import SheetReadResult, read_sheets
from rowguard.sources.store import Transaction
from rowguard.streaming.progress import run_available_now, create_store_writer

LATE_FILES = "late_files"

_ARRIVED_SHEETS = "arrived_sheets"
_DELIVERIES = "deliveries"
_WAITING = "waiting"


def make_grace_period_cutoff(
    days: int = 1, now: Callable[[], datetime] = lambda: datetime.now(timezone.utc)
) -> Callable[[], date]:
    """Return a cutoff function that closes a delivery `days` days after its delivery date ends, in UTC."""
    return lambda: now().date() - timedelta(days=days)


@dataclass(frozen=True)
class InboxWatcher:
    """Parse and store files as they arrive, and sync each delivery once it closes.

    The files in a delivery form one version of the sheet, so a partial sync would revoke valid grants.
    Deliveries dated before the `open_from` cutoff are closed. They are synced in date order, each in its own commit.
    A rejected delivery is recorded but gets no batch id. A file that arrives after its delivery, or a later one, was
    synced is recorded in `LATE_FILES` and does not affect policies. Undated files count as rejected in every delivery.
    """

    store: PolicyStore
    tables: DataFrame
    open_from: Callable[[], date] = make_grace_period_cutoff()
    options: SyncOptions = SyncOptions(deprecate=True)

    def catch_up(self, files: DataFrame) -> None:
        """Ingest new files, sync every delivery that has closed since the last run, and stop.

        `files` is either a stream or a full inbox listing from `read_folder`, in which case only unseen paths are ingested.
        """
        self.store.create()
        if files.isStreaming:
            run_available_now(
                create_store_writer(files, self.store, _ARRIVED_SHEETS, self._take_in)
            )
            self._sync_closed(strays=None)
        else:
            self._take_in_unknown(
                files.filter(F.col("delivery") != DEFAULT_DELIVERY_DATE)
            )
            self._sync_closed(
                strays=files.filter(F.col("delivery") == DEFAULT_DELIVERY_DATE)
            )

    def start(
        self, read_inbox: Callable[[], DataFrame], trigger_interval: str = "1 minute"
    ) -> StreamingQuery:
        """Run `catch_up` on a processing-time trigger, so closed deliveries are synced even if no new file arrives."""
        spark = self.store.spark
        ticks = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        writer = ticks.writeStream.foreachBatch(lambda *_: self.catch_up(read_inbox()))
        return writer.trigger(processingTime=trigger_interval).start(
            checkpointLocation=scratch_folder(spark, "ticks")
        )

    def deliveries(self) -> dict[date, str]:
        """Return the status of each delivery seen so far."""
        statuses = self.store.snapshot().notes.get(_DELIVERIES, {})
        return {
            date.fromisoformat(day): status for day, status in sorted(statuses.items())
        }

    def _take_in_unknown(self, files: DataFrame) -> None:
        txn = self.store.begin()
        if _ARRIVED_SHEETS in txn.schemas:
            files = files.join(
                SheetReadResult(txn.read(_ARRIVED_SHEETS)).files,
                "file_path",
                "left_anti",
            )
        if not files.isEmpty():
            self._take_in(txn, files)
            txn.commit()

    def _take_in(self, txn: Transaction, files: DataFrame) -> None:
        statuses = txn.notes.setdefault(_DELIVERIES, {})
        processed_dates = (
            date.fromisoformat(day)
            for day, status in statuses.items()
            if status != _WAITING
        )
        watermark = max(processed_dates, default=DEFAULT_DELIVERY_DATE)
        delivery = F.col("delivery")

        def drop_processed_rules(parsed_df: DataFrame) -> DataFrame:
            return parsed_df.filter((F.col("row_no") == 0) | (delivery > watermark))

        parsed_df = read_sheets(files, self.options.n_pairs).parsed
        new_files_df = SheetReadResult(
            append_and_compact(txn, _ARRIVED_SHEETS, parsed_df, drop_processed_rules)
        ).files
        delivery_dates = [
            row.delivery for row in new_files_df.select(delivery).distinct().collect()
        ]
        if any(day <= watermark for day in delivery_dates):
            txn.append(LATE_FILES, new_files_df.filter(delivery <= watermark))
        statuses.update(
            {day.isoformat(): _WAITING for day in delivery_dates if day > watermark}
        )

    def _sync_closed(self, strays: DataFrame | None) -> None:
        txn = self.store.begin()
        statuses = txn.notes.get(_DELIVERIES, {})
        cutoff_date = self.open_from()
        for day in sorted(map(date.fromisoformat, statuses)):
            if day < cutoff_date and statuses[day.isoformat()] == _WAITING:
                sheets = SheetReadResult(
                    txn.read(_ARRIVED_SHEETS).filter(F.col("delivery") == day),
                    self.options.n_pairs,
                )
                sheets = sheets if strays is None else sheets.with_strays(strays)
                run_at = datetime.combine(day, time(), timezone.utc)
                statuses[day.isoformat()] = str(
                    prepare_sync(txn, sheets, self.tables, run_at, self.options)
                )
                txn.commit()
