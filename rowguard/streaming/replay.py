"""Replay a stored table as a stream, for backfills and test runs."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.operators.timeline import EPOCH
from rowguard.sources.filesystem import HadoopDirectory

MAX_TIMESTAMP = datetime.max.replace(tzinfo=timezone.utc)


class TableReplay:
    """Replay all rows of a table, unchanged, through a file `stream`, batched by the timestamp in `arrival_col`."""

    def __init__(self, df: DataFrame, arrival_col: str, landing_path: str):
        landing_dir = HadoopDirectory(df.sparkSession, landing_path)
        landing_dir.create()
        self._rows = df
        self._arrival = arrival_col
        self._folder = landing_dir.path
        self.stream = df.sparkSession.readStream.schema(df.schema).parquet(self._folder)

    def waves(self, n_batches: int = 2) -> Iterator[datetime]:
        """Write one batch per equal time interval, yielding the interval's exclusive upper bound after each write.

        The last batch contains all remaining rows and yields `MAX_TIMESTAMP`.
        """
        arrival_micros = F.unix_micros(self._arrival)
        min_micros, max_micros = (
            micros or 0
            for micros in self._rows.agg(
                F.min(arrival_micros), F.max(arrival_micros)
            ).first()
        )
        pending_df = self._rows
        for batch_no in range(1, n_batches):
            cutoff = EPOCH + timedelta(
                microseconds=min_micros
                + (max_micros - min_micros) * batch_no // n_batches
            )
            self._land(pending_df.filter(F.col(self._arrival) < cutoff))
            pending_df = self._rows.filter(
                (F.col(self._arrival) >= cutoff) | F.col(self._arrival).isNull()
            )
            yield cutoff
        self._land(pending_df)
        yield MAX_TIMESTAMP

    def _land(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._folder)
