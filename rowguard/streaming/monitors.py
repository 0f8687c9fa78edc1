"""Streaming jobs that monitor the audit log and read requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowguard.operators.joins import lookup_join
from rowguard.operators.requests import authorize_requests
from rowguard.operators.timeline import Timeline
from rowguard.schemas import CURRENT, DEPRECATED, GRANT_KEY
from rowguard.sources.merged_table import MergedTable, append_and_compact
from rowguard.sources.store import Transaction, Store
from rowguard.streaming.progress import create_store_writer

_WINDOW_KEY = ["usuario", "window_start"]
_DENIED_REQUESTS = "denied_requests"
_GRANT_STATES = MergedTable(
    "grant_states", GRANT_KEY, {"first_batch_id": "min", "latest": "max"}
)
# A window is recounted whenever it receives a request. Counts never decrease, so the maximum is the latest value.
ALERTS = MergedTable(
    "alerts", _WINDOW_KEY, {"n_denied": "max", "first_at": "min", "last_at": "max"}
)
_ALERT_SCHEMA = "usuario STRING, window_start TIMESTAMP, n_denied BIGINT, first_at TIMESTAMP, last_at TIMESTAMP"


def track_grant_states(audit_stream: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the latest state of each grant, tolerating out-of-order and duplicate rows."""
    states_df = audit_stream.select(
        *GRANT_KEY,
        F.col("batch_id").alias("first_batch_id"),
        F.struct(
            F.col("batch_id").alias("last_batch_id"), "fecha", "condiciones"
        ).alias("latest"),
    )
    store.ensure(_GRANT_STATES.name, states_df.schema)
    return create_store_writer(
        states_df, store, _GRANT_STATES.name, _GRANT_STATES.merge
    )


def grant_states(store: Store) -> DataFrame:
    """Read the output of `track_grant_states`. `estado` is derived on read, since one new batch affects every grant."""
    snapshot = store.snapshot()
    max_batch_id = (
        snapshot.read(_GRANT_STATES.name).agg(F.max("latest.last_batch_id")).scalar()
    )
    estado = (
        F.when(F.col("latest.last_batch_id") == max_batch_id, CURRENT)
        .otherwise(DEPRECATED)
        .alias("estado")
    )
    return _GRANT_STATES.read(snapshot).select(
        *GRANT_KEY,
        "first_batch_id",
        "latest.last_batch_id",
        "latest.condiciones",
        "latest.fecha",
        estado,
    )


def alert_on_denied_reads(
    requests: DataFrame,
    audit: DataFrame,
    store: Store,
    window_duration: str = "10 minutes",
    min_denied: int = 5,
) -> DataStreamWriter:
    """Upsert into `ALERTS` the windows in which a principal had at least `min_denied` distinct denied requests.

    Denied requests are stored, and only the windows affected by a micro-batch are recounted. This keeps counts exact
    for late and duplicate requests without unbounded streaming state.
    """
    timeline = Timeline.of(audit)
    store.ensure(ALERTS.name, StructType.fromDDL(_ALERT_SCHEMA))
    window_start = F.col("window_start")

    def update_alerts(txn: Transaction, batch_df: DataFrame) -> None:
        effective_batches = (
            batch_df.select(timeline.in_force(F.col("requested_at")))
            .dropna()
            .distinct()
            .collect()
        )
        effective_audit_df = audit.filter(
            F.col("batch_id").isin([batch_id for (batch_id,) in effective_batches])
        )
        denied_df = authorize_requests(batch_df, effective_audit_df, timeline).filter(
            ~F.col("granted")
        )
        windowed_df = denied_df.withColumn(
            "window_start", F.window("requested_at", window_duration).start
        )
        new_denied_df = append_and_compact(
            txn,
            _DENIED_REQUESTS,
            windowed_df.select(*_WINDOW_KEY, "request_id", "requested_at"),
        )
        bounds = new_denied_df.agg(
            F.unix_micros(F.min(window_start)), F.unix_micros(F.max(window_start))
        ).first()
        if None in bounds:
            return
        in_range_df = txn.read(_DENIED_REQUESTS).filter(
            window_start.between(
                *(F.timestamp_micros(F.lit(micros)) for micros in bounds)
            )
        )
        affected_df = lookup_join(
            in_range_df,
            new_denied_df.select(*_WINDOW_KEY).distinct(),
            _WINDOW_KEY,
            "left_semi",
        )
        counts_df = affected_df.groupBy(*_WINDOW_KEY).agg(
            F.countDistinct("request_id").alias("n_denied"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        ALERTS.merge(txn, counts_df.filter(F.col("n_denied") >= min_denied))

    return create_store_writer(
        requests.dropna(subset=["usuario"]), store, ALERTS.name, update_alerts
    )
