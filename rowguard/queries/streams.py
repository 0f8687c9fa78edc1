"""Streaming jobs that replay a full table in two increments, stopping and restarting the query in between."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.operators.timeline import Timeline
from rowguard.queries.company import INVOICES, Company, employee_principal
from rowguard.streaming import delivery, monitors
from rowguard.streaming.progress import run_available_now
from rowguard.streaming.replay import TableReplay


def _create_replay(
    company: Company, table: str, arrival_col: str = "received_at"
) -> TableReplay:
    return TableReplay(company[table], arrival_col, company.scratch(table))


def secure_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoices visible to Iñés and return the output."""
    company = Company(spark, data_dir)
    replay = _create_replay(company, "invoices")
    catalog = company["live_policies"]
    output_dir = company.scratch("delivered")
    checkpoint_dir = company.scratch("progress")
    for _ in replay.waves():
        run_available_now(
            delivery.secure_stream(
                replay.stream,
                catalog,
                INVOICES,
                employee_principal("iñés"),
                output_dir,
                checkpoint_dir,
            )
        )
    return spark.read.schema(replay.stream.schema).parquet(output_dir)


def secure_stream_live_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the invoices visible to Nerea while new policy batches arrive in the audit log."""
    company = Company(spark, data_dir)
    replay = _create_replay(company, "invoices")
    store = company.new_store()
    timeline = Timeline.of(company["policy_audit"])
    for replay_time in replay.waves():
        read_audit_log = partial(
            company["policy_audit"].filter,
            F.col("batch_id").isin(timeline.started_by(replay_time)),
        )
        run_available_now(
            delivery.secure_stream_live(
                replay.stream,
                read_audit_log,
                INVOICES,
                employee_principal("nerea"),
                "received_at",
                store,
            )
        )
    delivered = store.read(delivery.DELIVERED)
    return delivered.select(
        "batch_id", "invoice_id", "market", "status", "amount_cents", "received_at"
    )


def entitlements_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the invoice stream into daily totals per principal."""
    company = Company(spark, data_dir)
    replay = _create_replay(company, "invoices")
    store = company.new_store()
    access = company.access(INVOICES)
    for _ in replay.waves():
        run_available_now(
            delivery.entitlements_stream(
                replay.stream, access, "issued_at", "amount_cents", store
            )
        )
    totals = delivery.DAILY_TOTALS.read(store.snapshot())
    return totals.withColumnsRenamed({"day": "issue_date", "total": "total_cents"})


def audit_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and return the latest known state of each grant."""
    company = Company(spark, data_dir)
    replay = _create_replay(company, "policy_audit", "fecha")
    store = company.new_store()
    for _ in replay.waves():
        run_available_now(monitors.track_grant_states(replay.stream, store))
    return monitors.grant_states(store)


def denied_reads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for principals with five or more denied reads in a ten-minute window."""
    company = Company(spark, data_dir)
    replay = _create_replay(company, "read_requests")
    store = company.new_store()
    for _ in replay.waves():
        run_available_now(
            monitors.alert_on_denied_reads(
                replay.stream, company["policy_audit"], store
            )
        )
    return monitors.ALERTS.read(store.snapshot())
