"""Tests for streaming restarts, micro-batch replay and late-arriving data."""

import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from rowguard.operators.access import TableAccess
from rowguard.operators.enforce import judge_on_arrival
from rowguard.operators.timeline import Timeline
from rowguard.plans.policy_store import PolicyStore
from rowguard.plans.sync import REJECTED_FILES
from rowguard.session import Limit
from rowguard.sources.files import read_folder
from rowguard.sources.store import Store
from rowguard.streaming import delivery, monitors
from rowguard.streaming.inbox import LATE_FILES, InboxWatcher
from rowguard.streaming.progress import run_available_now, create_store_writer
from tests.support.builders import (
    SALES,
    at,
    catalog,
    build_csv_sheet,
    table,
    warehouse,
    workbook,
)
from tests.support.compare import assert_rows, get_executed_plan


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends a DataFrame to the landing directory and returns a stream over it."""

    def append_and_read_stream(df):
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        return spark.readStream.schema(df.schema).parquet(f"{tmp_path}/landing")

    return append_and_read_stream


def audit(spark, *rows):
    """Build a policy audit log for user ana from (batch ID, timestamp, predicate) tuples."""
    return table(
        spark,
        "policy_audit",
        [
            (*SALES, "ana", "p", predicate, ts, batch_id)
            for batch_id, ts, predicate in rows
        ],
    )


@pytest.mark.parametrize("committed", [False, True])
def test_micro_batch_is_written_exactly_once_after_failure(
    spark, store, arrive, committed
):
    def write_and_fail(txn, batch_df):
        txn.append("rows", batch_df)
        if committed:
            txn.commit()
        raise OSError("a failure made up for the test")

    stream_df = arrive(spark.range(3))
    with pytest.raises(StreamingQueryException):
        run_available_now(create_store_writer(stream_df, store, "job", write_and_fail))
    run_available_now(
        create_store_writer(
            stream_df, store, "job", lambda txn, batch_df: txn.append("rows", batch_df)
        )
    )
    assert store.read("rows").count() == 3


def test_adaptive_execution_is_enabled_inside_micro_batch(spark, store, arrive):
    def record_plan(txn, batch_df):
        txn.notes["plan"] = get_executed_plan(batch_df.groupBy("id").count())

    run_available_now(
        create_store_writer(arrive(spark.range(3)), store, "job", record_plan)
    )
    assert store.snapshot().notes["plan"].startswith("AdaptiveSparkPlan")


def test_policies_too_large_to_inline_are_joined_to_stream(
    spark, store, arrive, tmp_path
):
    sales_df = spark.createDataFrame(
        [(n, at(1, 2)) for n in (1, 2, 2, 5000)], "id INT, made TIMESTAMP"
    )
    large_predicate = " OR ".join(
        f"(id = {2 * n} AND made >= '2025-01-01')" for n in range(1000)
    )
    policies_df = catalog(spark, ("ana", large_predicate), ("ben", "id < 2"))
    stream_df = arrive(sales_df)

    run_available_now(
        delivery.secure_stream(
            stream_df,
            policies_df,
            SALES,
            "ana",
            f"{tmp_path}/out",
            f"{tmp_path}/progress",
        )
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out").select("id"), [(2,), (2,)])
    run_available_now(
        delivery.entitlements_stream(
            stream_df,
            TableAccess.on_table(policies_df, SALES, stream_df),
            "made",
            "id",
            store,
        )
    )
    day = date(2025, 1, 2)
    assert_rows(
        delivery.DAILY_TOTALS.read(store.snapshot()),
        [("ana", day, 2, 4), ("ben", day, 1, 1)],
    )


def test_running_stream_picks_up_new_policy_batch(spark, store, arrive):
    def append_sales(*rows):
        return arrive(spark.createDataFrame(rows, "id INT, arrived TIMESTAMP"))

    audit_rows = [(1, at(1, 1), "id = 1")]
    stream_df = append_sales((1, at(1, 2)), (2, at(1, 2)))
    query = delivery.secure_stream_live(
        stream_df, lambda: audit(spark, *audit_rows), SALES, "ana", "arrived", store
    ).start()
    try:
        query.processAllAvailable()
        audit_rows.append((2, at(2, 1), "id = 2"))
        append_sales((1, at(2, 1)), (2, at(2, 1)), (1, at(1, 31)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        store.read(delivery.DELIVERED),
        [(1, 1, at(1, 2)), (2, 2, at(2, 1)), (1, 1, at(1, 31))],
    )


def test_late_row_from_older_batch_does_not_overwrite_grant_state(spark, store, arrive):
    for row in ((5, at(2, 1), "new"), (1, at(3, 1), "old")):
        run_available_now(
            monitors.track_grant_states(arrive(audit(spark, row, row)), store)
        )
    assert_rows(
        monitors.grant_states(store),
        [(*SALES, "ana", 1, 5, "new", at(2, 1), "VIGENTE")],
    )


def test_denied_read_alerts_count_late_requests_and_ignore_duplicates(
    spark, store, arrive
):
    def ingest_and_get_alerts(*minutes):
        requests = [
            (minute, "eve", *SALES, at(2, 1, 0, minute), at(3, 1)) for minute in minutes
        ]
        stream_df = arrive(table(spark, "read_requests", requests))
        run_available_now(
            monitors.alert_on_denied_reads(
                stream_df, audit(spark, (1, at(1, 1), "TRUE")), store
            )
        )
        return monitors.ALERTS.read(store.snapshot())

    assert ingest_and_get_alerts(1, 2, 3, 3, 50).isEmpty()
    assert ingest_and_get_alerts(1, 2, 4, 10).isEmpty()
    assert_rows(
        ingest_and_get_alerts(0), [("eve", at(2, 1), 5, at(2, 1), at(2, 1, 0, 4))]
    )
    assert_rows(
        ingest_and_get_alerts(0, 9), [("eve", at(2, 1), 6, at(2, 1), at(2, 1, 0, 9))]
    )


def test_delivery_accepts_files_until_cutoff_and_reports_late_files(spark, tmp_path):
    policy_store = PolicyStore(spark, f"{tmp_path}/site")

    def run_watcher(first_open_day, files):
        for name, content in files.items():
            (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "inbox" / name).write_bytes(content)
        watcher = InboxWatcher(
            policy_store, warehouse(spark), lambda: date(2025, 4, first_open_day)
        )
        watcher.catch_up(read_folder(spark, f"{tmp_path}/inbox"))
        return [status.split(":")[0] for status in watcher.deliveries().values()]

    ana_rule, ben_rule, eve_rule = (
        (*SALES, user, "id", "> 0") for user in ("ana", "ben", "eve")
    )
    assert run_watcher(
        1,
        {
            "2025-04-01/a.csv": build_csv_sheet(),
            "2025-04-02/a.csv": build_csv_sheet(ana_rule),
        },
    ) == ["waiting", "waiting"]
    assert run_watcher(2, {"2025-04-02/b.xlsx": workbook(ben_rule)}) == [
        "refused",
        "waiting",
    ]
    assert run_watcher(3, {}) == ["refused", "batch 1"]
    assert run_watcher(9, {"2025-04-02/c.csv": build_csv_sheet(eve_rule)}) == [
        "refused",
        "batch 1",
    ]
    assert_rows(
        policy_store.audit().select("usuario", "batch_id"),
        [("user:ana", 1), ("user:ben", 1)],
    )
    assert_rows(
        policy_store.read(LATE_FILES).select("file_path"), [("2025-04-02/c.csv",)]
    )


def test_running_watcher_processes_every_file_and_syncs_last_delivery(spark, tmp_path):
    (tmp_path / "inbox" / "2025-04-01").mkdir(parents=True)
    sheet = build_csv_sheet((*SALES, "ana", "id", "> 0"))
    for name, content in {
        "2025-04-01/_a.csv": sheet,
        "2025-04-01/b.xlsx": b"",
        "stray.csv": sheet,
    }.items():
        (tmp_path / "inbox" / name).write_bytes(content)
    policy_store = PolicyStore(spark, f"{tmp_path}/site")
    cutoff_dates = iter([date(2025, 4, 1)])
    watcher = InboxWatcher(
        policy_store, warehouse(spark), lambda: next(cutoff_dates, date(2025, 4, 2))
    )
    query = watcher.start(lambda: read_folder(spark, f"{tmp_path}/inbox"), "1 second")
    deadline = time.time() + 120
    try:
        while (
            set(watcher.deliveries().values()) <= {"waiting"} and time.time() < deadline
        ):
            query.awaitTermination(1)
    finally:
        query.stop()
    assert_rows(policy_store.catalog().select("usuario"), [("user:ana",)])
    expected_rejections = [("2025-04-01/b.xlsx", "malformed"), ("stray.csv", "undated")]
    assert_rows(
        policy_store.read(REJECTED_FILES).select("file_path", "status"),
        expected_rejections,
    )


def test_unchanged_audit_log_is_not_rescanned(
    spark, store, arrive, tmp_path, monkeypatch
):
    scans, audit_path = [], f"{tmp_path}/log"
    monkeypatch.setattr(
        delivery,
        "judge_on_arrival",
        lambda *args: scans.append(1) or judge_on_arrival(*args),
    )
    audit(spark, (1, at(1, 1), "id = 1")).write.parquet(audit_path)
    sales_df = spark.createDataFrame(
        [(1, at(3, 1)), (2, at(3, 1))], "id INT, arrived TIMESTAMP"
    )
    writer = delivery.secure_stream_live(
        arrive(sales_df),
        lambda: spark.read.parquet(audit_path),
        SALES,
        "ana",
        "arrived",
        store,
    )
    for new_batch in (None, None, (2, at(2, 1), "id = 2")):
        if new_batch:
            audit(spark, new_batch).write.mode("append").parquet(audit_path)
        run_available_now(writer)
        arrive(sales_df)
    assert len(scans) == 2
    assert_rows(
        store.read(delivery.DELIVERED).select("batch_id", "id"),
        [(1, 1), (1, 1), (2, 2)],
    )


def test_audit_log_is_read_incrementally_until_a_file_is_removed(
    spark, store, arrive, monkeypatch, tmp_path
):
    read_counts = []
    original_timeline_of = Timeline.of
    monkeypatch.setattr(
        Timeline,
        "of",
        lambda audit_df: read_counts.append(audit_df.count())
        or original_timeline_of(audit_df),
    )
    audit_rows = [
        (1, at(1, 1), "id = 1"),
        (2, at(3, 9), "id = 2"),
        (2, at(2, 1), "id = 3"),
    ]
    audit_paths = [f"{tmp_path}/log {i}" for i in range(len(audit_rows))]
    for path, row in zip(audit_paths, audit_rows):
        audit(spark, row).write.parquet(path)
    sales_df = spark.createDataFrame(
        [(n, at(3, 1)) for n in (1, 2, 3)], "id INT, arrived TIMESTAMP"
    )
    active_paths = []
    stream_df = arrive(sales_df)
    writer = delivery.secure_stream_live(
        stream_df,
        lambda: spark.read.parquet(*active_paths),
        SALES,
        "ana",
        "arrived",
        store,
    )
    for paths in (audit_paths[:1], audit_paths[:2], audit_paths, audit_paths[:2]):
        active_paths[:] = paths
        run_available_now(writer)
        arrive(sales_df)
    assert read_counts == [1, 1, 1, 2]
    assert_rows(
        store.read(delivery.DELIVERED).select("batch_id", "id"),
        [(1, 1), (1, 1), (2, 2), (2, 3), (1, 1)],
    )


def test_stream_uses_skew_join_when_clauses_are_too_large_to_broadcast(
    spark, arrive, setting, tmp_path
):
    setting(Limit.BROADCAST_BYTES.setting, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 64)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    for _ in range(4):
        stream_df = arrive(
            spark.range(30_000).selectExpr(
                "id", "IF(id % 3 = 0, 0, id % 1000) AS branch"
            )
        )
    policies_df = catalog(
        spark, ("ana", " OR ".join(f"(branch = {n} AND id > 5)" for n in range(1000)))
    )
    writer = delivery.secure_stream(
        stream_df, policies_df, SALES, "ana", f"{tmp_path}/out", f"{tmp_path}/progress"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert "skew=true" in query._jsq.explainInternal(False)
